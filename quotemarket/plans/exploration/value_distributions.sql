with numbers as (
    select *, min(x) over (partition by feature) as lo, max(x) over (partition by feature) as hi
    from ({{offer_numbers}})
), counted as (
    select feature, if(lo = hi, 0, least(floor((x - lo + 1e-9) / ((hi - lo) / 40)), 39))::int::varchar as bucket,
        count(*) as n
    from numbers where x is not null group by all
    union all
    select feature, bucket, count(*)
    from (select columns(* exclude (id_case))::varchar from site_offers) unpivot (bucket for feature in (columns(*)))
    where feature not in (select feature from numbers)
    group by feature, bucket
    qualify count(*) over (partition by feature) <= 60
)
select *, 100 * n / sum(n) over (partition by feature) as percent from counted
