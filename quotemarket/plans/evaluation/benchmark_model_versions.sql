with common as (
    select * from ({{price_pairs}})
    qualify count(*) over (partition by target_variable, id_case)
        = count(distinct run_id) over (partition by target_variable)
), runs as (
    select target_variable, run_id, count(*) as n, avg(abs(error)) as mae,
        100 * avg(abs(error)) / nullif(avg(actual), 0) as mae_percent
    from common group by all
)
select *, coalesce(mae_percent <= 3, false) as meets_goal,
    row_number() over (partition by target_variable order by mae, run_id)::int as place
from runs
