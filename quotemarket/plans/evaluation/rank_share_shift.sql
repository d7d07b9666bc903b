with predicted as (
    select id_case, replace(target_variable, '_price', '') as insurer, prediction as price
    from ({{current_predictions}}) semi join crawl_quotes using (id_case) where model_kind = 'price'
), ranked as (
    select *, row_number() over (partition by side, id_case order by price, insurer) as price_rank
    from (
        select 'actual' as side, * from ({{crawl_price_list}}) semi join predicted using (id_case)
        union all
        select 'predicted', * from predicted
    ) where price is not null
), counted as (
    select insurer, price_rank::int as price_rank, count(*) filter (side = 'actual') as actual_count,
        count(*) filter (side = 'predicted') as predicted_count
    from (from unnest(['arvix', 'brelo', 'cendra', 'dovik', 'elmur', 'faxel']) i(insurer), range(1, 7) r(price_rank))
    left join ranked using (insurer, price_rank)
    group by all
), shares as (
    select *, 100 * actual_count / nullif(sum(actual_count) over (partition by price_rank), 0) as actual_percent,
        100 * predicted_count / nullif(sum(predicted_count) over (partition by price_rank), 0) as predicted_percent
    from counted
)
select *, actual_percent - predicted_percent as shift from shares
