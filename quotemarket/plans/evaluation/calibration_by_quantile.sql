with cells as (
    select * from (
        select run_id, actual, prediction,
            unnest(['contractor_age', 'vehicle_age', 'vehicle_power', 'vehicle_value']) as feature,
            unnest([contractor_age, vehicle_age, vehicle_power, vehicle_value]) as x
        from ({{price_pairs}}) join crawl_quotes using (id_case) where actual <> 0
    ) where not isnan(x)
), cuts as (
    select run_id, feature, min(x) as lowest, quantile_cont(
        x, [.05, .1, .15, .2, .25, .3, .35, .4, .45, .5, .55, .6, .65, .7, .75, .8, .85, .9, .95]
    ) as edges
    from cells group by all having min(x) < max(x)
), binned as (
    select *, len(list_filter(edges, lambda edge: edge > lowest + 1e-6 and edge < x - 1e-6)) as edges_passed
    from cells join cuts using (run_id, feature)
)
select run_id, feature, (row_number() over (partition by run_id, feature order by edges_passed) - 1)::int as bin,
    count(*) as n, min(x) as min_value, max(x) as max_value, avg(actual) as mean_actual,
    avg(prediction) as mean_prediction, avg(100 * abs(actual - prediction) / actual) as mean_error
from binned group by run_id, feature, edges_passed
