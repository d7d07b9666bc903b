with latest as (
    select * from stored_predictions
    where data_version = 'v12' and not isnan(prediction) and model_kind in ('rank1', 'price')
    qualify row_number() over (partition by id_case, model_kind, target_variable order by run_id desc) = 1
), estimates as (
    select id_case, if(model_kind = 'rank1', 'direct', 'ensemble') as method, min(prediction) as estimate
    from latest group by all
), errors as (
    select method, actual, abs(actual - estimate) as error
    from estimates join (select id_case, min(price) as actual from ({{crawl_price_list}}) group by all) using (id_case)
    where actual is not null
)
select method, count(*) as n, avg(error) as mae, stddev_samp(error) as mae_std,
    avg(abs(error / nullif(actual, 0))) as mape, stddev_samp(abs(error / nullif(actual, 0))) as mape_std,
    100 * avg(error) / nullif(avg(actual), 0) as mae_percent
from errors group by all
