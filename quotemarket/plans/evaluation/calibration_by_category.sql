select run_id, feature, segment, count(*) as n, avg(actual) as mean_actual, avg(prediction) as mean_prediction,
    avg(100 * abs(error) / actual) as mean_error
from (
    select run_id, actual, prediction, error,
        unnest(['vehicle_maker', 'vehicle_model', 'vehicle_fuel_type', 'bonus_malus_current']) as feature,
        unnest([vehicle_maker, vehicle_model, vehicle_fuel_type, bonus_malus_current]) as segment
    from ({{price_pairs}}) join crawl_quotes using (id_case) where actual <> 0
)
where segment is not null group by all
