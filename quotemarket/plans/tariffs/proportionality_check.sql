with grouped as (
    select postal_code, contractor_age, vehicle_power, vehicle_engine_size, bonus_malus_current, count(*) as n,
        first(id_case order by vehicle_value, id_case) as min_id,
        first(id_case order by vehicle_value desc, id_case) as max_id
    from crawl_quotes
    where not isnan(vehicle_value) and not isnan(arvix_price) and bonus_malus_current is not null
        and 0e0 + postal_code + contractor_age + vehicle_power + vehicle_engine_size is not null
    group by all
)
select grouped.*, high.vehicle_value - low.vehicle_value as value_range,
    case when min_id = max_id then 10 when low.arvix_price = 0 or low.vehicle_value = 0 then 100
         else abs(high.arvix_price / low.arvix_price - high.vehicle_value / low.vehicle_value) end as deviation
from grouped join crawl_quotes low on low.id_case = min_id join crawl_quotes high on high.id_case = max_id
