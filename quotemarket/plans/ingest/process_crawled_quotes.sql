with dated as (
    select *,
        try_strptime(regexp_extract(date_crawled, '^\d{4}_\d\d_\d\d$'), '%Y_%m_%d')::date as crawl_day,
        coalesce(if(isnan(faxel_price), null, faxel_price), if(isnan(zorvat_price), null, zorvat_price)) as faxel
    from crawl_quotes
), aged as (
    select *, max(crawl_day) over () as newest from dated
)
select id_case, row_number() over (order by id_case) - 1 as row_id, crawl_day as date_crawled,
    case when date_diff('month', date_trunc('month', crawl_day), date_trunc('month', newest)) = 0 then 'current_month'
         when date_diff('month', date_trunc('month', crawl_day), date_trunc('month', newest)) = 1 then 'previous_month'
         when crawl_day >= newest - interval 4 month then '2_to_4_months_ago' else 'older' end as is_recent,
    try_cast(left(postal_code::varchar, 2) as int) as postal_code_2,
    try_cast(left(postal_code::varchar, 3) as int) as postal_code_3,
    case when vehicle_fuel_type in ('Benzin', 'benzin') then 'petrol' else vehicle_fuel_type end as vehicle_fuel_type,
    coalesce(payment_frequency, 'yearly') as payment_frequency,
    coalesce(payment_method, 'bank_transfer') as payment_method,
    coalesce(deductible_percentage, 10) as deductible_percentage,
    coalesce(deductible_amount, 100000) as deductible_amount,
    coalesce(vehicle_equipment_ac, vehicle_equipment_air_conditioning, false) as vehicle_equipment_ac,
    coalesce(assistance, false) as assistance,
    faxel as faxel_price,
    nullif(least(arvix_price, brelo_price, cendra_price, dovik_price, elmur_price, faxel), 'nan') as rank1_price
from aged
