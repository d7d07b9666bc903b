with taken as (
    select q.*, density,
        2025 - contractor_birth_year as contractor_age, 2025 - driver_licence_year as driver_experience,
        2025 - vehicle_make_year as vehicle_age,
        floor((epoch_us(policy_start_date) - epoch_us(calculation_time)) / 86400e6)::int as time_delta,
        min(arvix_price) over () as least_price, min(arvix_isolated_price) over () as least_isolated
    from aggregator_quotes q join ({{first_postal_lines}}) p using (postal_code)
), factors as (
    select * from tariff_lookups qualify row_number() over (partition by title, lo order by line_no) = 1
)
select unique_id, contractor_age, driver_experience, vehicle_age, time_delta,
    month(policy_start_date)::int as policy_start_month,
    vehicle_maker || if(contains(vehicle_maker, '[') or contains(vehicle_maker, ']'), '-', '') as vehicle_maker,
    density, vehicle_weight_max / vehicle_power as weight_to_power,
    a.factor as age_factor, v.factor as vehicle_age_factor,
    ln(if(least_price > 1 and not isnan(arvix_price), arvix_price, null)) as log_arvix_price,
    ln(if(least_isolated > 1 and not isnan(arvix_isolated_price), arvix_isolated_price, null))
        as log_arvix_isolated_price
from taken
left join factors a on a.title = 'Contractor age factor' and a.lo = contractor_age
left join factors v on v.title = 'Vehicle age factor' and v.lo = vehicle_age
where contractor_age >= 18 and driver_licence_year - contractor_birth_year >= 15 and driver_experience >= 0
    and vehicle_age >= 0 and vehicle_power >= 20 and vehicle_engine_size >= 100 and vehicle_weight_min >= 200
    and worth > 100 and not isnan(worth) and time_delta between 0 and 99 and vehicle_usage = 'private'
    and vehicle_type in ('Samochody osobowe', 'Osobowy')
