with kept as (
    select * replace (try_cast(trunc(postal_code) as int) as postal_code)
    from broker_quotes
    where feed = 'bought' and vehicle_type = 'passenger_car' and contractor_gender is distinct from 'company'
        and not isnan(broker_quotes.postal_code)
), cars as (
    select * from vehicle_catalogue qualify row_number() over (partition by list_code order by car_trim_id) = 1
)
select unique_id, q.postal_code,
    strftime(try_strptime(regexp_extract(q.policy_start_date, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'), '%Y_%m_%d')
        as policy_start_date,
    q.vehicle_model as vehicle_trim, string_split(q.vehicle_model, '  ')[1] as vehicle_model,
    car_value as vehicle_value, latitude,
    2025 - contractor_birth_year as contractor_age, 2025 - vehicle_make_year as vehicle_age,
    2025 - driver_licence_year as licence_age,
    q.vehicle_equipment_ac is not distinct from 'yes' as vehicle_equipment_ac,
    q.assistance is not distinct from 'yes' as assistance,
    if(q.vehicle_fuel_type = 'benzin', 'petrol', q.vehicle_fuel_type) as vehicle_fuel_type,
    if(q.payment_frequency = 'half_year', 'half_yearly', q.payment_frequency) as payment_frequency,
    if(isnan(arvix_a_price), null, arvix_a_price) as arvix_price
from kept q
left join cars on list_code = vehicle_list_code
left join ({{first_postal_lines}}) p on p.postal_code = q.postal_code::varchar
