with verdicts as (
    select
        regexp_full_match(columns('^(policy_start|contractor_birth)_date$'), '\d{4}.\d\d.\d\d') as "\0",
        regexp_full_match(contractor_personal_id, '\d{11}') as contractor_personal_id,
        regexp_full_match(contractor_postal_code, '\d\d-\d{3}') as contractor_postal_code,
        columns('^.*(licence_date|maker|model|imported|wheel_right|under_26)$') is not null as "\0",
        coalesce(contractor_marital_status, 'other') in ('single', 'married', 'divorced', 'widowed', 'other')
            as contractor_marital_status,
        vehicle_fuel_type in ('petrol', 'diesel', 'electric', 'hybrid', 'gas', 'other') as vehicle_fuel_type,
        coalesce(vehicle_usage, 'other') in ('private', 'normal', 'commercial', 'ride_sharing', 'solo_trader', 'other')
            as vehicle_usage,
        vehicle_parking_place in ('individual_garage', 'street', 'another_unguarded_place', 'shared_garage',
                                  'guarded_parking', 'property_area_fenced') as vehicle_parking_place,
        vehicle_make_year between 1900 and 2025 as vehicle_make_year,
        coalesce(columns('^.*(purchase_year|_claim)$'), 2000) between 1900 and 2025 as "\0",
        vehicle_number_of_doors between 2 and 5 as vehicle_number_of_doors,
        vehicle_number_of_seats between 2 and 9 as vehicle_number_of_seats,
        columns('^.*(size|power|weight|mileage|claims)$') >= 0 as "\0"
    from site_offers
)
select field, count(*) as offers
from verdicts unpivot include nulls (passes for field in (columns(*)))
where passes is not true group by all
