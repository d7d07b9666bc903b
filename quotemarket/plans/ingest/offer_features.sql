-- Every site offer with the features of its form.
with dated as (
    select *,
        try_strptime(regexp_extract(coalesce(policy_start_date, '2025.07.01'), '^\d{4}\.\d\d\.\d\d$'), '%Y.%m.%d')::date
            as start_day,
        try_strptime(regexp_extract(contractor_birth_date, '^\d{4}\.\d\d\.\d\d$'), '%Y.%m.%d')::date as birth_day,
        try_strptime(regexp_extract(contractor_driver_licence_date, '^\d{4}\.\d\d\.\d\d$'), '%Y.%m.%d')::date
            as licence_day,
        [contractor_mtpl_first_claim, contractor_mtpl_second_claim, contractor_mtpl_third_claim,
         contractor_mtpl_fourth_claim, contractor_mtpl_fifth_claim] as claim_years
    from site_offers
)
select o.*, p.county, p.latitude, p.density,
    contractor_mtpl_number_of_claims as claims,
    try_cast(regexp_extract(contractor_birth_date, '^\d{4}') as int) as birth_year,
    floor((start_day - birth_day) / 365.25)::int as contractor_age,
    floor((licence_day - birth_day) / 365.25)::int as licence_at_age,
    floor((start_day - licence_day) / 365.25)::int as driver_experience,
    2025 - vehicle_make_year as vehicle_age,
    2025 - mtpl_first_purchase_year as policy_years,
    vehicle_gross_weight / nullif(vehicle_power, 0) as weight_to_power,
    case when regexp_matches(contractor_personal_id, '[01357]$') then 0
         when regexp_matches(contractor_personal_id, '[24689]$') then 1 end as ab_flag,
    case when contractor_mtpl_number_of_claims > 0
         then 2025 - list_max(claim_years[1:contractor_mtpl_number_of_claims]) end as years_since_claim
from dated o
left join ({{first_postal_lines}}) p on p.postal_code = o.contractor_postal_code
