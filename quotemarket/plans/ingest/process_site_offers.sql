select id_case, birth_year, contractor_age, licence_at_age, driver_experience, vehicle_age, policy_years, county,
    latitude, density, weight_to_power, ab_flag, years_since_claim
from ({{offer_features}})
where contractor_birth_date is not null
