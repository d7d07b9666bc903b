-- The product of the risk multipliers of each distinct site offer.
select distinct id_case,
    case when claims = 1 then 1.33e0 when claims = 2 then 2 when claims >= 3 then 3 else 1 end
    * case when density >= 3000 then 1.1e0 when density <= 70 then 0.935e0 else 1 end
    * if(vehicle_power >= 201, 1.2e0, 1)
    * if(driver_experience in (0, 1), 1.2e0, 1)
    * case when contractor_age between 17 and 19 then 1.03e0 when contractor_age between 75 and 99 then 1.05e0
           else 1 end as adjustment
from ({{offer_features}})
