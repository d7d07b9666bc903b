select min(id_case) as first_id, max(id_case) as last_id, contractor_personal_id, contractor_postal_code,
    vehicle_maker, vehicle_model, vehicle_make_year, count(*) as deliveries, count(distinct id_case) as quotes,
    first(price order by id_case) as first_price, last(price order by id_case) as last_price
from (select *, if(isnan(arvix_basic_price), null, arvix_basic_price) as price from site_offers)
group by contractor_personal_id, contractor_postal_code, vehicle_maker, vehicle_model, vehicle_make_year
