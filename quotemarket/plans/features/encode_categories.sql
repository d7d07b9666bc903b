with training as (select * from site_offers where crawling_date < '2025.05'),
makers as (
    select vehicle_maker as category, (row_number() over (order by vehicle_maker) - 1)::int as code
    from training where vehicle_maker is not null group by vehicle_maker
), models as (
    select vehicle_model as category, (row_number() over (order by vehicle_model) - 1)::int as code
    from training where vehicle_model is not null group by vehicle_model
), places as (
    select contractor_postal_code as category, (row_number() over (order by contractor_postal_code) - 1)::int as code
    from training where contractor_postal_code is not null group by contractor_postal_code
)
select id_case, makers.category as vehicle_maker, makers.code as maker_code, models.code as model_code,
    places.code as postal_code_code
from site_offers o
left join makers on makers.category = o.vehicle_maker
left join models on models.category = o.vehicle_model
left join places on places.category = o.contractor_postal_code
