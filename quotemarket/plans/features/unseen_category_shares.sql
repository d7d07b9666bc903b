with cells as (
    select coalesce(crawling_date, '2025.05') as crawling_date,
        unnest(['vehicle_maker', 'vehicle_model', 'vehicle_fuel_type', 'contractor_postal_code']) as feature,
        unnest([vehicle_maker, vehicle_model, vehicle_fuel_type, contractor_postal_code]) as category
    from site_offers
), dated as (
    select *, min(crawling_date) over (partition by feature, category) as first_seen from cells
)
select feature, count(category) as offers, count(category) filter (first_seen >= '2025.05') as unseen,
    100 * unseen / nullif(offers, 0) as percent
from dated where crawling_date >= '2025.05' group by feature
