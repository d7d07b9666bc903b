with cells as (
    select unnest(['vehicle_fuel_type', 'bonus_malus_current', 'payment_frequency', 'payment_method']) as feature,
        unnest([vehicle_fuel_type, bonus_malus_current, payment_frequency, payment_method]) as held, 1 as quotes
    from crawl_quotes
    union all
    select unnest(['vehicle_fuel_type', 'bonus_malus_current', 'payment_frequency', 'payment_method']), null, 0
), counted as (
    select feature, coalesce(held, 'nan') as category, sum(quotes)::bigint as ones from cells group by all
), manifests as (
    select feature, string_agg(category, '#' order by category = 'nan', category) as manifest from counted group by all
)
select feature, category, feature || '__' || category || '__dummy' as column_name, ones, manifest
from counted join manifests using (feature)
