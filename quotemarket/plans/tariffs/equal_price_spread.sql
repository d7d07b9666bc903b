with cells as (
    select insurer, price,
        unnest(['vehicle_power', 'vehicle_engine_size', 'vehicle_make_year', 'vehicle_planned_annual_mileage',
                'contractor_mtpl_number_of_claims']) as feature,
        unnest([vehicle_power, vehicle_engine_size, vehicle_make_year, vehicle_planned_annual_mileage,
                contractor_mtpl_number_of_claims]) as x
    from site_offers join ({{site_price_list}}) using (id_case)
    where package = 'basic' and price is not null
), grouped as (
    select insurer, feature, price, count(*) as group_rows, min(x) as lo, max(x) as hi,
        count(*) over (partition by insurer, feature) as price_groups
    from cells group by insurer, feature, price
)
select * from grouped where lo is not null
qualify row_number() over (partition by insurer, feature order by hi::bigint - lo desc, group_rows desc, price) = 1
