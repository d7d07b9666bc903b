with measured as (
    select id_case, unnest(['contractor_age', 'vehicle_age', 'vehicle_power', 'vehicle_value']) as feature,
        nullif(unnest([contractor_age, vehicle_age, vehicle_power, vehicle_value]), 'nan') as feature_value
    from crawl_quotes
), ranges as (
    select f.*, raw.feature_values = '(None,)' as is_open
    from ({{parse_loading_factors}}) f join loading_factors raw using (line_no)
    where f.merge_type = 'range'
)
select id_case, line_no, current_target, feature, feature_value, factor
from measured join ranges on feature_names = [feature]
where feature_value between lo and hi or (is_open and feature_value is not null)
