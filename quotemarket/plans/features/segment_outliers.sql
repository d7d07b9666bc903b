with aged as (
    select unique_id, vehicle_power::double as power, 2025e0 - contractor_birth_year as age,
        if(isnan(arvix_price), null, arvix_price) as arvix,
        if(isnan(brelo_price), null, brelo_price) as brelo,
        if(isnan(cendra_price), null, cendra_price) as cendra,
        if(isnan(dovik_price), null, dovik_price) as dovik
    from aggregator_quotes
), scaled as (
    select *, (power - min(power) over ()) * 20 as power_offset, max(power) over () - min(power) over () as power_span,
        (age - min(age) over ()) * 20 as age_offset, max(age) over () - min(age) over () as age_span
    from aged
), binned as (
    select *,
        if(power is null, null, len(list_filter(range(1, 20), lambda k: k * power_span < power_offset)))::int
            as power_bin,
        if(age is null, null, len(list_filter(range(1, 20), lambda k: k * age_span < age_offset)))::int as age_bin
    from scaled
)
select unique_id, power_bin, age_bin,
    coalesce(
        power_bin + age_bin is not null and columns('^(arvix|brelo|cendra|dovik)$') + 1e-6 >= greatest(
            quantile_cont(columns('^(arvix|brelo|cendra|dovik)$'), 0.85) over (partition by power_bin),
            quantile_cont(columns('^(arvix|brelo|cendra|dovik)$'), 0.85) over (partition by age_bin)),
        false) as "\1_outlier"
from binned
