with checked as (
    select list_transform([
        contractor_birth_year <= 2007, driver_licence_year - contractor_birth_year >= 15, driver_licence_year <= 2025,
        vehicle_make_year <= 2025, vehicle_power >= 20, vehicle_engine_size >= 100, vehicle_weight_min >= 200,
        if(isnan(worth), null, worth) > 100, vehicle_usage = 'private',
        vehicle_type in ('Samochody osobowe', 'Osobowy'),
        policy_start_date < calculation_time + interval 100 day, policy_start_date >= calculation_time
    ], lambda verdict: coalesce(verdict, false)) as passes
    from aggregator_quotes
)
select rule_no::int as rule_no, count(*) filter (not passes[rule_no]) as failing,
    count(*) filter (list_position(passes, false) = rule_no) as removed,
    count(*) filter (not list_contains(passes[1:rule_no], false)) as remaining
from range(1, 13) rules(rule_no) left join checked on true
group by all
