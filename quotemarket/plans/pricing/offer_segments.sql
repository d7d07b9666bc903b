-- The band of every site offer in each dimension.
select id_case, s.dimension, if(s.x is null, -1, len(list_filter(s.bounds, lambda bound: bound <= s.x)))::int as band
from (
    select id_case, unnest([
        {'dimension': 'age', 'x': contractor_age::double, 'bounds': [18, 25, 45, 76]},
        {'dimension': 'claims', 'x': claims::double, 'bounds': [1, 2, 3]},
        {'dimension': 'experience', 'x': driver_experience::double, 'bounds': [1, 2, 10]},
        {'dimension': 'power', 'x': vehicle_power::double, 'bounds': [101, 201]},
        {'dimension': 'density', 'x': density, 'bounds': [70, 3000]}
    ]) as s
    from ({{offer_features}})
)
