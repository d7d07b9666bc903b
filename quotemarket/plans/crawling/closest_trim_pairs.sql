with closest as (
    select low.kw, car_make, car_model, low.car_trim_id as low_trim_id, high.car_trim_id as high_trim_id,
        abs(high.car_value - low.car_value) as value_gap
    from vehicle_catalogue low join vehicle_catalogue high using (car_make, car_model)
    where high.kw = low.kw + 5 and low.kw between 30 and 240 and low.kw % 5 = 0
        and not isnan(low.car_value) and not isnan(high.car_value)
    qualify row_number() over (partition by low.kw, car_make, car_model
                               order by value_gap, low_trim_id, high_trim_id) = 1
)
select *, row_number() over (partition by kw order by value_gap, low_trim_id) = 1 as best from closest
