select run_id, feature, segment,
    row_number() over (partition by run_id, feature order by mean_error desc, segment)::int as place,
    n, mean_actual, mean_prediction, mean_error,
    mean_error * n / sum(n) over (partition by run_id, feature) as contribution
from ({{calibration_by_category}})
qualify place <= 10
