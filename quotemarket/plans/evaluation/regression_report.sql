select run_id, count(*) as n, avg(actual) as mean_actual, avg(abs(error)) as mae, stddev_samp(abs(error)) as mae_std,
    avg(error ^ 2) as mse, sqrt(avg(error ^ 2)) as rmse, 100 * avg(abs(error)) / nullif(avg(actual), 0) as mae_percent,
    avg(abs(error / nullif(actual, 0))) as mape
from ({{price_pairs}}) group by all
