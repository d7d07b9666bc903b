select feature, count(x) as n, count(distinct x) as distinct_values, avg(x) as mean, stddev_samp(x) as std,
    min(x) as min_value, quantile_cont(x, 0.25) as q25, quantile_cont(x, 0.5) as q50, quantile_cont(x, 0.75) as q75,
    max(x) as max_value
from ({{offer_numbers}}) group by all
