with per_fold as (
    select run_id, fold, avg(abs(error)) as a, sqrt(avg(error ^ 2)) as r, avg(abs(error / actual)) as p,
        sum(actual) as total, count(*) as n
    from ({{price_pairs}}) where actual <> 0 group by all
)
select run_id, count(*)::int as folds, avg(a) as mae, stddev_pop(a) as mae_std, sqrt(avg(r ^ 2)) as rmse,
    stddev_pop(r) as rmse_std, avg(p) as mape, stddev_pop(p) as mape_std,
    100 * avg(a) / nullif(sum(total) / sum(n), 0) as mae_percent
from per_fold group by all
