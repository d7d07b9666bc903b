with folds as (
    select target_variable, model_config, data_version, run_id, fold, avg(abs(error)) as mae, sum(actual) as total,
        count(*) as n
    from ({{price_pairs}}) where model_config <> 'best' group by all
), runs as (
    select target_variable, model_config, data_version, run_id,
        round_even(100 * avg(mae) / (sum(total) / sum(n)), 2) as error_percent
    from folds group by target_variable, model_config, data_version, run_id having sum(total) <> 0
    qualify row_number() over (partition by target_variable, model_config, data_version order by run_id desc) = 1
)
select target_variable, model_config, data_version,
    coalesce(try_cast(regexp_extract(data_version, '^v(\d+)$', 1) as int), 0) as version_number, run_id, error_percent
from (
    from runs
    union all
    select target_variable, 'best', data_version, null, min(error_percent) from runs group by all
)
