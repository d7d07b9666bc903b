with cells as (
    select try_cast(match_values[1] as double) as percentage, try_cast(match_values[2] as double) as amount,
        current_target, arg_min(factor, line_no) as factor
    from ({{parse_loading_factors}})
    where factor_type = 'relative' and feature_names = ['deductible_percentage', 'deductible_amount']
    group by all
)
select run_id, id_case, target_variable, coalesce(cells.factor, 1) as factor,
    if(isnan(prediction), null, prediction) * coalesce(cells.factor, 1) as adjusted_price
from stored_predictions
join crawl_quotes q using (id_case)
left join cells on percentage = deductible_percentage and amount = deductible_amount
    and current_target = target_variable
where model_kind = 'price'
    and exists (from cells c where c.percentage = q.deductible_percentage and c.amount = q.deductible_amount)
