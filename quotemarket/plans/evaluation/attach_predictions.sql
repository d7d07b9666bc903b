with wide as (
    select id_case,
        max(prediction) filter (target_variable = 'arvix_price') as arvix_prediction,
        max(prediction) filter (target_variable = 'brelo_price') as brelo_prediction,
        max(prediction) filter (target_variable = 'cendra_price') as cendra_prediction,
        max(prediction) filter (target_variable = 'dovik_price') as dovik_prediction,
        max(prediction) filter (target_variable = 'elmur_price') as elmur_prediction,
        max(prediction) filter (target_variable = 'faxel_price') as faxel_prediction
    from ({{current_predictions}}) where model_kind = 'price' group by all
)
select id_case, snapshot_name is not null as has_quote, contractor_age, rank1_price, wide.* exclude (id_case)
from wide
left join crawl_quotes using (id_case)
left join (select id_case, min(price) as rank1_price from ({{crawl_price_list}}) group by all) using (id_case)
