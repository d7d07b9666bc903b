-- Every stored price prediction beside its crawled price.
select s.*, price as actual, price - prediction as error
from stored_predictions s
join ({{crawl_price_list}}) p on p.id_case = s.id_case and insurer || '_price' = target_variable
where model_kind = 'price' and price is not null and not isnan(prediction)
