-- Every stored presence score beside whether the insurer did offer.
select run_id, prediction as score, price is not null as positive
from stored_predictions s
join ({{crawl_price_list}}) p on p.id_case = s.id_case and insurer || '_price' = target_variable
where model_kind = 'presence' and not isnan(prediction)
