-- The latest prediction of the current data version for each quote, kind of model and target.
select id_case, model_kind, target_variable, if(isnan(s.prediction), null, s.prediction) as prediction
from stored_predictions s where data_version = 'v12'
qualify row_number() over (partition by id_case, model_kind, target_variable order by run_id desc) = 1
