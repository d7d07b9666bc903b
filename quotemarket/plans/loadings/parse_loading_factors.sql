-- The literals are read as JSON, after turning their brackets and quotes into JSON's.
with documents as (
    select *,
        try_cast(regexp_replace(translate(features, '()''', '[]"'), ',\s*\]', ']', 'g') as json) as named,
        try_cast(regexp_replace(translate(feature_values, '()''', '[]"'), ',\s*\]', ']', 'g') as json) as valued
    from loading_factors
)
select line_no, current_target, factor_type, merge_type,
    if(json_type(named) = 'VARCHAR', [json_extract_string(named, '$')], json_extract_string(named, '$[*]'))
        as feature_names,
    if(merge_type = 'range', null, json_extract_string(valued, '$[*]')) as match_values,
    if(merge_type = 'range', try_cast(json_extract_string(valued, '$[0][0]') as double), null) as lo,
    if(merge_type = 'range', try_cast(json_extract_string(valued, '$[0][1]') as double), null) as hi,
    coalesce(if(isnan(documents.factor), null, documents.factor), 1) as factor
from documents
