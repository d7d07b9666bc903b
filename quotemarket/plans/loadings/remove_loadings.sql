with factors as (
    select *, dense_rank() over (order by factor_type, merge_type, feature_names) as group_no
    from ({{parse_loading_factors}})
), prices as (
    select *, insurer || '_price' as current_target from ({{crawl_price_list}}) where price is not null
), own_values as (
    select id_case, feature_names, list_transform(feature_names, lambda f: json_extract_string(doc, f)) as match_values
    from (select id_case, to_json(q) as doc from crawl_quotes q),
        (select distinct feature_names from factors where merge_type <> 'range')
), matches as (
    select id_case, current_target, group_no, factor from own_values join factors using (feature_names, match_values)
    union all
    select id_case, f.current_target, group_no, f.factor from ({{match_range_factors}}) join factors f using (line_no)
), per_group as (
    select id_case, insurer, price, group_no,
        coalesce(
            list([if(factor_type = 'absolute', coalesce(factor, 0), 0),
                  if(factor_type = 'relative', coalesce(factor, 1), 1)])
                filter (factor is not null or merge_type is distinct from 'range'),
            []) as choices
    from prices
    left join (select distinct current_target, group_no, factor_type, merge_type from factors) using (current_target)
    left join matches using (id_case, current_target, group_no)
    group by all
), combined as (
    select id_case, insurer, price, unnest(combinations) as loading
    from (
        select id_case, insurer, price, list_reduce(list(choices), lambda so_far, more: flatten(
            list_transform(so_far, lambda a: list_transform(more, lambda b: [a[1] + b[1], a[2] * b[2]]))
        )) as combinations
        from per_group group by id_case, insurer, price
    )
)
select id_case, insurer, price, loading[1] as added, loading[2] as multiplier,
    (price - added) / nullif(multiplier, 0) as net_price, (net_price + added) * multiplier as restored_price
from combined
