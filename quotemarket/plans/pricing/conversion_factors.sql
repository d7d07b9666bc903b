with prices as (select * from ({{site_price_list}}) where package = 'basic' and price is not null),
contested as (
    select own.id_case, own.insurer, own.price, list(other.price order by other.price) as rivals
    from prices own left join prices other on other.id_case = own.id_case and other.insurer <> own.insurer
    group by all
), rated as (
    select id_case, insurer, price, rivals[1] as rival_1, rivals[2] as rival_2, rivals[3] as rival_3,
        coalesce(arg_min(rate, rule_no) filter (price <= rivals[place] * multiple + 1e-6), 0) as conversion_factor
    from contested, ({{conversion_rules}})
    group by all
)
select rated.* from rated join site_offers using (id_case)
