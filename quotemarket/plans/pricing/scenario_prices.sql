-- Our liability price for every distinct site offer under every scenario.
with prices as (select * from ({{site_price_list}}) where package = 'basic'),
members(lead_percent, insurer, weight, cost) as (
    values (76, 'arvix', 0.76e0, 0.93e0), (76, 'brelo', 0.16, 0.89), (76, 'cendra', 0.04, 0.89),
        (76, 'dovik', 0.04, 0.87), (70, 'arvix', 0.70, 0.93), (70, 'brelo', 0.20, 0.89), (70, 'cendra', 0.05, 0.89),
        (70, 'dovik', 0.05, 0.87)
), placed as (
    select *, row_number() over (partition by id_case, lead_percent order by price_rank) as place
    from prices join members using (insurer) where price is not null
), kernels as (
    select id_case, lead_percent, top_k, sum(price * weight * cost) / sum(weight) as kernel_price
    from placed join (values (3), (4)) sizes(top_k) on place <= top_k
    group by all having count(*) = top_k
), markets as (
    select id_case, lead_percent, top_k, undercut_percent, rivals, undercut_percent / 100 * rivals[1] as floor_price
    from (select id_case, list(price order by price nulls last) as rivals from prices group by all),
        (values (70), (76)) leads(lead_percent), (values (3), (4)) sizes(top_k),
        (values (93), (95), (99)) undercuts(undercut_percent)
), priced as (
    select markets.*, if(kernel_price is null, null, greatest(kernel_price * adjustment, floor_price)) as price
    from markets join ({{risk_adjustments}}) using (id_case) left join kernels using (id_case, lead_percent, top_k)
)
select *, if(price is null, null, 1 + len(list_filter(rivals, lambda rival: rival < price - 1e-6))) as price_rank
from priced
