with rated as (
    select id_case, undercut_percent, price, price_rank,
        coalesce(arg_min(rate, rule_no) filter (price <= rivals[place] * multiple + 1e-6), 0) as bought
    from ({{scenario_prices}}), ({{conversion_rules}})
    where lead_percent = 76 and top_k = 3
    group by all
)
select undercut_percent, dimension, band, count(*) as quotes, count(price) as priced,
    count(*) filter (price_rank = 1) as wins, avg(price) as mean_price, sum(bought) as expected_policies,
    coalesce(sum(price * bought), 0) as expected_premium
from ({{offer_segments}}) join rated using (id_case)
group by all
