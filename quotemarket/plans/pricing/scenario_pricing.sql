select lead_percent, top_k, undercut_percent, count(price) as priced, count(*) filter (price_rank = 1) as wins,
    count(*) filter (abs(price - floor_price) <= 1e-6) as at_floor, avg(price) as mean_price,
    avg(price_rank) as mean_rank
from site_offers join ({{scenario_prices}}) using (id_case)
group by all
