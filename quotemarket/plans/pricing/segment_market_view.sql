select dimension, band, insurer, count(*) as quotes, count(price) as offers, avg(price) as mean_price,
    avg(price_rank) as mean_rank, count(*) filter (price_rank = 1) / count(*) as win_share
from ({{offer_segments}}) join ({{site_price_list}}) using (id_case)
where package = 'basic'
group by all
