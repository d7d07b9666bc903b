select id_case, ranked.* exclude (id_case)
from site_offers join (
    select id_case, package, count(price)::int as offers,
        max(price_rank) filter (insurer = 'arvix') as arvix_rank,
        max(price_rank) filter (insurer = 'brelo') as brelo_rank,
        max(price_rank) filter (insurer = 'cendra') as cendra_rank,
        max(price_rank) filter (insurer = 'dovik') as dovik_rank,
        max(price_rank) filter (insurer = 'elmur') as elmur_rank,
        max(price_rank) filter (insurer = 'faxel') as faxel_rank,
        max(price) filter (price_rank = 1) as rank_1_price,
        max(price) filter (price_rank = 2) as rank_2_price,
        max(price) filter (price_rank = 3) as rank_3_price
    from ({{site_price_list}}) group by all
) ranked using (id_case)
