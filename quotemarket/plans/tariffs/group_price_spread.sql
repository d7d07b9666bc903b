select contractor_postal_code, insurer, count(*) as n, min(price) as min_price, median(price) as median_price,
    max(price) as max_price, max(price) - min(price) as price_range,
    first(id_case order by price, id_case) as min_id, first(id_case order by price desc, id_case) as max_id
from site_offers join ({{site_price_list}}) using (id_case)
where package = 'basic' and price is not null and contractor_postal_code is not null
group by all
