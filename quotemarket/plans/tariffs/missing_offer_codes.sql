with codes as (
    select snapshot_name, insurer, postal_code, count(*) as quotes,
        count(coalesce(price, if(insurer = 'faxel', if(isnan(zorvat_price), null, zorvat_price), null))) as offers
    from crawl_quotes join ({{crawl_price_list}}) using (id_case)
    where postal_code is not null group by all
)
select snapshot_name, insurer, sum(quotes - offers)::bigint as missing_rows,
    coalesce(list(postal_code order by postal_code) filter (offers < quotes), []) as missing_codes,
    coalesce(list(postal_code order by postal_code) filter (offers = 0), []) as never_priced
from codes group by all
