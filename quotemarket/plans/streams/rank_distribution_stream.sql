with months as (
    select distinct id_case, coalesce(
        strftime(try_strptime(regexp_extract(crawling_date, '^\d{4}\.\d\d\.\d\d$'), '%Y.%m.%d'), '%Y-%m'), 'unknown'
    ) as crawl_month
    from site_offers
)
select crawl_month, price_rank, insurer, count(*) as quotes,
    100 * count(*) / sum(count(*)) over (partition by crawl_month, price_rank) as percent
from months join ({{site_price_list}}) using (id_case)
where package = 'basic' and price is not null
group by crawl_month, price_rank, insurer
