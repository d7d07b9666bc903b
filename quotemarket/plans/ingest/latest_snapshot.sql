with dated as (
    select id_case, snapshot_name, try_strptime(snapshot_name, '%Y_%B_%d')::date as snapshot_date
    from crawl_quotes
    where strftime(try_strptime(snapshot_name, '%Y_%B_%d'), '%Y_%B_%d') = snapshot_name
)
select id_case, snapshot_name, snapshot_date, count(price)::int as offers, min(price) as rank1_price
from dated join ({{crawl_price_list}}) using (id_case)
where snapshot_date = (select max(snapshot_date) from dated)
group by all
