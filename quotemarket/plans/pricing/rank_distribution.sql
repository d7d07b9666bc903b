with offers as (
    select snapshot_name, id_case, insurer,
        coalesce(price, if(insurer = 'faxel' and not isnan(zorvat_price), zorvat_price, null)) as asked
    from crawl_quotes join ({{crawl_price_list}}) using (id_case)
), ranked as (
    select *, row_number() over (partition by id_case order by asked, insurer)::int as price_rank
    from offers where asked is not null
)
select snapshot_name, price_rank, insurer, count(*) as quotes,
    100 * count(*) / sum(count(*)) over (partition by snapshot_name, price_rank) as percent
from ranked group by snapshot_name, price_rank, insurer
