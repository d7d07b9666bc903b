with known as (select postal_code from ({{build_postal_dimension}}))
select snapshot_name, postal_code, 'not_crawled' as gap, 0::bigint as quotes
from (select * from (select distinct snapshot_name from crawl_quotes), known)
anti join crawl_quotes using (snapshot_name, postal_code)
union all
select snapshot_name, postal_code, 'unknown', count(*)
from crawl_quotes anti join known using (postal_code)
where postal_code is not null group by all
