select postal_code, coalesce(a.n, 0) as crawled, coalesce(b.n, 0) as customers
from (select postal_code, count(*) as n from crawl_quotes group by 1) a
full join (select try_cast(trunc(postal_code) as int) as postal_code, count(*) as n from broker_quotes group by 1) b
    using (postal_code)
where postal_code is not null and (a.n is null or b.n is null)
