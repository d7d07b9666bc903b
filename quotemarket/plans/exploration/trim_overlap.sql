select trim_text, crawled, bought
from (select lower(vehicle_trim) as trim_text, count(*) as crawled from crawl_quotes group by all)
join (
    select lower(vehicle_model) as trim_text, count(*) as bought from broker_quotes where feed = 'bought' group by all
) using (trim_text)
