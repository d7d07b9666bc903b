with numbered as (
    select *, dense_rank() over (partition by base_profile, varied_feature order by date_crawled) as crawl_no
    from ({{last_sweep_tries}})
)
select base_profile, varied_feature, later.date_crawled, insurer, x, earlier.date_crawled as previous_date,
    later.price / nullif(earlier.price, 0) as ratio
from numbered later join numbered earlier using (base_profile, varied_feature, insurer, x)
where later.crawl_no = earlier.crawl_no + 1 and later.price is not null and earlier.price is not null
