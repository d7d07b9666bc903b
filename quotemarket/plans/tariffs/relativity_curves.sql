with based as (
    select *, first_value(price) over (partition by base_profile, date_crawled, varied_feature, insurer order by x)
        as base_price
    from ({{last_sweep_tries}})
)
select base_profile, date_crawled, varied_feature, insurer, x, price, price / nullif(base_price, 0) as relativity,
    (dense_rank() over (partition by base_profile, date_crawled, varied_feature, insurer order by price) - 1)::int
        as level
from based where price is not null
