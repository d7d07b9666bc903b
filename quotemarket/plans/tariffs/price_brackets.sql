with offers as (
    select * from ({{sweep_tries}})
    where price is not null and varied_feature in ('contractor_age', 'vehicle_power', 'postal_code')
    qualify id_case = max(id_case) over (partition by base_profile, date_crawled, varied_feature, insurer, x)
)
select base_profile, date_crawled, varied_feature, insurer,
    (row_number() over (partition by base_profile, date_crawled, varied_feature, insurer order by price) - 1)::int
        as bracket,
    price, list(x::int order by x) as members, min(x)::int as lo, max(x)::int as hi,
    count(*) = max(x) - min(x) + 1 as contiguous
from offers
group by base_profile, date_crawled, varied_feature, insurer, price
