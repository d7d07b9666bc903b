with followed as (
    select id_case,
        coalesce(list(insurer order by price_rank) filter (price is not null and insurer <= 'dovik'), [])[1:3]
            as kernel_insurers
    from ({{site_price_list}}) where package = 'basic' group by id_case
)
select distinct id_case, kernel_insurers, kernel_price, floor_price,
    if(kernel_price is null, null, greatest(kernel_price, floor_price)) as base_price
from ({{price_packages}}) join followed using (id_case)
where package = 'basic'
