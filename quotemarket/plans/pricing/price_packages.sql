with prices as ({{site_price_list}}),
members(package, insurer, weight, cost) as (
    values ('basic', 'arvix', 0.76e0, 0.93e0), ('basic', 'brelo', 0.16, 0.89), ('basic', 'cendra', 0.04, 0.89),
        ('basic', 'dovik', 0.04, 0.87), ('full', 'arvix', 0.82, 0.93), ('full', 'brelo', 0.036, 0.89),
        ('full', 'cendra', 0.072, 0.89), ('full', 'dovik', 0.072, 0.87)
), cheapest as (
    select * from prices join members using (package, insurer) where price is not null
    qualify row_number() over (partition by id_case, package order by price_rank) <= 3
), kernels as (
    select id_case, package,
        sum(price * weight * cost order by insurer) / sum(weight order by insurer) as kernel_price
    from cheapest group by all having count(*) = 3
), floors as (
    select id_case, package, 0.93e0 * min(price) as floor_price from prices group by all
), priced as (
    select id_case, package, kernel_price, adjustment, floor_price,
        if(kernel_price is null, null, greatest(kernel_price * adjustment, floor_price)) as price
    from site_offers
    join floors using (id_case)
    join ({{risk_adjustments}}) using (id_case)
    left join kernels using (id_case, package)
)
select *, round_even(price, 0)::bigint as quoted_price from priced
