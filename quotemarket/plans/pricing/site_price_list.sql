-- One row per distinct site offer, package and insurer, with the rank of its price. The names sort in insurer order.
with offers as (select distinct * from site_offers),
listed as (
    select id_case, package, unnest(['arvix', 'brelo', 'cendra', 'dovik', 'elmur', 'faxel']) as insurer,
        nullif(unnest(prices), 'nan') as price
    from (
        select id_case, 'basic' as package, list_value(*columns('_basic_price$')) as prices from offers
        union all
        select id_case, 'full', list_value(*columns('_full_price$')) from offers
    )
)
select *,
    if(price is null, null, row_number() over (partition by id_case, package order by price nulls last, insurer))::int
        as price_rank
from listed
