with cells as (
    select target, unnest(['raw', 'log']) as form,
        unnest([if(isnan(price), null, price), ln(if(price > 0, if(isnan(price), null, price), null))]) as x
    from (select columns('_price$') from aggregator_quotes) unpivot include nulls (price for target in (columns(*)))
), centred as (
    select *, x - avg(x) over (partition by target, form) as d from cells
)
select target, form, count(x) as n,
    case when count(x) < 3 then null when min(x) = max(x) then 0
         else avg(d ^ 3) / avg(d ^ 2) ^ 1.5 * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) end as skew
from centred group by target, form
