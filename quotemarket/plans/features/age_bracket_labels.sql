with brackets as (
    select * from tariff_lookups where title = 'Age bracket' and lo is not null and hi is not null
), edges as (
    select insurer, lo - 1 as edge from brackets union select insurer, max(hi) from brackets group by insurer
), spans as (
    select insurer, edge as low, lead(edge) over ordered as high, (row_number() over ordered - 1)::int as bracket
    from edges window ordered as (partition by insurer order by edge)
)
select id_case, i.insurer, '(' || low || ', ' || high || ']' as label, bracket
from crawl_quotes
cross join (select distinct insurer from brackets) i
left join spans on spans.insurer = i.insurer and contractor_age > low and contractor_age <= high
