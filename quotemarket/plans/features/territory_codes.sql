with zones as (
    select insurer, line_no, title = 'Default' as is_default, if(title = 'Default', null, lookup_value) as code,
        if(title = 'Default', lookup_value, lookup_key) as written
    from tariff_lookups
    where title ilike '%territory%' or (title = 'Default' and lookup_key = 'territory')
), decoded as (
    select *, case when regexp_full_match(written, '\d+') then try_cast(written as int)
                   when regexp_full_match(written, '[a-z]') then ascii(written) - 97
                   when regexp_full_match(written, 'capital_\d+') then 7 + try_cast(written[9:] as int) end as territory
    from zones qualify row_number() over (partition by insurer, is_default, code order by line_no) = 1
), highest as (
    select insurer, max(territory) as territory from decoded where not is_default group by all
)
select q.id_case, p.insurer, own.line_no is not null as listed,
    case when own.line_no is not null then own.territory when stated.line_no is not null then stated.territory
         else highest.territory end as territory
from crawl_quotes q
join ({{crawl_price_list}}) p using (id_case)
left join decoded own on own.insurer = p.insurer and own.code = q.postal_code::varchar
left join decoded stated on stated.insurer = p.insurer and stated.is_default
left join highest on highest.insurer = p.insurer
