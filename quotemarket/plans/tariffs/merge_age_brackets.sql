-- A range starts at a lower end that no interval reaches from below.
with brackets as (
    select *, row_number() over () as bracket_no from ({{price_brackets}}) where varied_feature = 'contractor_age'
), openings as (
    select distinct base_profile, insurer, lo as opening
    from brackets b
    where not exists (
        from brackets o where o.base_profile = b.base_profile and o.insurer = b.insurer and o.lo < b.lo and o.hi >= b.lo
    )
), assigned as (
    select base_profile, insurer, bracket_no, hi, max(opening) as opening
    from brackets join openings using (base_profile, insurer) where opening <= lo group by all
)
select base_profile, insurer, opening as lo, max(hi) as hi, count(*) as intervals from assigned group by all
