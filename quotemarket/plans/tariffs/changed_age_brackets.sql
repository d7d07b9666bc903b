with dated as (
    select *, min(date_crawled) over profile as first_date, max(date_crawled) over profile as last_date
    from ({{last_sweep_tries}}) where varied_feature = 'contractor_age'
    window profile as (partition by base_profile)
), compared as (
    select base_profile, insurer, a.first_date, a.last_date,
        min(x) over (partition by base_profile, insurer, a.price) as first_start,
        min(x) over (partition by base_profile, insurer, b.price) as last_start
    from dated a join dated b using (base_profile, insurer, x)
    where a.date_crawled = a.first_date and b.date_crawled = a.last_date and a.first_date < a.last_date
        and a.price is not null and b.price is not null
)
select base_profile, insurer, first_date, last_date, count(*)::int as ages,
    count(distinct first_start)::int as first_brackets, count(distinct last_start)::int as last_brackets,
    bool_or(first_start <> last_start) as changed
from compared group by all
