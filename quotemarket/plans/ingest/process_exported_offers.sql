with cells as ({{export_fields}}),
profiles as (
    select file_name, line_no,
        max(number) filter (heading = 'postal_code') as postal_code,
        max(number) filter (heading = 'vehicle_number_of_seats') as vehicle_number_of_seats,
        try_cast(trunc(2025 - max(number) filter (heading = 'contractor_birth_year')) as int) as contractor_age,
        try_cast(trunc(2025 - max(number) filter (heading = 'vehicle_make_year')) as int) as vehicle_age,
        try_strptime(regexp_extract(max(field) filter (heading = 'date_crawled'), '^\d{4}_\d\d_\d\d$'), '%Y_%m_%d')
            as crawl_day
    from cells group by file_name, line_no
), aged as (
    select *, max(crawl_day) over () as newest from profiles
)
select file_name, translate(heading, '[]</', '(){&') as target, number as price, postal_code, vehicle_number_of_seats,
    contractor_age, vehicle_age,
    case when date_diff('month', date_trunc('month', crawl_day), date_trunc('month', newest)) = 0 then 'current_month'
         when date_diff('month', date_trunc('month', crawl_day), date_trunc('month', newest)) = 1 then 'previous_month'
         when crawl_day >= newest - interval 4 month then '2_to_4_months_ago' else 'older' end as is_recent
from cells join aged using (file_name, line_no)
where ends_with(heading, '_price') and number is not null
