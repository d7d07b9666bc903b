with listed as (
    select line_no, try_cast(postal_code as int) as postal_code, latitude, longitude,
        try_cast(regexp_extract(replace(population_text, ',', ''), '^ *(\d+) *$', 1) as bigint) as population,
        try_cast(regexp_extract(replace(area_text, 'km²', ''), '^ *(\d+(\.\d+)?) *$', 1) as double) as area
    from postal_areas where regexp_full_match(postal_areas.postal_code, '\d{4}')
), places as (
    select * from listed qualify row_number() over (partition by postal_code order by line_no) = 1
), census as (
    select * from listed where population is not null and area is not null
    qualify row_number() over (partition by postal_code order by line_no) = 1
)
select postal_code, places.latitude, places.longitude, census.population, census.area
from places left join census using (postal_code)
