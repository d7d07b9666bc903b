select file_name,
    max(field) filter (heading = 'date_crawled') as date_crawled,
    max(field) filter (heading = 'vehicle_maker') as vehicle_maker,
    max(field) filter (heading = 'vehicle_model') as vehicle_model,
    max(field) filter (heading = 'deductible_level') as deductible_level,
    max(number) filter (heading = 'vehicle_power') as vehicle_power,
    max(number) filter (heading = 'dovik_price') as dovik_price
from ({{export_fields}})
group by file_name, line_no
