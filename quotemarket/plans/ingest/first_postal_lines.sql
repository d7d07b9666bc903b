-- The first line of every postal code, with its population density.
select *, round_even(postal_code_population / nullif(postal_code_area, 0), 3) as density
from postal_areas
qualify row_number() over (partition by postal_code order by line_no) = 1
