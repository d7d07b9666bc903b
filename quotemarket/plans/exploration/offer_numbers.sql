-- Every numeric cell of the site offers; x is null for null and NaN.
select feature, if(isnan(cell), null, cell) as x
from (
    select columns('_(year|size|power|weight|doors|seats|mileage|claims?|value|price)$')::double from site_offers
) unpivot include nulls (cell for feature in (columns(*)))
