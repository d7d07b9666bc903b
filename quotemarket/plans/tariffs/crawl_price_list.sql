-- One row per crawled quote and insurer; the price is null without an offer.
select id_case,
    unnest(['arvix', 'brelo', 'cendra', 'dovik', 'elmur', 'faxel']) as insurer,
    nullif(unnest([arvix_price, brelo_price, cendra_price, dovik_price, elmur_price, faxel_price]), 'nan') as price
from crawl_quotes
