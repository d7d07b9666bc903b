-- The last try of every sweep at every value, with or without a price.
select * from ({{sweep_tries}})
qualify id_case = max(id_case) over (partition by base_profile, date_crawled, varied_feature, x)
