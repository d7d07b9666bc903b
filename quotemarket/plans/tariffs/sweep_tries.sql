-- Every try of every sweep with the varied value x, once per insurer.
with tries as (
    select id_case, base_profile, date_crawled, varied_feature,
        case varied_feature
            when 'contractor_age' then contractor_age when 'postal_code' then postal_code
            when 'vehicle_power' then vehicle_power
            when 'vehicle_value' then if(isnan(vehicle_value), null, vehicle_value)
            when 'bonus_malus_current' then
                case when bonus_malus_current = 'A00' then 11
                     when bonus_malus_current[1] = 'B' then 11 - try_cast(bonus_malus_current[2:] as int)
                     when bonus_malus_current[1] = 'M' then 11 + try_cast(bonus_malus_current[2:] as int) end
        end as x
    from crawl_quotes where base_profile is not null and date_crawled is not null
)
select * from tries join ({{crawl_price_list}}) using (id_case) where x is not null
