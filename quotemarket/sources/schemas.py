"""Schema definitions for the raw tables."""

SCHEMAS = {
    # Offers returned by a comparison site for submitted quote forms. May contain redelivered rows.
    "site_offers": """
        id_case bigint, crawling_date string, policy_start_date string, contractor_personal_id string,
        contractor_birth_date string, contractor_driver_licence_date string, contractor_postal_code string,
        contractor_marital_status string, vehicle_maker string, vehicle_model string, vehicle_trim string,
        vehicle_fuel_type string, vehicle_usage string, vehicle_parking_place string, vehicle_make_year int,
        vehicle_engine_size int, vehicle_power int, vehicle_net_weight int, vehicle_gross_weight int,
        vehicle_number_of_doors int, vehicle_number_of_seats int, vehicle_planned_annual_mileage int,
        mtpl_first_purchase_year int, contractor_mtpl_number_of_claims int, contractor_mtpl_first_claim int,
        contractor_mtpl_second_claim int, contractor_mtpl_third_claim int, contractor_mtpl_fourth_claim int,
        contractor_mtpl_fifth_claim int, vehicle_imported boolean, vehicle_steering_wheel_right boolean,
        contractor_children_under_26 boolean, additional_driver_under_26 boolean,
        arvix_vehicle_value double, brelo_vehicle_value double,
        arvix_basic_price double, brelo_basic_price double, cendra_basic_price double,
        dovik_basic_price double, elmur_basic_price double, faxel_basic_price double,
        arvix_full_price double, brelo_full_price double, cendra_full_price double,
        dovik_full_price double, elmur_full_price double, faxel_full_price double""",
    # Requests for our own price; the body is a JSON-encoded quote form.
    "quote_requests": "request_id bigint, received_at timestamp_ntz, body string",
    # Crawled casco prices: sampled profiles, and sweeps that vary one feature of a base profile.
    "crawl_quotes": """
        id_case bigint, snapshot_name string, date_crawled string, base_profile bigint, varied_feature string,
        contractor_age int, licence_age int, postal_code int, bonus_malus_current string, bonus_malus_casco string,
        vehicle_maker string, vehicle_model string, vehicle_trim string, vehicle_fuel_type string, vehicle_age int,
        vehicle_power int, vehicle_engine_size int, vehicle_value double, payment_frequency string,
        payment_method string, deductible_percentage int, deductible_amount int, vehicle_equipment_ac boolean,
        vehicle_equipment_air_conditioning boolean, vehicle_equipment_navigation boolean, legal_protection boolean,
        assistance boolean, arvix_price double, brelo_price double, cendra_price double, dovik_price double,
        elmur_price double, faxel_price double, zorvat_price double""",
    # Out-of-fold predictions for crawled quotes from previous training runs.
    "stored_predictions": """
        id_case bigint, run_id bigint, model_kind string, target_variable string, data_version string,
        model_config string, fold int, prediction double""",
    # Real customers' casco enquiries and policies, from three feeds.
    "broker_quotes": """
        unique_id bigint, feed string, calculation_time timestamp_ntz, policy_start_date string, vehicle_type string,
        contractor_gender string, contractor_birth_year int, driver_licence_year int, postal_code double,
        vehicle_make_year int, vehicle_power int, vehicle_list_code string, vehicle_maker string,
        vehicle_model string, vehicle_fuel_type string, bonus_malus_current string, bonus_malus_casco string,
        payment_frequency string, deductible_percentage int, deductible_amount int, vehicle_equipment_ac string,
        vehicle_equipment_navigation string, legal_protection string, assistance string, arvix_a_price double,
        brelo_price double, cendra_a_price double, dovik_price double, elmur_b_price double, faxel_price double""",
    # Liability quotes entered by customers on an aggregator site.
    "aggregator_quotes": """
        unique_id bigint, calculation_time timestamp_ntz, policy_start_date timestamp_ntz, postal_code string,
        vehicle_type string, vehicle_usage string, vehicle_maker string, vehicle_make_year int, vehicle_power int,
        vehicle_engine_size int, vehicle_weight_min int, vehicle_weight_max int, contractor_birth_year int,
        driver_licence_year int, number_of_damages int, worth double, arvix_price double, brelo_price double,
        cendra_price double, dovik_price double, arvix_isolated_price double, brelo_isolated_price double""",
    # Delimited offer files, one row per line.
    "export_lines": "file_name string, line_no bigint, line_text string",
    # Coordinates, population and area of postal codes.
    "postal_areas": """
        line_no bigint, postal_code string, latitude double, longitude double, voivodeship string, county string,
        postal_code_population int, postal_code_area double, population_text string, area_text string""",
    # One row per trim and model year, with its list price.
    "vehicle_catalogue": """
        car_trim_id bigint, list_code string, car_make string, car_model string, car_make_year int, kw int, ccm int,
        kg int, car_value double""",
    # Known surcharges and discounts included in competitors' prices.
    "loading_factors": """
        line_no bigint, current_target string, features string, feature_values string, factor double,
        factor_type string, merge_type string""",
    # Insurers' published territories, age brackets and age factors.
    "tariff_lookups": """
        line_no bigint, insurer string, title string, lookup_key string, lookup_value string, lo int, hi int,
        factor double""",
    # Population distributions for sampling profiles to crawl.
    "profile_distributions": "line_no bigint, param string, cat string, prob double",
}
