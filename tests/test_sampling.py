import random
import re
from collections import Counter, defaultdict
from itertools import product
from operator import methodcaller

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from quotemarket.datasets.casco import OPTION_GROUPS
from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.market import AS_OF
from quotemarket.operators import profiles, sampling
from quotemarket.plans import sql_text
from quotemarket.plans.crawling import jobs as crawling
from quotemarket.plans.features.jobs import stratified_folds
from quotemarket.plans.ingest import jobs as ingest
from quotemarket.sources.files import read_table
from quotemarket.sources.tables import TableCatalog, create_small_dataframe
from tests.support import (
    assert_binomial_count,
    assert_same_rows,
    query,
    records,
    collect_tuples,
    write_tables,
)


def expand_category_ranges(category):
    return [
        n
        for lo, hi in re.findall(r"(\d+)[-–](\d+)", category)
        for n in range(int(lo), int(hi) + 1)
    ]


@pytest.fixture(scope="module")
def shares(rough_dir):
    by_param = defaultdict(dict)
    for row in query(rough_dir, "from profile_distributions order by line_no"):
        by_param[row["param"]][row["cat"]] = row["prob"]
    return by_param


def test_weighted_sampler_follows_weights_regardless_of_partitioning(
    spark, as_if_large
):
    weights = {"a": 0.9, "b": 0.0, "c": 0.099, "d": 0.001}
    sampler = sampling.WeightedSampler(
        create_small_dataframe(spark, list(weights.items()), "pick string, w double"),
        "w",
        ["pick"],
    )
    samples = [
        collect_tuples(
            sampler.draw(
                spark.range(0, 20_000, 1, num_partitions),
                deterministic_uniform("s", "id"),
            )
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20_000
    counts = Counter(category for _, category in samples[0])
    assert counts.keys() == {"a", "c", "d"}
    for category, weight in weights.items():
        assert_binomial_count(counts[category], 20_000, weight)


def test_joint_sampling_keeps_column_groups_intact_and_independent(spark):
    donors_df = create_small_dataframe(
        spark,
        [(1, 1, 0, None), (2, 2, 1, None), (3, None, None, None)],
        "a int, b int, c int, d int",
    )
    df = spark.range(4000).withColumn("d", lit(9))
    sampled_df = sampling.sample_jointly(
        df, donors_df, [("a", "b"), ("c",), ("d",)], ["id"], "s"
    ).drop("id")
    counts = Counter(collect_tuples(sampled_df))
    assert counts.keys() == {
        (ab_value, ab_value, c, None) for ab_value in (1, 2) for c in (0, 1)
    }
    for count in counts.values():
        assert_binomial_count(count, 4000, 0.25)


CRAWLED_DONORS_SQL = "from crawl_quotes"
BOUGHT_DONORS_SQL = """
    select deductible_percentage, deductible_amount, bonus_malus_casco,
        case columns('.*(equipment|protection|assistance).*') when 'yes' then true when 'no' then false end as "\\0"
    from broker_quotes where feed = 'bought'"""
FIRST_POSTAL_LINES_SQL = f"(select postal_code as code, latitude, longitude from ({sql_text('first_postal_lines')}))"


@pytest.mark.parametrize(
    ("job", "fixed_columns", "donors"),
    [
        (
            ingest.process_logged_quotes,
            f"""select unique_id, 2025 - contractor_birth_year as contractor_age,
                    2025 - vehicle_make_year as vehicle_age, 2025 - driver_licence_year as licence_age,
                    left(postal_code::varchar, 2)::int as postal_code_2, latitude, 15000 / 0.0026e0 as vehicle_value
                from broker_quotes left join {FIRST_POSTAL_LINES_SQL} on code = try_cast(postal_code as int)::varchar
                where feed = 'logged' and vehicle_make_year >= 2014 and not isnan(postal_code)""",
            CRAWLED_DONORS_SQL,
        ),
        (
            ingest.process_portfolio,
            """select unique_id, 2025 - vehicle_make_year as vehicle_age,
                   case date_diff('month', date_trunc('month', calculation_time), date_trunc('month', newest))
                       when 0 then 'current_month' when 1 then 'previous_month'
                       else if(calculation_time >= newest - interval 4 month, '2_to_4_months_ago', 'older')
                   end as is_recent
               from (select *, max(calculation_time::date) over () as newest from broker_quotes
                     where feed = 'portfolio')""",
            CRAWLED_DONORS_SQL,
        ),
        (
            ingest.process_sampled_profiles,
            f"""select id_case, row_number() over (order by id_case) - 1 as unique_id,
                    postal_code // 10 as postal_code_3, latitude, longitude
                from crawl_quotes left join {FIRST_POSTAL_LINES_SQL} on code = postal_code::varchar where base_profile is null""",
            BOUGHT_DONORS_SQL,
        ),
    ],
    ids=["logged", "portfolio", "sampled"],
)
def test_imputed_options_follow_donor_distribution(
    spark, rough_dir, job, fixed_columns, donors
):
    result_df = job(spark, rough_dir)
    expected = query(rough_dir, fixed_columns)
    assert_same_rows(records(result_df.select(*expected[0])), expected)
    rows = records(result_df)
    donor_rows = query(rough_dir, donors)
    for group in OPTION_GROUPS:
        donor_counts = Counter(
            values
            for row in donor_rows
            if None not in (values := tuple(row[name] for name in group))
        )
        sampled_counts = Counter(tuple(row[name] for name in group) for row in rows)
        assert sampled_counts.keys() <= donor_counts.keys()
        for values, count in donor_counts.items():
            assert_binomial_count(
                sampled_counts[values], len(rows), count / donor_counts.total()
            )


def test_generated_profiles_match_rejection_sampling_distribution(
    spark, rough_dir, shares, tmp_path
):
    num_profiles = 30_000
    rows = records(
        crawling.sample_crawl_profiles(spark, rough_dir, str(tmp_path), num_profiles)
    )
    assert sorted(row["profile_id"] for row in rows) == list(range(num_profiles))
    assert read_table(spark, f"{tmp_path}/profiles.csv").count() == num_profiles

    cars = {
        car["car_trim_id"]: car for car in query(rough_dir, "from vehicle_catalogue")
    }
    latitudes = {
        line["postal_code"]: line["latitude"]
        for line in query(rough_dir, sql_text("first_postal_lines"))
    }
    for row in rows:
        car = cars[row["car_trim_id"]]
        assert (car["car_make"], car["car_make_year"]) == (
            row["car_make"],
            2025 - max(row["car_age"], 2),
        )
        assert (
            car["car_model"] is not None
            and row["latitude"] == latitudes[str(row["postal_code"])]
        )
        assert row["value_eur"] == (car["car_value"] and car["car_value"] * 0.0026)
        assert row["age"] >= 29 or not "B05" < row["bonus_malus"] < "M01"

    cars_by_make_and_year = defaultdict(list)
    expected_weights = defaultdict(Counter)
    for car in cars.values():
        cars_by_make_and_year[car["car_make"], car["car_make_year"]].append(car)
    for make, age, band in product(
        shares["car_make"], shares["car_age"], shares["power"]
    ):
        powers = set(expand_category_ranges(band))
        candidates = [
            car
            for car in cars_by_make_and_year[make.upper(), 2025 - max(int(age), 2)]
            if car["kw"] in powers
        ]
        acceptance_rate = sum(car["car_model"] is not None for car in candidates) / max(
            len(candidates), 1
        )
        probability = (
            shares["car_make"][make]
            * shares["car_age"][age]
            * shares["power"][band]
            * acceptance_rate
        )
        expected_weights["car_make"][make.upper()] += probability
        expected_weights["car_age"][int(age)] += probability
    for age_band, level in product(shares["age"], shares["bonus_malus"]):
        for age in expand_category_ranges(age_band):
            if age >= 29 or not "B05" < level < "M01":
                probability = (
                    shares["age"][age_band]
                    / len(expand_category_ranges(age_band))
                    * shares["bonus_malus"][level]
                )
                expected_weights["age"][age] += probability
                expected_weights["bonus_malus"][level] += probability
    for name, weights in expected_weights.items():
        sampled_counts = Counter(row[name] for row in rows)
        for value, weight in weights.items():
            assert_binomial_count(
                sampled_counts[value], num_profiles, weight / weights.total()
            )


def test_hard_profile_batch_count_matches_naive_rejection_sampler(
    spark, rough_dir, shares
):
    rng = random.Random(1)
    cars_by_make_and_year = defaultdict(list)
    postal_codes = {
        line["postal_code"] for line in query(rough_dir, "from postal_areas")
    }
    for car in query(rough_dir, "from vehicle_catalogue"):
        cars_by_make_and_year[car["car_make"], car["car_make_year"]].append(car)

    def run_acceptance_trial() -> bool:
        categories = {
            param: rng.choices(list(weights), list(weights.values()))[0]
            for param, weights in shares.items()
        }
        cars = cars_by_make_and_year[
            categories["car_make"].upper(), 2025 - max(int(categories["car_age"]), 2)
        ]
        powers = expand_category_ranges(categories["power"])
        models = [car["car_model"] for car in cars if car["kw"] in powers] or [None]
        age, postal_code = (
            rng.choice(expand_category_ranges(categories[param]))
            for param in ("age", "postal_code")
        )
        too_young = age < 29 and "B05" < categories["bonus_malus"] < "M01"
        return (
            rng.choice(models) is not None
            and str(postal_code) in postal_codes
            and not too_young
        )

    tables = TableCatalog(spark, rough_dir)
    num_accepted = sum(run_acceptance_trial() for _ in range(20_000))
    sources = (
        tables["profile_distributions"],
        tables["vehicle_catalogue"],
        tables["postal_areas"],
    )
    generator = profiles.ProfileGenerator(*sources, AS_OF)
    assert_binomial_count(num_accepted, 20_000, generator.acceptance())
    # With a constant score, no row exceeds the threshold, so each batch keeps all its accepted candidates.
    for score, keep_fraction in (
        (deterministic_uniform("score", "profile_id"), 0.15),
        (lit(0.5), 1.0),
    ):
        result_pdf = generator.draw_hardest(
            2000, methodcaller("withColumn", "score", score), 85, "s"
        ).toPandas()
        assert sorted(result_pdf["profile_id"]) == list(range(2000))
        assert (
            abs(
                result_pdf["batch"].max()
                - 0.5
                - 20_000 / (3 * num_accepted * keep_fraction)
            )
            < 1
        )
        assert result_pdf.eval("score > threshold").all() or (
            keep_fraction == 1 and result_pdf.eval("score == threshold").all()
        )


def test_generate_profiles_raises_on_empty_vehicle_catalogue(spark, rough_dir):
    tables = TableCatalog(spark, rough_dir)
    sources = (
        tables["profile_distributions"],
        tables["vehicle_catalogue"].limit(0),
        tables["postal_areas"],
    )
    with pytest.raises(ValueError, match="no possible vehicle"):
        profiles.generate_profiles(5, *sources, AS_OF, "s")


def test_sampled_attributes_follow_category_probabilities(spark, data_dir, shares):
    rows = records(crawling.draw_profile_attributes(spark, data_dir))
    num_enquiries = query(
        data_dir, "select count(distinct unique_id) as n from broker_quotes"
    )[0]["n"]
    assert (
        len({(row["unique_id"], row["param"]) for row in rows})
        == len(rows)
        == 3 * num_enquiries
    )
    assert all(
        row["drawn"] in (expand_category_ranges(row["cat"]) or [None]) for row in rows
    )
    category_counts = Counter((row["param"], row["cat"]) for row in rows)
    for param in ("age", "postal_code", "bonus_malus"):
        for category, probability in shares[param].items():
            assert_binomial_count(
                category_counts[param, category], num_enquiries, probability
            )
    multi_range_codes = [
        row["drawn"] for row in rows if row["cat"] == "5500-6999+9500-9999"
    ]
    assert_binomial_count(
        sum(code >= 9500 for code in multi_range_codes), len(multi_range_codes), 0.25
    )


def test_each_enquiry_is_matched_to_one_candidate_vehicle(spark, data_dir, shares):
    cars_by_make_and_year = defaultdict(list)
    expected = {}
    for car in query(data_dir, "from vehicle_catalogue order by car_trim_id"):
        cars_by_make_and_year[car["car_make"], car["car_make_year"]].append(
            (car["car_trim_id"], car["kw"])
        )
    for quote in query(
        data_dir,
        "from broker_quotes where vehicle_maker is not null and vehicle_make_year > 0",
    ):
        band = next(
            (
                category
                for category in shares["power"]
                if quote["vehicle_power"] in expand_category_ranges(category)
            ),
            "",
        )
        cars, powers = cars_by_make_and_year[
            quote["vehicle_maker"].upper(), min(quote["vehicle_make_year"], 2023)
        ], expand_category_ranges(band)
        if candidates := [car for car in cars if car[1] in powers]:
            expected[quote["unique_id"]] = band, candidates

    matches = crawling.match_catalogue_vehicle(spark, data_dir).collect()
    assert sorted(row.unique_id for row in matches) == sorted(expected)
    for row in matches:
        band, candidates = expected[row.unique_id]
        assert (row.band, row.candidates) == (band, len(candidates)) and (
            row.car_trim_id,
            row.kw,
        ) in candidates
    first_candidate_count = sum(
        row.car_trim_id == expected[row.unique_id][1][0][0] for row in matches
    )
    assert_binomial_count(
        first_candidate_count,
        len(matches),
        sum(1 / row.candidates for row in matches) / len(matches),
    )


def test_stratified_extract_fills_each_stratum_quota(spark, data_dir):
    strata = {
        "novice": ("driver_experience in (0, 1)", 500),
        "new_car": ("vehicle_age < 2", 500),
        "young": ("contractor_age in (17, 18)", 500),
        "senior": ("contractor_age between 70 and 90", 500),
        "capital": ("county like '%Velmora%'", 500),
        "general": ("licence_at_age = 18", 50_000),
    }
    rows = crawling.stratified_extract(spark, data_dir).collect()
    assert len({row.id_case for row in rows}) == len(rows)
    for name, (condition, quota) in strata.items():
        sql = f"select distinct id_case from ({sql_text('process_site_offers')}) where {condition} order by 1"
        stratum_ids = [row["id_case"] for row in query(data_dir, sql)]
        sampled_ids = {row.id_case for row in rows if name in row.strata}
        assert sampled_ids <= set(stratum_ids) and len(sampled_ids) == min(
            quota, len(stratum_ids)
        )
        assert_binomial_count(
            len(sampled_ids.intersection(stratum_ids[: len(stratum_ids) // 2])),
            len(sampled_ids),
            0.5,
        )


def test_folds_are_balanced_within_price_deciles(spark, rough_dir, as_if_large):
    sql = "select distinct id_case, arvix_basic_price as price from site_offers where not isnan(arvix_basic_price)"
    offers_pdf = pd.DataFrame(query(rough_dir, sql))
    folds_df = stratified_folds(spark, rough_dir)
    merged_pdf = folds_df.toPandas().merge(offers_pdf, validate="one_to_one")
    assert len(merged_pdf) == len(offers_pdf)
    assert (
        merged_pdf["stratum"].tolist()
        == pd.qcut(merged_pdf["price"], 10, labels=False, duplicates="drop").tolist()
    )
    fold_sizes = pd.crosstab(merged_pdf["stratum"], merged_pdf["fold"])
    assert (
        fold_sizes.shape[1] == 4
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    )
    assert_binomial_count(merged_pdf["validation"].sum(), len(merged_pdf), 0.1)
    assert collect_tuples(stratified_folds(spark, rough_dir)) == collect_tuples(
        folds_df
    )


def test_train_test_split_is_disjoint_and_complete(spark):
    train_df, test_df = sampling.train_test_split(spark.range(5000), "id", 0.2)
    assert (
        train_df.union(test_df).distinct().count()
        == train_df.count() + test_df.count()
        == 5000
    )
    assert_binomial_count(test_df.count(), 5000, 0.2)


@pytest.fixture
def two_profiles(tmp_path):
    base_attributes = {
        "contractor_age": 40,
        "vehicle_age": 0,
        "postal_code": 1111,
        "vehicle_maker": " $1 iii\\",
        "vehicle_value": -1999,
        "bonus_malus_current": "B10",
        "deductible_percentage": 20,
        "deductible_amount": 5,
    }
    sweep = {"base_profile": 1, "deductible_percentage": 10, "deductible_amount": 7}
    rows = [
        {"id_case": 1, **base_attributes},
        {"id_case": 2, "deductible_percentage": 5},
        {"id_case": 3, **sweep},
    ]
    return write_tables(tmp_path, crawl_quotes=rows)


def test_variations_change_one_feature_at_a_time(spark, two_profiles):
    variants = {
        row[:2]: row[2:7]
        for row in crawling.vary_base_profiles(spark, two_profiles).collect()
    }
    assert variants.keys() == set(product((1, 2), range(31 + 11 + 2)))
    assert variants[1, 30] == ("contractor_age", 79, 0, 20, 5)
    assert variants[1, 41] == ("vehicle_age", 40, 10, 20, 5)
    assert variants[1, 42] == ("deductible", 40, 0, 10, 7)
    assert variants[2, 31] == ("vehicle_age", None, 0, 5, None)


def test_form_export_substitutes_tag_values_literally_and_writes_sorted_rows(
    spark, two_profiles, tmp_path
):
    forms_df = crawling.export_crawl_forms(spark, two_profiles, str(tmp_path))
    lines = read_table(spark, f"{tmp_path}/forms.csv", forms_df.schema).collect()
    assert lines == sorted(forms_df.collect())
    assert [line[3:] for line in lines[:6]] == [
        ("1985", "#birth-1985", True),
        ("1111", "#postal", True),
        (" $1 iii\\", "li[title= $1 iii\\]", True),
        ("B10", "#class-B10 label[for=B10]", True),
        ("-1", "#worth--1", True),
        ("2025", "#since-2025", False),
    ]
    assert [line[3:] for line in lines[6:]] == [
        (None, line.tag, True) for line in crawling.FORM_TEMPLATE
    ]
