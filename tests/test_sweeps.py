from collections import defaultdict

from quotemarket.operators.sweeps import merge_intervals
from quotemarket.plans import sql_text
from quotemarket.plans.tariffs.jobs import (
    changed_age_brackets,
    representative_postal_codes,
)
from quotemarket.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, query, records, collect_tuples, write_tables


def test_representative_postal_codes_match_greedy_reference(spark, data_dir):
    sweeps = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for row in query(data_dir, sql_text("last_sweep_tries")):
        if row["varied_feature"] == "postal_code" and row["price"] is not None:
            sweeps[row["base_profile"], row["date_crawled"]][row["insurer"]][
                row["price"]
            ].add(int(row["x"]))
    expected = []
    for (profile, crawl_date), by_insurer in sweeps.items():
        zones = [
            zone
            for by_price in by_insurer.values()
            if len(by_price) <= 10
            for zone in by_price.values()
        ]
        selected_codes = []
        for zone in sorted(zones, key=lambda zone: (len(zone), min(zone))):
            if zone.isdisjoint(selected_codes):
                selected_codes.append(min(zone))
                expected.append(
                    {
                        "base_profile": profile,
                        "date_crawled": crawl_date,
                        "postal_code": min(zone),
                        "pick_no": len(selected_codes),
                    }
                )
    assert expected
    assert_same_rows(records(representative_postal_codes(spark, data_dir)), expected)


def test_intervals_merge_transitively_but_not_when_adjacent(spark):
    intervals = [(18, 20), (21, 40), (22, 23), (30, 31), (40, 45), (40, 45), (50, 50)]
    df = create_small_dataframe(
        spark, [("a", *interval) for interval in intervals], "k string, lo int, hi int"
    )
    assert collect_tuples(merge_intervals(df, ["k"])) == [
        ("a", 18, 20, 1),
        ("a", 21, 45, 5),
        ("a", 50, 50, 1),
    ]


def test_changed_age_brackets_flags_boundary_changes_but_not_price_changes(
    spark, tmp_path
):
    prices_by_date = {
        "2025_01_01": [(1, 1), (1, 1), (2, 2)],
        "2025_02_30": [(5, 1), (5, 2), (7, 2)],
    }
    quotes = [
        {
            "date_crawled": crawl_date,
            "contractor_age": age,
            "arvix_price": arvix_price,
            "brelo_price": brelo_price,
        }
        for crawl_date, prices in prices_by_date.items()
        for age, (arvix_price, brelo_price) in enumerate(prices, start=18)
    ]
    sweep = {
        "snapshot_name": "s",
        "base_profile": 1,
        "varied_feature": "contractor_age",
    }
    input_dir = write_tables(
        tmp_path,
        crawl_quotes=[
            {"id_case": i, **sweep, **quote} for i, quote in enumerate(quotes)
        ],
    )
    changes_df = changed_age_brackets(spark, input_dir).select(
        "insurer", "first_brackets", "last_brackets", "changed"
    )
    assert collect_tuples(changes_df) == [("arvix", 2, 2, False), ("brelo", 2, 2, True)]
