from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, expr, lit

from quotemarket.functions import dates, numbers, prices, text
from quotemarket.functions.columns import deduplicate_column_names
from quotemarket.sources.tables import create_small_dataframe


def evaluate_cases(spark, dtype, function, cases):
    df = create_small_dataframe(spark, [(value,) for value in cases], f"x {dtype}")
    return dict(df.select("x", function("x")).collect())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda x: dates.parse_date(x, "."),
            {
                "2024.02.29": date(2024, 2, 29),
                "2025.02.29": None,
                "2024-02-01": None,
                "2024.2.1": None,
                " 2024.02.01": None,
                "2024.02.01\n": None,
                "0000.01.01": None,
                None: None,
            },
        ),
        (
            lambda x: dates.normalise_date(x, "-"),
            {"2024-03-09": "2024_03_09", "0000-00-00": None},
        ),
        (
            dates.year_from_text,
            {"1981.02.30": 1981, "1981-02-01": 1981, "81.02.01": None},
        ),
        (
            text.parse_number,
            {
                "-4.5": -4.5,
                "7": 7.0,
                "123 45": None,
                "4+1": None,
                "1e3": None,
                "5.": None,
                "": None,
            },
        ),
        (
            lambda x: text.clean_number(x, ["km²"]),
            {" 4.2 km²": 4.2, "4,2 km²": None, "—": None},
        ),
        (
            lambda x: text.clean_number(x, [","], whole=True),
            {" 12,345 ": 12345, "1.5": None, "n/a": None},
        ),
        (
            lambda x: text.recode(x, {"benzin": "petrol"}),
            {"benzin": "petrol", "BENZIN": "BENZIN", None: None},
        ),
        (text.yes_no_flag, {"yes": True, "no": False, "Yes": None, "": None}),
        (text.model_of_trim, {"Tav  1.4  GT": "Tav", "Tav 1.4": "Tav 1.4", None: None}),
        (text.mark_bracketed, {"A [x]": "A [x]-", "A]": "A]-", "A": "A"}),
        (text.id_ab_flag, {"10": 0, "17": 0, "12": 1, "19": 1, "1*": None, "": None}),
        (
            text.class_code,
            {"B10": 1, "B01": 10, "A00": 11, "M04": 15, "A01": None, "b10": None},
        ),
        (text.zone_number, {"3": 3, "c": 2, "capital_2": 9, "C": None, "ab": None}),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate_cases(spark, "string", function, cases) == cases


def test_number_ranges_accept_hyphen_and_en_dash(spark):
    actual = evaluate_cases(
        spark, "string", text.number_ranges, ["18-23", "1–2+7-9", "B10"]
    )
    assert actual == {"18-23": [(18, 23)], "1–2+7-9": [(1, 2), (7, 9)], "B10": []}


def test_recency_label_counts_calendar_months_from_latest_date(spark):
    cases = {
        date(2025, 6, 1): "current_month",
        date(2025, 5, 1): "previous_month",
        date(2025, 4, 30): "2_to_4_months_ago",
        date(2025, 2, 28): "2_to_4_months_ago",
        date(2025, 2, 27): "older",
        date(2024, 6, 15): "older",
        None: "older",
    }
    assert (
        evaluate_cases(
            spark,
            "date",
            lambda x: dates.recency_label(x, lit(date(2025, 6, 30))),
            cases,
        )
        == cases
    )


def test_elapsed_days_round_down(spark):
    start = expr("timestamp_ntz '2025-03-29 12:00:00'")
    cases = {
        datetime(2025, 3, 29): -1,
        datetime(2025, 3, 28, 12): -1,
        datetime(2025, 3, 29, 12): 0,
        datetime(2025, 3, 30, 11, 59, 59, 999999): 0,
        datetime(2025, 3, 30, 12): 1,
    }
    assert (
        evaluate_cases(
            spark, "timestamp_ntz", lambda x: dates.elapsed_days(start, x), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda x: numbers.histogram_bin(x, lit(0), lit(10), 5),
            {0: 0, 1: 0, 2: 1, 10: 4, None: None},
        ),
        (
            lambda x: numbers.right_closed_bin(x, lit(0), lit(10), 5),
            {0: 0, 2: 0, 3: 1, 10: 4, None: None},
        ),
        (lambda x: numbers.right_closed_bin(x, lit(3), lit(3), 5), {3: 0}),
        (lambda x: numbers.band_index(x, [18, 25]), {17: 0, 18: 1, 25: 2, None: -1}),
        (lambda x: numbers.ratio(lit(1), x, decimals=3), {16: 0.062, 0: None}),
    ],
)
def test_number_functions(spark, function, cases):
    assert evaluate_cases(spark, "int", function, cases) == cases


def test_price_functions_match_python_sort_for_all_tie_and_null_patterns(spark):
    columns = ["a.b (x)", "c`d", "e", "f"]
    weights = [0.7, 0.2, 0.06, 0.04]
    costs = [0.9, 0.8, 0.7, 0.6]
    quotes = list(product([None, 100.0, 200.0, 300.0], repeat=4))
    df = create_small_dataframe(
        spark, quotes, "a double, b double, c double, d double"
    ).toDF(*columns)
    actual = df.select(
        array(*(prices.price_rank(columns, index) for index in range(4))),
        array(
            *(prices.kth_price(prices.sorted_prices(columns), k) for k in range(1, 6))
        ),
        prices.rank1_price(columns),
        prices.cheapest_insurers(dict(zip("wxyz", columns)), 2),
        prices.weighted_target_price(columns, weights, costs, 3),
    ).collect()
    for quote, (ranks, sorted_prices, min_price, insurers, weighted_price) in zip(
        quotes, actual, strict=True
    ):
        order = sorted(
            (index for index in range(4) if quote[index] is not None),
            key=quote.__getitem__,
        )
        assert ranks == [
            order.index(index) + 1 if index in order else None for index in range(4)
        ]
        assert sorted_prices == [quote[index] for index in order] + [None] * (
            5 - len(order)
        )
        assert min_price == sorted_prices[0]
        assert insurers == ["wxyz"[index] for index in order[:2]]
        if len(order) < 3:
            assert weighted_price is None
        else:
            weighted_sum = sum(
                quote[index] * weights[index] * costs[index] for index in order[:3]
            )
            assert weighted_price == pytest.approx(
                weighted_sum / sum(weights[index] for index in order[:3])
            )


def test_deduplicate_column_names_is_case_insensitive():
    assert deduplicate_column_names(["a", "A", "a__2", "b"]) == [
        "a",
        "A__2",
        "a__2__2",
        "b",
    ]
