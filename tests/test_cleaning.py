import pytest
from pyspark.sql.functions import col

from quotemarket.operators import cleaning, encoding, profiling
from quotemarket.sources.files import write_and_reload
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples


def test_align_schema_coalesces_renames_drops_and_enforces_required_columns(spark):
    legacy_df = create_small_dataframe(
        spark,
        [
            (1, None, 5.0, "a", 1111.7),
            (2, 3.0, 5.0, "b", 2222.0),
            (3, None, None, "c", None),
        ],
        "junk int, new double, legacy double, before string, code double",
    )
    renames = {"legacy": "new", "before": "after", "absent": "other"}
    aligned_df = cleaning.align_schema(
        legacy_df, ["junk", "absent"], renames, {"code": "int"}
    )
    assert aligned_df.columns == ["new", "after", "code"]
    assert collect_tuples(aligned_df) == [(5.0, "a", 1111), (3.0, "b", 2222)]


def test_fill_defaults_fills_nulls_and_adds_missing_columns(spark):
    df = cleaning.fill_defaults(
        create_small_dataframe(spark, [(1,), (None,)], "a int"), {"a": 9, "b": "x"}
    )
    assert collect_tuples(df) == [(1, "x"), (9, "x")]


def test_column_names_are_sanitized_and_deduplicated(spark):
    df = create_small_dataframe(spark, [(1, 2, 3, 4)], "a int, b int, c int, d int")
    sanitized_df = cleaning.sanitize_names(df.toDF("x[a/b]", "x(a&b)", "y<25", "z"))
    assert sanitized_df.columns == ["x(a&b)", "x(a&b)__2", "y{25", "z"]
    assert collect_tuples(
        cleaning.drop_duplicate_columns(df.toDF("a", "b", "a", "b"))
    ) == [(1, 2)]
    assert cleaning.target_columns(
        ["a_price", "b-price", "c-isolated_price", "price_a"]
    ) == [
        "a_price",
        "b-price",
        "c-isolated_price",
    ]


def test_log_targets_only_for_prices_above_one(spark):
    df = create_small_dataframe(
        spark, [(2.0, 1.0, None), (None, 9.0, None)], "a double, b double, c double"
    )
    assert cleaning.with_log_targets(df, df.columns).columns == ["a", "b", "c", "log_a"]


def test_drop_negative_predictions_keeps_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, None, None), (2, 5.0, -1.0), (3, 0.0, None)],
        "id int, a double, b double",
    )
    assert [
        row[0]
        for row in collect_tuples(cleaning.drop_negative_predictions(df, ["a", "b"]))
    ] == [1, 3]


def test_business_rules_report_first_failure_and_reject_nulls(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (0, 0), (None, 1), (1, 0)], "a int, b int"
    )
    valid_df, rejected_counts = cleaning.business_rule_filter(
        df, {"a": col("a") > 0, "b": col("b") > 0}
    )
    assert (collect_tuples(valid_df), rejected_counts) == ([(1, 1)], {"a": 2, "b": 1})


def test_unseen_categories_are_treated_as_missing(spark):
    train_df = create_small_dataframe(
        spark, [("b",), ("É",), ("Z",), (None,)], "maker string"
    )
    categories = encoding.category_table(train_df, ["maker"])
    new_df = create_small_dataframe(
        spark, [("b",), ("B",), ("É",), (None,)], "maker string"
    )
    encoded_df = encoding.ordinal_encode(
        new_df, categories, {"maker": "code"}, unknown=-1
    )
    assert dict(encoded_df.collect()) == {"b": 1, "É": 2, "B": -1, None: -1}
    assert collect_tuples(encoding.align_categories(new_df, categories, ["maker"])) == [
        ("b",),
        ("É",),
        (None,),
        (None,),
    ]


def test_dummy_encoding_round_trips_through_storage(spark, tmp_path):
    fuels = ["Benzin", "benzin", "a.b `c`", "x#y", "", None]
    df = create_small_dataframe(spark, list(enumerate(fuels)), "id int, fuel string")
    manifest = encoding.feature_manifest(df, ["id", "fuel"], dummies=["fuel"])
    encoded_df = write_and_reload(
        encoding.dummy_encode(df, manifest), str(tmp_path / "encoded")
    )
    assert encoded_df.columns == encoding.expand_manifest(manifest)
    assert all(sum(row[1:]) == 1 for row in encoded_df.collect())
    assert collect_tuples(
        encoding.dummy_decode(encoded_df, manifest)
    ) == collect_tuples(df)
    assert encoding.fingerprint(df) != encoding.fingerprint(
        df.replace("Benzin", "benzin")
    )


def test_profiling_handles_null_constant_and_large_magnitude_columns(spark):
    rows = [
        (None, 4.0, 1e12 + offset, 7.0 if offset == 0 else None) for offset in range(3)
    ]
    df = create_small_dataframe(
        spark, rows, "empty double, same double, far double, single double"
    )
    stats = {
        row.feature: row[1:5]
        for row in profiling.describe_features(df, df.columns).collect()
    }
    assert stats == {
        "empty": (0, 0, None, None),
        "same": (3, 1, 4.0, 0.0),
        "far": (3, 3, 1e12 + 1, pytest.approx(1.0)),
        "single": (1, 1, 7.0, None),
    }
    skewness_df = profiling.skewness_report(df, ["same", "single"]).where(
        "form = 'raw'"
    )
    assert collect_tuples(skewness_df) == [
        ("same", "raw", 3, 0.0),
        ("single", "raw", 1, None),
    ]
    assert collect_tuples(profiling.value_distribution(df, ["empty", "same"])) == [
        ("same", "0", 3, 100.0)
    ]


def test_value_distribution_enforces_exact_cardinality_limit(spark):
    df = spark.range(61).selectExpr(
        "string(id) as many", "string(least(id, 59)) as few"
    )
    assert collect_tuples(
        profiling.value_distribution(df, df.columns).groupBy("feature").count()
    ) == [("few", 60)]
