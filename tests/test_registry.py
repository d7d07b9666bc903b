import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from quotemarket.datasets.processing import process_deliveries
from quotemarket.datasets.registry import FeatureMismatch, Registry
from quotemarket.datasets.roles import Dataset
from quotemarket.market import INSURERS
from quotemarket.plans.ingest.jobs import (
    process_aggregator_quotes,
    process_bought_quotes,
)
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples


def quotes(spark, num_rows, drop_columns=()):
    rows = [(row_id, "x", row_id % 2, 1.5) for row_id in range(num_rows)]
    return Dataset.of(
        create_small_dataframe(
            spark, rows, "id int, fuel string, kw int, `a[1]_price` double"
        ).drop(*drop_columns),
        "id",
    )


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path))


def test_register_increments_version_and_skips_duplicates(spark, registry, tmp_path):
    submissions = [
        (3, ["a", "b"], False),
        (3, ["b", "a"], True),
        (4, ["a", "b"], False),
        (0, [], True),
        (0, [], False),
    ]
    results = [
        registry.register(quotes(spark, n), "s", "test", *args)
        for n, *args in submissions
    ]
    assert [(status, entry.name, entry.num_rows) for status, entry in results] == [
        ("written", "s_v1", 3),
        ("duplicate", "s_v1", 3),
        ("written", "s_v2", 4),
        ("written", "s_benchmark_v1", 0),
        ("duplicate", "s_benchmark_v1", 0),
    ]
    assert len(list((tmp_path / "data").iterdir())) == registry.table().count() == 3
    entry = Registry(spark, str(tmp_path)).entry("s_v1")
    assert entry.roles.targets == ["a(1)_price"] and entry.size_bytes > 0
    assert entry.features == {"fuel": {"dtype": "string"}, "kw": {"dtype": "int"}}


def test_failed_write_does_not_register_dataset(spark, registry):
    failing_dataset = Dataset.of(
        spark.range(3).withColumn("x", raise_error("stopped").cast("int")), "id"
    )
    with pytest.raises(PySparkException):
        registry.register(failing_dataset, "s", "test", ["a"])
    assert registry.register(quotes(spark, 2), "s", "test", ["a"]).entry.name == "s_v1"


def test_dummy_encoding_is_recorded_in_column_roles(spark, registry):
    entry = registry.register(
        quotes(spark, 2), "s", "test", ["a"], encoding="dummy"
    ).entry
    assert entry.roles.model == ["kw", "fuel__x__dummy", "fuel__nan__dummy"]
    assert collect_tuples(
        registry.load(entry.name).load_features("a(1)_price").rows
    ) == [(0, 0, 1, 0, 1.5), (1, 1, 1, 0, 1.5)]


def test_merge_is_idempotent_and_requires_matching_features(spark, registry):
    for name, dataset in {
        "a": quotes(spark, 2),
        "b": quotes(spark, 3),
        "c": quotes(spark, 3, ["kw"]),
    }.items():
        registry.register(dataset, "s", "test", [name])
    status, merged_entry = registry.merge("s", ["s_v1", "s_v2"])
    assert (status, merged_entry.name, merged_entry.num_rows) == ("written", "s_v4", 5)
    assert merged_entry.processed_data_used == ["s_v1", "s_v2"]
    entries_before = registry.entries()
    assert registry.merge("s", ["s_v2", "s_v1"]) == (
        "duplicate",
        entries_before["s_v4"],
    )
    with pytest.raises(FeatureMismatch) as exc_info:
        registry.merge("s", ["s_v1", "s_v3"])
    assert exc_info.value.differing == ["kw"] and registry.entries() == entries_before


def test_remove_allows_name_reuse_and_deletes_only_owned_files(
    spark, registry, tmp_path
):
    first_entry, second_entry = (
        registry.register(quotes(spark, n), "s", "test", [str(n)]).entry for n in (5, 6)
    )
    assert registry.remove("s_v1") and not (tmp_path / first_entry.location).exists()
    with pytest.raises(LookupError):
        registry.remove("s_v9")
    assert (
        registry.register(quotes(spark, 1), "s", "test", ["new"]).entry.name == "s_v1"
    )
    assert registry.load("s_v1").rows.count() == 1

    assert not Registry(spark, str(tmp_path)).remove("s_v2")
    assert (
        list(registry.entries()) == ["s_v1"]
        and (tmp_path / second_entry.location).exists()
    )


@pytest.mark.parametrize(
    ("source", "naming", "error"),
    [
        ("unheard_of", {"names": []}, ValueError),
        ("crawler", {}, ValueError),
        ("crawler", {"names": ["a"], "names_file": "names.txt"}, ValueError),
        ("crawler", {"names": ["absent"]}, FileNotFoundError),
    ],
)
def test_process_deliveries_rejects_invalid_arguments(
    spark, registry, tmp_path, source, naming, error
):
    with pytest.raises(error):
        process_deliveries(spark, registry, "s", source, str(tmp_path), {}, **naming)


def test_load_features_keeps_only_target_insurer_tariff_columns(
    spark, rough_dir, registry, tmp_path
):
    process_bought_quotes(spark, rough_dir, str(tmp_path))
    dataset = registry.load("bought_quotes_v1")
    assert dataset.roles.targets == [f"{insurer}_price" for insurer in INSURERS]
    assert {
        "is_recent",
        "postal_code_2",
        "faxel_territory",
        "faxel_age_bracket",
    } <= set(dataset.roles.model)
    features_df = dataset.load_features("brelo_price").rows
    insurer_columns = {
        name for name in features_df.columns if name.startswith(INSURERS)
    }
    assert insurer_columns == {"brelo_price", "brelo_territory", "brelo_age_bracket"}
    assert features_df.where("brelo_price is null").isEmpty()


def test_load_features_keeps_price_outlier_flag_for_log_target(
    spark, rough_dir, registry, tmp_path
):
    process_aggregator_quotes(spark, rough_dir, str(tmp_path))
    dataset = registry.load("aggregator_v1")
    assert sum(dataset.notes["removed_by_rule"].values()) > 0
    columns = dataset.load_features("log_arvix_price").rows.columns
    assert [name for name in columns if "price" in name] == [
        "arvix_price_outlier",
        "log_arvix_price",
    ]
