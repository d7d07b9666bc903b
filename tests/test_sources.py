from datetime import date, datetime
from types import SimpleNamespace

import pytest
from quotemarket.plans.ingest.jobs import latest_snapshot, process_exported_offers
from quotemarket.sources import files, workspace
from quotemarket.sources.delimited import DelimitedLines
from quotemarket.sources.generations import VersionedStore
from quotemarket.sources.schemas import SCHEMAS
from quotemarket.sources.snapshots import snapshot_day
from quotemarket.sources.storage import Storage
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples, write_tables


@pytest.mark.parametrize("suffix", files.FORMATS)
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, suffix):
    schema = "id int, note string, at timestamp_ntz, price double"
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    notes = ["  padded ", 'a,"b";\t\\', "two\nlines", "Żółć" * 5000, "#first", None]
    rows = [(i, note, timestamp, 0.1 + 0.2) for i, note in enumerate(notes)]
    df = create_small_dataframe(spark, [*rows, (9, "", None, float("nan"))], schema)
    files.write_table(
        df.select(*reversed(df.columns)), path := f"{tmp_path}/delivery.{suffix}"
    )
    assert collect_tuples(files.read_tables(spark, [path], schema, multiline=True)) == [
        *rows,
        (9, None, None, None),
    ]


def test_dimensions_are_keyed_by_file_name_and_columns_matched_by_header(
    spark, tmp_path
):
    (tmp_path / "zones.csv").write_text("extra;zone;code;zone\nx;a,b;1;second\n")
    (tmp_path / "cars.json").write_text('{"kw": 55}\n')
    (tmp_path / "notes.txt").write_text("no table")
    tables = files.load_dimensions(
        spark, str(tmp_path), {"zones": "code int, zone string"}
    )
    assert {name: collect_tuples(table) for name, table in tables.items()} == {
        "cars": [(55,)],
        "zones": [(1, "a,b")],
    }
    with pytest.raises(ValueError, match="Unknown suffix"):
        files.read_table(spark, f"{tmp_path}/notes.txt")


def test_delimiter_and_header_are_detected_per_file(spark):
    lines_by_file = {
        "one": [
            'b;"a";b;c,d',
            '1;"x;""y""";2',
            "",
            ';""',
            "3",
            "4; z ;5;6;7",
            f'5;"{"q" * 50_000}"',
        ],
        "two": ["a,b;c", "1,2;3"],
        "header only": ["a\tB"],
    }
    rows = [
        (name, 10 + i, text)
        for name, lines in lines_by_file.items()
        for i, text in enumerate(lines)
    ]
    reader = DelimitedLines(
        create_small_dataframe(spark, rows[::-1], SCHEMAS["export_lines"])
    )
    assert reader.column_names() == ["B", "a", "b", "b;c", "c,d"]
    assert [row[2:] for row in collect_tuples(reader.read({"a": "a", "b": "b"}))] == [
        ('x;"y"', "1"),
        (None, None),
        (None, "3"),
        (" z ", "4"),
        ("q" * 50_000, "5"),
        ("1", None),
    ]


def test_price_columns_with_colliding_sanitized_names_are_all_kept(spark, tmp_path):
    lines = ["a[1]_price,a(1)_price,A(1)_price,file_name,x.y_price", "1,2,3,other,n/a"]
    rows = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]
    offers_df = process_exported_offers(
        spark, write_tables(tmp_path, export_lines=rows)
    )
    assert [row[:3] for row in collect_tuples(offers_df)] == [
        ("f", "A(1)_price", 3.0),
        ("f", "a(1)_price", 1.0),
        ("f", "a(1)_price", 2.0),
    ]


def test_snapshot_day_parses_only_valid_dates():
    assert snapshot_day("2025_March_11") == date(2025, 3, 11)
    assert not any(
        map(
            snapshot_day,
            ["2025_February_30", "2025_march_11", "2025_Mar_11", "2025_March_1", "x"],
        )
    )


@pytest.mark.parametrize(
    ("names", "newest"),
    [
        (
            ["2025_May_06", "2025_June_03", "2026_February_30", "a/b: c"],
            ["2025_June_03"],
        ),
        (["latest"], []),
    ],
)
def test_latest_snapshot_is_selected_by_date(spark, tmp_path, names, newest):
    quotes = [{"id_case": i, "snapshot_name": name} for i, name in enumerate(names)]
    result_df = latest_snapshot(spark, write_tables(tmp_path, crawl_quotes=quotes))
    assert [row.snapshot_name for row in result_df.collect()] == newest


def test_failed_publish_leaves_current_version_unchanged(spark, tmp_path):
    versioned_store = VersionedStore(spark, str(tmp_path))
    storage = Storage(spark)
    with versioned_store.publish(note="first") as first_path:
        storage.create_json(f"{first_path}/value.json", 1)
    with pytest.raises(FileExistsError), versioned_store.publish() as failed_path:
        storage.create_json(f"{failed_path}/value.json", 2)
        storage.create_json(f"{failed_path}/value.json", 3)
    assert list(versioned_store.history()) == [(first_path, {"note": "first"})]
    with versioned_store.publish() as latest_path:
        assert latest_path not in (first_path, failed_path)
    assert versioned_store.current() == latest_path


def test_outputs_use_shared_folder_and_cluster_requires_checkpoint_dir(spark):
    assert workspace.resolve_output_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


@pytest.mark.parametrize("schema", [None, "note string, id int"])
def test_only_files_with_quoted_newlines_are_unsplittable(spark, tmp_path, schema):
    folder = tmp_path / "offers.csv"
    folder.mkdir()
    (folder / "large.csv").write_text(
        "id,note\n" + "".join(f'{key},"a,b"\n' for key in range(5000))
    )
    (folder / "broken 1.csv").write_text("id,note\n" + '-1,"two\nlines"\n' * 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = files.read_table(spark, str(folder), schema, multiline=None)
        partitions_by_note = (
            df.selectExpr("note", "id", "spark_partition_id() as task")
            .toPandas()
            .groupby("note")["task"]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert partitions_by_note.size().to_dict() == {"a,b": 5000, "two\nlines": 1000}
    assert (
        partitions_by_note.nunique()["two\nlines"] == 1
        and partitions_by_note.nunique()["a,b"] > 10
    )
