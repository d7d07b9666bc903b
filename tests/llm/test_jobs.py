"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from quotemarket.llm import jobs
from quotemarket.llm.tables import SCHEMAS
from tests.llm.support import (
    assert_extra_columns_preserved,
    query_corpus,
    generate_random_words,
    table,
)
from tests.support import assert_same_rows, records


def write_corpus_tables(spark, corpus_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            table(spark, rows, SCHEMAS[name]).toArrow(), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "nearest_embeddings",
        "contamination_report",
        "archived_pages",
        "ranked_documents",
    ],
)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        records(getattr(jobs, name)(spark, data_dir)),
        query_corpus(data_dir, jobs.read_reference_sql(name)),
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in query_corpus(data_dir, "select doc_id, lang from documents")
    }
    held_out_rows = [
        row
        for row in records(jobs.language_predictions(spark, data_dir))
        if row["held_out"]
    ]
    assert 0.2 < len(held_out_rows) / len(true_labels) < 0.3
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)
    assert sum(row["rejected"] for row in held_out_rows) <= 0.02 * len(held_out_rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl"}
    predictions = []
    labeled_texts = [
        (lang, " ".join(generate_random_words(rng, 20, alphabets[lang])))
        for lang in [*alphabets] * 20
    ]
    for held_out_label in ("aa", "zz"):
        rows = [
            (
                doc_id,
                text,
                held_out_label if crc32(str(doc_id).encode()) % 4 == 2 else lang,
                None,
                None,
            )
            for doc_id, (lang, text) in enumerate(labeled_texts)
        ]
        (tmp_path / held_out_label).mkdir()
        predictions.append(
            records(
                jobs.language_predictions(
                    spark,
                    write_corpus_tables(
                        spark, tmp_path / held_out_label, documents=rows
                    ),
                )
            )
        )
    assert_same_rows(*predictions)


def test_personal_data_license_and_url_reports(spark, tmp_path):
    # The email addresses are synthetic.
    text = "a@b.org, c (at) d.org: CC BY-NC or the MIT License"
    pages = [
        (1, "http://example.com/de/1", None),
        (2, "http://example.com/login", None),
    ]
    corpus_dir = write_corpus_tables(
        spark, tmp_path, documents=[(1, text, None, None, None)], pages=pages
    )
    [pii_row] = records(jobs.personal_data_report(spark, corpus_dir))
    [license_row] = records(jobs.license_report(spark, corpus_dir))
    digest = hashlib.sha256(b"email:0:7").hexdigest()
    assert list(pii_row.values()) == [1, 1, 0, 0, 0, digest, "email:0:7,email:9:21", 1]
    assert list(license_row.values()) == [
        1,
        14,
        2,
        7,
        12,
        "cc-by,mit",
        "cc-by,cc-by-nc,mit",
        1.0,
    ]
    verdicts = {
        row["page_id"]: (row["rule"], row["verdict"])
        for row in records(jobs.url_verdicts(spark, corpus_dir))
    }
    assert verdicts == {1: ("example.com/de/", "block"), 2: (None, "block")}


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst"}
    languages = [*alphabets] * 15
    texts = [
        " ".join(generate_random_words(rng, 120, alphabets[lang])) for lang in languages
    ]
    rows = [
        (index, text, languages[index], f"source {index % 3}", len(text))
        for index, text in enumerate(texts)
    ]
    rows += [
        (40, "12 34", "aa", None, 5),
        (41, None, None, None, None),
        (42, texts[0], "aa", None, None),
        (43, texts[2] + " abc defg habc", "aa", None, None),
        rows[4],
        (44, texts[6] + " abc defg habc" * 4, "aa", None, None),
    ]
    benchmark = [(1, " ".join(texts[5].split()[30:45]).upper())]
    corpus_dir = write_corpus_tables(
        spark, tmp_path, documents=rows, benchmark=benchmark
    )
    output_rows = records(corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out"))

    stage_outputs = {
        stage: pq.read_table(tmp_path / "out" / stage)
        for stage, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {
        stage: sorted(output["doc_id"].to_pylist())
        for stage, output in stage_outputs.items()
    } == {
        "language_id": sorted([*range(30), 4, 42, 43, 44]),
        "line_dedup": sorted([*range(30), 4, 44]),
        "near_duplicates": [*range(30)],
        "decontamination": [*range(5), *range(6, 30)],
    }
    assert all(
        output.column_names == pq.read_schema(tmp_path / "documents.parquet").names
        for output in stage_outputs.values()
    )
    assert abs(len(output_rows) - 1.5 * 29) <= 3
    assert 5 not in {row["doc_id"] for row in output_rows}
    assert_extra_columns_preserved(output_rows)


def test_pipeline_keeps_first_long_duplicate_intact_and_numbers_its_copies(
    spark, tmp_path
):
    long_text = " ".join(generate_random_words(random.Random(3), 60_000))
    docs_df = table(
        spark,
        [(doc_id, long_text, "aa", "web", None) for doc_id in (2, 1)],
        SCHEMAS["documents"],
    )
    docs_df.withColumn("copy_no", lit("old")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_rows = records(
        corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path, benchmark=[]))
    )
    assert {(row["doc_id"], row["text"]) for row in output_rows} == {(1, long_text)}
    assert sorted(row["copy_no"] for row in output_rows) in ([1], [1, 2])


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    assert (
        records(
            corpus_pipeline.run(
                spark, write_corpus_tables(spark, tmp_path, documents=[], benchmark=[])
            )
        )
        == []
    )
