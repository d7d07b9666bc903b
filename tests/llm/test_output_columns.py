"""Test that an operator's output columns overwrite input columns of the same name, regardless of case or type."""

import pytest
from pyspark.sql.functions import create_map, lit

from quotemarket.llm.decontamination import mark_contamination
from quotemarket.llm.language import identify_language, train_language_model
from quotemarket.llm.licenses import scan_licenses
from quotemarket.llm.lines import dedupe_lines
from quotemarket.llm.mixing import Mixture, fixed_weights, plan_mix
from quotemarket.llm.pii import find_personal_data
from quotemarket.llm.urls import LOW_VALUE_RULES, classify_urls, create_rule_table
from quotemarket.sources.tables import create_small_dataframe
from tests.support import records

CASES = {
    "contamination": (
        lambda docs: mark_contamination(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        {
            "n_words": 2,
            "n_hit": 2,
            "spans": [{"start": 0, "end": 2}],
            "item_ids": [1],
            "contaminated": True,
        },
    ),
    "language": (
        lambda docs: identify_language(docs, train_language_model(docs)),
        {"lang_pred": "en", "score": 1.0, "rejected": False},
    ),
    "licenses": (scan_licenses, {"n_words": 2, "licenses": []}),
    "lines": (dedupe_lines, {"exact_repeats": [], "near_repeats": []}),
    "mix": (
        lambda docs: plan_mix(docs, Mixture(fixed_weights({"web": 1}))),
        {"size": 2, "source_size": 2, "target": 2.0, "copies": 1},
    ),
    "personal data": (find_personal_data, {"personal_data": []}),
    "urls": (
        lambda pages: classify_urls(
            pages, create_rule_table(pages.sparkSession, LOW_VALUE_RULES)
        ),
        {"host": "example.org", "path": "/", "rule": None, "verdict": "allow"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_output_overwrites_input_column_with_same_name(spark, case):
    operator, outputs = CASES[case]
    input_row = {
        "doc_id": 1,
        "text": "two words",
        "lang": "en",
        "source": "web",
        "url": "http://example.org/",
    }
    schema = "doc_id int, text string, lang string, source string, url string"
    input_df = create_small_dataframe(spark, [tuple(input_row.values())], schema)
    conflicting_df = input_df.withColumns(
        {name.upper(): create_map(lit("old"), lit(0)) for name in outputs}
    )
    assert records(operator(conflicting_df)) == [input_row | outputs]
