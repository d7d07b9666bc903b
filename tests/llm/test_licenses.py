import random
import re
from collections import defaultdict

import pytest

from quotemarket.llm import licenses
from quotemarket.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from quotemarket.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_native_plan,
    apply_random_edits,
    table,
)
from tests.support import records


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def test_finds_exact_template_matches_at_any_position(spark, capsys):
    rng = random.Random(1)
    templates = [
        *FAMILY_NAMES,
        Template("echo", "cc cc cc cc"),
        Template("one", "gnu"),
        Template("none", "..."),
    ]
    fragments = [
        "GNU General Public",
        "general public",
        "license",
        "Apache",
        "cc",
        "CC cc",
        "BY",
        "MİT",
        "mit",
        "éMIT",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n_")
            for _ in range(rng.randrange(30))
        )
        for _ in range(80)
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, texts[6]),
        (None, texts[7]),
        (90, None),
        (91, ""),
    ]
    scanned_df = scan_licenses(table(spark, rows), templates)
    results = records(scanned_df)
    assert len(results) == len(rows)
    for row in results:
        words = tokenize(row["text"])
        expected = [
            (start, start + len(phrase), template.label)
            for start in range(len(words))
            for template in templates
            if (phrase := tokenize(template.text))
            and words[start : start + len(phrase)] == phrase
        ]
        assert row["n_words"] == len(words)
        assert [
            (span["start"], span["end"], span["label"]) for span in row["licenses"]
        ] == sorted(expected)
    assert_extra_columns_preserved(results)
    assert_native_plan(scanned_df, capsys)


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    notice = [
        word.decode()
        for word in tokenize(
            next(template.text for template in NOTICES if template.label == "mit")
        )
    ]
    texts = [
        ["filler"] * 200_000 + notice,
        ["intro", *notice[:12], "two", "more", *notice[12:30], *notice[31:]],
        notice + notice,
        notice[: len(notice) // 2],
        notice[25:] + ["gap"] * 40 + notice[:25],
    ]
    results = records(
        scan_licenses(
            table(
                spark, [(index, " ".join(words)) for index, words in enumerate(texts)]
            )
        )
    )
    size = len(notice)
    assert {
        row["doc_id"]: [
            (span["start"], span["end"], span["score"]) for span in row["licenses"]
        ]
        for row in results
    } == {
        0: [(200_000, 200_000 + size, 1.0)],
        1: [(1, size + 2, (size - 1) / (size + 1))],
        2: [(0, size, 1.0), (size, 2 * size, 1.0)],
        3: [],
        4: [],
    }


def brute_force_template_spans(
    words: list[str], phrase: list[str], min_score: float
) -> list[tuple]:
    """Return (start, end, score) for each match by comparing all word trigrams of the text and the template."""
    diagonals, runs, spans = defaultdict(set), [], []
    for start in range(len(words) - 2):
        for offset in range(len(phrase) - 2):
            if words[start : start + 3] == phrase[offset : offset + 3]:
                diagonals[start - offset].update(range(offset, offset + 3))
    for diagonal in sorted(diagonals):
        if not runs or diagonal - runs[-1][-1] > 5:
            runs.append([])
        runs[-1].append(diagonal)
    for run in runs:
        template_offsets = {
            offset for diagonal in run for offset in diagonals[diagonal]
        }
        text_offsets = {
            offset + diagonal for diagonal in run for offset in diagonals[diagonal]
        }
        start = min(text_offsets)
        end = max(text_offsets) + 1
        spans.append(
            (
                start,
                end,
                min(len(template_offsets), len(text_offsets))
                / max(len(phrase), end - start),
            )
        )
    return sorted(span for span in spans if span[2] >= min_score)


@pytest.mark.parametrize("slice_chars", [licenses.SLICE_CHARS, 30])
def test_fuzzy_spans_match_brute_force_with_and_without_template_slicing(
    spark, monkeypatch, slice_chars
):
    monkeypatch.setattr(licenses, "SLICE_CHARS", slice_chars)
    rng, letters = random.Random(2), "abcdefghij"
    phrase = rng.choices(letters, k=30)
    texts = [
        rng.choices(letters, k=20)
        + apply_random_edits(rng, phrase * 2, rng.randrange(30), letters)
        for _ in range(80)
    ]
    docs = table(spark, [(index, " ".join(words)) for index, words in enumerate(texts)])
    rows = sorted(
        records(scan_licenses(docs, [Template("own", " ".join(phrase), 0.6)])),
        key=lambda row: row["doc_id"],
    )
    expected = [brute_force_template_spans(words, phrase, 0.6) for words in texts]
    assert [
        [(span["start"], span["end"], span["score"]) for span in row["licenses"]]
        for row in rows
    ] == expected
    assert {len(spans) for spans in expected} == {0, 1, 2}


def test_no_documents_or_no_templates(spark):
    assert records(scan_licenses(table(spark, []))) == []
    assert [
        row["licenses"]
        for row in records(scan_licenses(table(spark, [(1, "MIT License")]), []))
    ] == [[]]
