import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quotemarket.llm import lexical_search, postings, varints
from quotemarket.llm.lexical_search import LexicalIndex
from quotemarket.llm.max_score import Bm25, Searcher
from quotemarket.llm.words import WORD
from tests.llm.support import generate_random_words, table
from tests.support import collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").encode().lower().decode())


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    total_tokens = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq[term] + 1))
        )
        for term in doc_freq
    }

    def score(tf: Counter, terms: set[str]) -> int:
        length_norm = k1 * (100 - b + b * tf.total() * len(term_freqs) // total_tokens)
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in terms & {*tf}
        )

    query_terms, results = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))
    for item_id, terms in query_terms.items():
        top_k = sorted((-score(tf, terms), doc_id) for doc_id, tf in term_freqs)[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return results


def generate_skewed_texts(seed: int, count: int, max_words: int) -> list[tuple]:
    """Generate (id, text) rows with Zipf-distributed word frequencies, as in natural language."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(random.Random(0), 1500)
    weights = np.cumsum(1 / np.arange(1, 1501)).tolist()
    texts = (
        " ".join(
            rng.choices(vocabulary, cum_weights=weights, k=rng.randint(1, max_words))
        )
        for _ in range(count)
    )
    return list(zip(rng.sample(range(-count, count), count), texts, strict=True))


def search(spark, base_dir, docs, items, k, *bm25_params) -> list[tuple]:
    conflicting_columns = dict.fromkeys(
        ["term", "score", "rank", "shard"], lit("extra")
    )
    LexicalIndex.build(
        table(spark, docs).withColumns(conflicting_columns), f"{base_dir}/index"
    )
    queries_df = table(spark, items, ITEMS_SCHEMA).withColumns(conflicting_columns)
    results_df = LexicalIndex(spark, f"{base_dir}/index").search(
        queries_df, k, *bm25_params
    )
    assert results_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    return sorted(collect_tuples(results_df), key=repr)


def test_varints_round_trip_across_int64_range():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**40, 2**63 - 1, -1, -(2**63)])
    data, offsets = varints.encode(values)
    assert np.diff(offsets).tolist() == [1, 1, 1, 2, 2, 3, 6, 9, 10, 10]
    assert varints.decode(data).tolist() == values.tolist()


@pytest.mark.parametrize(
    ("block", "k", "k1", "b"),
    [(1, 1, 20, 50), (4, 3, 12, 100), (8, 5, 0, 0), (64, 2000, 20, 75)],
)
def test_shard_search_returns_exact_top_k_and_skips_most_blocks(
    monkeypatch, block, k, k1, b
):
    monkeypatch.setattr(postings, "BLOCK_POSTINGS", block)
    docs = generate_skewed_texts(1, 1200, 120)
    items = generate_skewed_texts(2, 25, 12)
    rows = postings.build_inverted_index(
        [doc_id for doc_id, _ in docs], [text.encode() for _, text in docs]
    )
    shard = postings.Shard(
        pa.concat_tables(map(pa.table, rows), promote_options="default")
    )
    scorer = Bm25(len(docs), int(shard.lengths.sum()), k1, b)
    doc_freq = dict(
        zip(rows[1]["term"].to_pylist(), rows[1]["df"].to_pylist(), strict=True)
    )
    searcher = Searcher(shard, scorer)
    results = []
    total_blocks = 0
    for item_id, text in items:
        query = {
            term: scorer.weight(doc_freq.get(term, 0)) for term in text.encode().split()
        }
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(zip(*searcher.best(query, k), strict=True), 1)
        ]
        total_blocks += sum(math.ceil(doc_freq.get(term, 0) / block) for term in query)
    assert results == brute_force_bm25(docs, items, k, k1, b)
    assert (
        searcher.blocks_read == total_blocks
        if k > len(docs)
        else searcher.blocks_read < 0.35 * total_blocks
    )


def test_search_across_shards_tiers_and_batches_matches_brute_force(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 900)
    monkeypatch.setattr(lexical_search, "QUERY_BATCH_BYTES", 3000)
    monkeypatch.setattr(postings, "BLOCK_POSTINGS", 2)
    docs = generate_skewed_texts(3, 600, 40)
    items = generate_skewed_texts(4, 20, 10)
    # Duplicate texts tie across shards, exactly at the score threshold that later tiers must reach.
    docs += [
        (doc_id, items[0][1])
        for doc_id in random.Random(5).sample(range(1000, 2000), 200)
    ]
    random.Random(6).shuffle(docs)
    assert search(spark, tmp_path, docs, items, 7, 12, 75) == sorted(
        brute_force_bm25(docs, items, 7, 12, 75), key=repr
    )
    assert len(list(tmp_path.glob("index/tier=*"))) > 2


def test_handles_edge_case_rows_and_very_long_texts(spark, tmp_path):
    long_text = " ".join(generate_random_words(random.Random(7), 100_000))
    docs = [
        (1, None),
        (2, ""),
        (3, " ,;_ "),
        (None, "apple"),
        (4, "Apple_PIE\x00apple"),
        (5, "twice apple"),
        (5, "twice apple"),
        (5, "pie"),
        (6, "École école straße😀"),
        (7, f"{long_text} final"),
        (8, "apple " * 200_000),
    ]
    items = [
        (1, "APPLE apple"),
        (2, None),
        (3, ""),
        (4, "unheard0"),
        (None, "pie"),
        (5, "École"),
        (5, "twice"),
        (6, "final"),
        (7, long_text[:30_000]),
        (8, "STRAßE😀!"),
    ]
    results = search(spark, tmp_path, docs, items, 3)
    assert results == sorted(brute_force_bm25(docs, items, 3), key=repr)
    assert {row[0] for row in results} == {None, 1, 5, 6, 7, 8}


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_inputs_return_no_rows(spark, tmp_path, docs, items):
    assert search(spark, tmp_path, docs, items, 5) == []


def test_term_in_every_document_has_zero_weight(spark, tmp_path):
    docs = [(doc_id, "the" if doc_id else "the end") for doc_id in range(600)]
    assert [
        row[:3]
        for row in search(spark, tmp_path, docs, [(1, "the"), (2, "the end")], 5)
    ] == [(2, 1, 0)]
