import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest

from quotemarket.llm import cliques, frames, jaccard, key_exchange, tiles
from quotemarket.llm.components import find_component_roots, find_local_roots
from quotemarket.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from quotemarket.llm.shared_keys import count_shared_keys, compute_partial_counts
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_random_words,
    table,
)
from tests.support import records, collect_tuples


def brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.width, 0) + 1)
        return {tuple(words[start : start + config.width]) for start in starts if words}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    threshold = Fraction(str(config.threshold))
    valid_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[index]
    ]
    edges = [
        (src, dst)
        for src in valid_indices
        for dst in valid_indices
        if src != dst
        and len(shingle_sets[src] & shingle_sets[dst])
        >= threshold * len(shingle_sets[src] | shingle_sets[dst])
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    while unmerged_pairs := [
        (rows[a][0], rows[b][0])
        for a, b in edges
        if roots[rows[a][0]] > roots[rows[b][0]]
    ]:
        for src, dst in unmerged_pairs:
            roots[src] = min(roots[src], roots[dst])
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            roots[doc_id],
            sum(src == index for src, _ in edges),
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def generate_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicate groups above and below the threshold, texts sharing a passage, and edge-case rows."""
    rng = random.Random(seed)
    shared_passage, texts = generate_random_words(rng, 40), []
    for num_words, group_size in ((60, 25), (200, 8), (12, 6), (1500, 2)):
        base_words = generate_random_words(rng, num_words)
        texts += [
            apply_random_edits(
                rng, base_words, rng.randrange(num_words // 25 + 2), ["the", "of"]
            )
            for _ in range(group_size)
        ]
    texts += [
        shared_passage + generate_random_words(rng, rng.randrange(20))
        for _ in range(12)
    ]
    texts += [generate_random_words(rng, rng.randrange(1, 80)) for _ in range(15)]
    texts = [" ".join(words) for words in texts]
    texts += [None, "", " \t\n", "", "a b", "A\x0bb", "É b", "é b"]
    texts += ["a b c d e f g", "a b c d e f g h", "x " * 50, "x " * 9]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        rows[30],
        (None, texts[1]),
        (None, None),
        (rows[2][0], texts[27]),
    ]


def test_edges_and_components_match_brute_force(spark):
    rows = generate_corpus(1)
    actual = collect_tuples(find_jaccard_components(table(spark, rows)))
    assert sorted(actual, key=repr) == sorted(
        brute_force_clusters(rows, SimilarityConfig()), key=repr
    )


def test_finds_all_edges_with_small_blocks_and_shards_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(key_exchange, "KEYS_PER_SHARD", 300)
    monkeypatch.setattr(key_exchange, "FAN_OUT", 3)
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    rows = generate_corpus(2)
    config = SimilarityConfig(width=3, threshold=0.8, orders=4)
    actual = collect_tuples(find_jaccard_components(table(spark, rows), config))
    assert sorted(actual, key=repr) == sorted(
        brute_force_clusters(rows, config), key=repr
    )


@pytest.mark.parametrize("fan_out", [256, 2])
def test_counts_shared_keys_with_any_number_of_shuffle_rounds(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(key_exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(key_exchange, "LARGE_BUCKET", 3)
    rng = np.random.default_rng(1)
    key_pool = rng.integers(-(2**63), 2**63, 600)
    owners = rng.integers(-(2**63), 2**63, 60).tolist()
    keys_by_owner = {
        owner: {key_pool[0], *rng.choice(key_pool, index % 25)}
        for index, owner in enumerate(owners)
    } | {7: set()}
    key_counts = Counter(key for keys in keys_by_owner.values() for key in keys)
    rows = [
        (owner, np.array([*keys], np.int64).tobytes())
        for owner, keys in keys_by_owner.items()
    ]
    counts_df = count_shared_keys(
        spark.createDataFrame(rows, "owner bigint, keys binary").coalesce(3), 0
    )
    assert dict(collect_tuples(counts_df)) == {
        owner: sum(key_counts[key] > 1 for key in keys_by_owner[owner])
        for owner in owners
    }


def test_edges_inside_and_outside_cliques_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(cliques, "CROWD_MEMBERS", 3)
    rng = random.Random(6)
    base_words = generate_random_words(rng, 300)
    near_duplicates = [
        (
            1000 + index,
            " ".join(apply_random_edits(rng, base_words, index % 12, ["the", "of"])),
        )
        for index in range(72)
    ]
    rows = [*generate_corpus(3), *near_duplicates, (999, near_duplicates[1][1])]
    actual = collect_tuples(find_jaccard_components(table(spark, rows)))
    assert sorted(actual, key=repr) == sorted(
        brute_force_clusters(rows, SimilarityConfig()), key=repr
    )


def test_clique_members_within_half_max_distance_are_inactive_in_their_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(cliques, "CROWD_MEMBERS", 3)
    set_sizes = [16, 16, 16, 16, 14, 13]
    rows = [(member, list(range(size)), 7) for member, size in enumerate(set_sizes)]
    shingles_df = table(
        spark, rows, "member bigint, shingles array<bigint>, bucket bigint"
    )
    memberships_df = shingles_df.select("member", "bucket")
    marked_df = cliques.mark_active_memberships(
        memberships_df, cliques.find_cliques(shingles_df, memberships_df, (3, 4))
    )
    assert dict(collect_tuples(marked_df.select("member", "active"))) == {
        member: member == 5 for member in range(6)
    }


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = " ".join(generate_random_words(random.Random(3), 200_000))
    rows = [
        (5, long_text),
        (2, long_text + " end"),
        (7, "own"),
        (7, "own"),
        (8, "OWN"),
        (None, "own"),
        (3, None),
        (4, None),
    ]
    deduplicated_rows = records(drop_near_duplicates(table(spark, rows)))
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=repr) == [
        2,
        3,
        4,
        7,
        None,
    ]
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert collect_tuples(find_jaccard_components(table(spark, []))) == []


def test_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    actual = collect_tuples(
        find_component_roots(table(spark, edges, "a bigint, b bigint").select("a", "b"))
    )
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 20)),
        *((node, 100) for node in range(101, 200)),
    ]


def test_local_roots_of_interleaved_paths():
    order = np.random.default_rng(5).permutation(500)
    left, right = (
        np.append(2 * endpoints, 2 * endpoints + 1)
        for endpoints in (order[:-1], order[1:])
    )
    assert find_local_roots(1001, left, right).tolist() == [0, 1] * 500 + [1000]


@pytest.mark.parametrize(
    "settings", [{"width": 0}, {"threshold": 0}, {"threshold": 1.5}, {"orders": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)


def test_partial_counts_have_one_row_per_owner_across_shards(spark):
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, (10, 200))
    rows = [(owner, keys[owner // 2].tobytes()) for owner in range(20)]
    counts_df = compute_partial_counts(
        spark.createDataFrame(rows, "owner bigint, keys binary"),
        40 * key_exchange.KEYS_PER_SHARD,
    )
    assert sorted(collect_tuples(counts_df)) == [(owner, 200) for owner in range(20)]


def test_partial_counts_use_one_python_worker_per_task(spark):
    counts_df = compute_partial_counts(
        spark.createDataFrame([(1, bytes(8))], "owner bigint, keys binary"), 1
    )
    stages = counts_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert [stage.count("InArrow") for stage in stages] == [1, 1, 1]
    assert collect_tuples(counts_df) == []


def test_long_texts_are_shingled_in_small_batches(spark):
    # Synthetic texts of 300 kB each.
    texts_df = spark.range(20, numPartitions=1).selectExpr(
        "id doc_id", "id owner", "binary(repeat('ab ', 100000)) text"
    )
    with patch.object(type(texts_df), "mapInArrow", lambda _, func, schema: func):
        shingle_batches = jaccard._shingle_texts(
            texts_df, SimilarityConfig(), with_sets=True
        )
    batch_sizes = [
        len(batch)
        for batch in shingle_batches(texts_df.toArrow().combine_chunks().to_batches())
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 4
