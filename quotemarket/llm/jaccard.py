"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global token orderings.

If two similar sets are sorted by the same global token ordering, their prefixes share a token, where a set of ``n``
tokens has a prefix of length ``n - ceil(threshold * n) + 1``. This holds for any ordering, so a pair must pass the
filter under several before it is verified (Rong et al., "Efficient and Scalable Processing of String Similarity Join").
The first ordering puts rare shingles first and generates the candidates; the others are independent permutations.
Exact duplicates are collapsed before comparison, and links within a clique of near-identical texts are counted without
pairwise verification.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quotemarket.llm.cliques import find_cliques, mark_active_memberships
from quotemarket.llm.components import find_component_roots, find_local_roots
from quotemarket.llm.frames import (
    filter_by_keys,
    slice_batches,
    scratch_table,
    unique_column_name,
)
from quotemarket.llm.shared_keys import count_shared_keys
from quotemarket.llm.tiles import Tile, Tiling
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.operators.ordering import top_k_per_group
from quotemarket.sources.workspace import checkpoint, small_batches

# Extra fraction of the hash space, beyond what a prefix covers, that is screened for shingles unique to one text.
_SCREEN_MARGIN = 0.15
_WORDS_PER_STEP = 2**20
# Bytes of text shingled per output batch. Shingles take several times the memory of their text.
_TEXT_BYTES_AT_ONCE = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked when the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    ``orders`` is the number of token orderings used to filter candidates. It affects performance, never the result.
    """

    width: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self):
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and orders must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), which avoids rounding errors for pairs exactly on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of the Jaccard similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links`` (the number
    of directly linked rows) for every input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields one
    shingle; a null or blank text yields none and has no links. Duplicate rows link to each other. Rows that share an
    id are compared individually and assigned to the same component. Rows with a null id are not compared and get a
    null component. Shingles are compared as 64-bit hashes. Texts are never truncated, and empty input returns no rows.
    """
    with small_batches(docs.sparkSession):
        return _compute_components(docs, config)


def _compute_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("owner"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    can_link = "doc_id is not null and size > 0"
    with scratch_table(
        _shingle_texts(texts, config, with_sets=False), "screened-shingles", "none"
    ) as shingled:
        doc_digests = checkpoint(shingled.select("doc_id", "digest", "size"))
        candidates = _filter_by_shared_prefix(
            texts.where("doc_id is not null"), shingled.where(can_link), config
        )
    linkable = doc_digests.where(can_link)
    groups = checkpoint(
        linkable.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
    )

    sets = (
        _shingle_texts(candidates, config, with_sets=True)
        .select("digest", "shingles")
        .dropDuplicates(["digest"])
    )
    sets = checkpoint(
        sets.join(groups, "digest").withColumn("member", monotonically_increasing_id())
    )
    links = checkpoint(_find_verified_links(sets, config))

    duplicate_links = linkable.join(groups.where("copies > 1"), "digest").select(
        "doc_id", "first"
    )
    roots = find_component_roots(links.select("first", "root").union(duplicate_links))
    counts = links.select("digest", "partners").union(
        groups.where("copies > 1").selectExpr("digest", "copies - 1")
    )
    link_totals = checkpoint(
        counts.groupBy("digest").agg(F.sum("partners").alias("partners"))
    )
    return (
        doc_digests.join(link_totals, "digest", "left")
        .join(roots, col("doc_id") == col("node"), "left")
        .selectExpr(
            "doc_id",
            "size as n_shingles",
            "coalesce(root, doc_id) as component_id",
            "if(doc_id is null, 0, coalesce(partners, 0)) as n_links",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by text. Rows with a null id are all kept."""
    id_counts = (
        find_jaccard_components(docs, config)
        .where("doc_id is not null")
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected = checkpoint(id_counts.where("doc_id != component_id or count > 1"))
    unaffected = filter_by_keys(
        docs, col("doc_id"), affected.select("doc_id"), "left_anti"
    )
    tied_docs = filter_by_keys(
        docs, col("doc_id"), affected.where("doc_id = component_id").select("doc_id")
    )
    rank_col = unique_column_name(docs, "_place")
    return unaffected.union(
        top_k_per_group(tied_docs, ["doc_id"], ["text"], 1, rank_col).drop(rank_col)
    )


def _make_hash_multipliers(count: int, salt: bytes) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(salt, seed) | 1 for seed in range(count)], np.uint64
    ).view(np.int64)


def _hash_shingles(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct shingle hashes. Each is a position-weighted sum of its word hashes."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().split()), np.uint64
    ).view(np.int64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(np.correlate(word_hashes, weights[: len(word_hashes)]))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _max_screened_hash(config: SimilarityConfig) -> int:
    """Return the inclusive upper bound of the screened shingle hash range."""
    return (
        min(math.floor((1 - config.threshold + _SCREEN_MARGIN) * 2**64), 2**64 - 1)
        - 2**63
    )


def _shingle_texts(
    texts: DataFrame, config: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute the ``digest`` and ``size`` of each text's shingle set.

    Also returns all ``shingles`` if ``with_sets`` is true, or else the screened ``keys`` and their count, ``screened``.
    """
    weights = _make_hash_multipliers(config.width, b"place")
    max_hash = _max_screened_hash(config)

    def build_shingle_columns(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        if with_sets:
            return {"shingles": pa.array(sets, pa.list_(pa.int64()))}
        keys = [
            hashes[: hashes.searchsorted(max_hash, "right")].tobytes()
            for hashes in sets
        ]
        return {
            "screened": pa.array((len(buf) // 8 for buf in keys), pa.int64()),
            "keys": pa.array(keys, pa.binary()),
        }

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
            sets = [_hash_shingles(text.as_py(), weights) for text in batch["text"]]
            columns = {
                "doc_id": batch["doc_id"],
                "owner": batch["owner"],
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
            }
            yield pa.record_batch(columns | build_shingle_columns(sets))

    fields = "shingles array<bigint>" if with_sets else "screened bigint, keys binary"
    return texts.mapInArrow(
        shingle_batches,
        f"doc_id bigint, owner bigint, digest binary, size bigint, {fields}",
    )


def _min_overlap(size: Column, config: SimilarityConfig) -> Column:
    numerator, denominator = config.ratio
    return ceil(size.cast("bigint") * numerator / denominator)


def _filter_by_shared_prefix(
    texts: DataFrame, keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts whose rarest-first prefix provably contains only shingles unique to that text.

    This applies to most texts, and screening part of the hash space is enough to prove it. Unscreened shingles count
    as shared, so a linked text is never dropped. ``keys`` holds the screened keys and is not read after this returns.
    """
    shared = count_shared_keys(keys, keys.agg(F.sum("screened")).first()[0] or 0)
    sizes = keys.groupBy("owner").agg(
        F.min("size").alias("size"), F.max(expr("size - screened")).alias("unscreened")
    )
    can_link = col("unscreened") + coalesce("shared", lit(0)) >= _min_overlap(
        col("size"), config
    )
    return filter_by_keys(
        texts,
        col("owner"),
        sizes.join(shared, "owner", "left").where(can_link).select("owner"),
    )


def _build_rarest_first_prefixes(
    sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For each ``member``, return the shared shingles in its ``prefix`` and the candidate ``buckets`` they map to.

    A shingle's bucket id is the smallest member that contains it. Near duplicates share thousands of shingles but few
    bucket ids, so each set is replicated only a few times in the shuffle rather than once per shingle.
    """
    postings = sets.select(
        "member",
        F.size("shingles").alias("weight"),
        explode("shingles").alias("shingle"),
    )
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("member").alias("bucket")
    )
    shared = postings.join(checkpoint(counts.where("holders > 1")), "shingle")
    ranked = shared.groupBy("member", "weight").agg(
        sort_array(collect_list(struct("holders", "shingle", "bucket"))).alias("shared")
    )
    prefix_length = F.size("shared") - _min_overlap(col("weight"), config) + 1
    prefixes = ranked.where(prefix_length > 0).withColumn(
        "shared", F.slice("shared", 1, prefix_length.cast("int"))
    )
    return prefixes.selectExpr(
        "member",
        "weight",
        "shared.shingle as prefix",
        "array_distinct(shared.bucket) buckets",
    )


def _find_verified_links(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each linked set's number of linked rows and smallest reachable id, per tile or clique."""
    prefixes = checkpoint(_build_rarest_first_prefixes(sets, config))
    compare = partial(
        _link_tile, config.ratio, _make_hash_multipliers(config.orders - 1, b"order")
    )
    schema = "digest binary, first bigint, root bigint, partners bigint"

    def find_tile_links(marked: DataFrame) -> DataFrame:
        return Tiling(marked).compare(
            sets.join(prefixes.drop("weight"), "member"), compare, schema
        )

    memberships = prefixes.select(
        "member", "weight", explode("buckets").alias("bucket")
    )
    if (cliques := find_cliques(sets, memberships, config.ratio)) is None:
        return find_tile_links(
            memberships.selectExpr("*", "bigint(null) as clique", "true as active")
        )
    return find_tile_links(mark_active_memberships(memberships, cliques)).union(
        _count_clique_links(sets.join(cliques, "member"))
    )


def _count_clique_links(members: DataFrame) -> DataFrame:
    totals = members.groupBy("clique").agg(
        F.min("first").alias("root"), F.sum("copies").alias("total")
    )
    return members.join(checkpoint_join_side(totals), "clique").selectExpr(
        "digest", "first", "root", "total - copies"
    )


def _link_tile(
    ratio: tuple[int, int], permutations: np.ndarray, tile: Tile
) -> Iterator[tuple]:
    (numerator, denominator), members = ratio, tile.members
    left, right = _find_candidate_pairs(tile, ratio, permutations)
    if not len(left):
        return
    sizes, copies, ids = np.array(
        [(member.weight, member.copies, member.first) for member in members]
    ).T
    overlaps = _compute_intersection_sizes(
        [member.shingles for member in members], left, right
    )
    is_linked = denominator * overlaps >= numerator * (
        sizes[left] + sizes[right] - overlaps
    )
    left, right = left[is_linked], right[is_linked]

    link_counts = np.zeros(len(members), np.int64)
    np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
    ids, nodes = np.unique(ids, return_inverse=True)
    roots = ids[find_local_roots(len(ids), nodes[left], nodes[right])[nodes]]
    for index in np.flatnonzero(link_counts):
        yield members[index].digest, members[index].first, roots[index], link_counts[
            index
        ]


def _find_candidate_pairs(
    tile: Tile, ratio: tuple[int, int], permutations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the length filter and every prefix filter, and share no clique or earlier bucket."""
    (numerator, denominator), (bucket, members, left, right) = ratio, tile
    sizes = np.array([member.weight for member in members])
    mask = denominator * np.minimum(
        sizes[left], sizes[right]
    ) >= numerator * np.maximum(sizes[left], sizes[right])
    cliques = np.array(
        [
            ~member.member if member.clique is None else member.clique
            for member in members
        ]
    )
    mask &= cliques[left] != cliques[right]
    left, right = left[mask], right[mask]
    mask = (
        _compute_intersection_sizes(
            [member.buckets[member.buckets < bucket] for member in members], left, right
        )
        == 0
    )
    left, right = left[mask], right[mask]

    prefix_lengths = sizes * (denominator - numerator) // denominator + 1
    for prefixes in _iter_permuted_prefixes(members, prefix_lengths, permutations):
        mask = _compute_intersection_sizes(prefixes, left, right) > 0
        left, right = left[mask], right[mask]
        if not len(left):
            break
    return left, right


def _iter_permuted_prefixes(
    members: Sequence, lengths: np.ndarray, permutations: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the members' prefixes under each ordering. Multiplying by an odd number permutes the 64-bit hashes."""
    yield [member.prefix for member in members]
    for multiplier in permutations:
        yield [
            np.sort(member.shingles * multiplier)[:length]
            for member, length in zip(members, lengths, strict=True)
        ]


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitmaps of the tokens that occur more than once."""
    overlaps = np.zeros(len(left), np.int64)
    if not len(left):
        return overlaps
    _, tokens, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])[
        is_shared[tokens]
    ]
    bits = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    batch_size = _WORDS_PER_STEP // bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        pairs = slice(start, start + batch_size)
        overlaps[pairs] = np.bitwise_count(
            bitmaps[left[pairs]] & bitmaps[right[pairs]]
        ).sum(axis=1)
    return overlaps
