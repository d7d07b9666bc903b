"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension of a vector shard is a sorted list. Lists are scanned inwards from both ends, so one scan serves both
positive and negative query components. Unread values lie between a list's two cursors, which gives every vector a lower
and an upper score bound. A query terminates when no vector outside its top k has an upper bound that reaches the k-th
best lower bound (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware"). The per-shard results are
then merged.

Vectors are shuffled once and checkpointed. Queries are sent to the vector partitions in batches of bounded size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from quotemarket.operators.ordering import top_k_per_group
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.workspace import checkpoint

# Components per shard: 8,192 vectors of 64 dimensions. A query batch is the size of SHARDS_PER_BATCH shards (32 MB).
BLOCK_COMPONENTS = 2**19
SHARDS_PER_BATCH = 8

_QUERIES_PER_STEP = 32
# Inner products cannot overflow a bigint when squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**62


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, non-finite or too large for a bigint."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantise_component)


def top_k_search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an integer array; other columns are dropped. A query never matches the
    vector with its own id. Ties are broken by the smaller id, and shorter vectors are zero-padded. Rows are excluded if
    the id, the vector or any component is null, or if the L2 norm is at least 2 ** 31, since scores could overflow.
    Duplicate ids are resolved by keeping the smallest vector. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = _prepare_vectors(queries), _prepare_vectors(vectors)
    shapes = [
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, vectors)
    ]
    dimensions = max(max_size or 1 for _, max_size in shapes)
    num_batches = max(
        math.ceil(shapes[0][0] * dimensions / (SHARDS_PER_BATCH * BLOCK_COMPONENTS)), 1
    )

    results = []
    for batch_id in range(num_batches):
        query_batch = _to_matrix(
            queries.where(
                pmod(xxhash64("vec_id"), lit(num_batches)) == batch_id
            ).toArrow(),
            dimensions,
        )
        candidates = vectors.mapInArrow(
            partial(_search_shards, k, *query_batch),
            "query_id bigint, vec_id bigint, score bigint",
        )
        ranked = top_k_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        # Checkpointing truncates the lineage, so the results no longer keep their query batch in memory.
        results.append(ranked if num_batches == 1 else checkpoint(ranked))
    return union_snapshots(results).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<bigint>) as vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, component: total + F.pow(component, 2)
    )
    valid_rows = typed_rows.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return checkpoint(valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))


class ComponentBounds(NamedTuple):
    """Bounds at the current scan depth: ``2 * component`` is within ``slack`` of ``middle``. Slack is 0 once read."""

    middle: np.ndarray
    slack: np.ndarray
    unread: np.ndarray

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds, both doubled, for each query and each of the given rows."""
        middle = queries @ self.middle.take(rows, axis=0).T
        slack = np.abs(queries) @ self.slack.take(rows, axis=0).T
        return middle - slack, middle + slack


def read_sorted_lists(vectors: np.ndarray) -> Iterator[ComponentBounds]:
    """Scan the sorted lists to exhaustion, reading half the remaining entries per step and yielding updated bounds."""
    order = np.argsort(vectors, axis=0)
    sorted_lists = np.take_along_axis(vectors, order, axis=0)
    dimensions = np.arange(vectors.shape[1])
    seen = np.zeros_like(vectors)
    unread = np.ones_like(vectors)
    depth, length = 0, len(vectors)
    while 2 * depth < length:
        step = math.ceil((length - 2 * depth) / 4)
        for entries in (
            slice(depth, depth + step),
            slice(length - depth - step, length - depth),
        ):
            seen[order[entries], dimensions] = sorted_lists[entries]
            unread[order[entries], dimensions] = 0
        depth += step
        low = sorted_lists[depth - 1]
        high = sorted_lists[length - depth]
        yield ComponentBounds(
            2 * seen + unread * (low + high), unread * (high - low), unread > 0
        )


def find_top_k_rows(
    queries: np.ndarray, bounds_iter: Iterator[ComponentBounds], num_rows: int, k: int
) -> np.ndarray:
    """Return each query's top ``k`` row indices, unordered, consuming ``bounds_iter`` only as far as needed.

    Rows tied at rank ``k`` remain candidates until their bounds converge; the tie is then broken by lower row index.
    """
    top_rows = np.empty((len(queries), k), np.int64)
    pending = np.arange(len(queries))
    rows = np.arange(num_rows)
    while len(pending):
        lower, upper = next(bounds_iter).bounds(queries[pending], rows)
        is_candidate = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        is_resolved = (is_candidate.sum(axis=1) == k) | (lower == upper).all(axis=1)
        top_rows[pending[is_resolved]] = rows[
            np.argsort(-lower[is_resolved], axis=1, kind="stable")[:, :k]
        ]
        pending = pending[~is_resolved]
        rows = rows[is_candidate[~is_resolved].any(axis=0)]
    return top_rows


def select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every bound exactly, falling back to Python ints for huge components."""
    max_bound = (
        2
        * (int(np.abs(queries).sum(axis=1).max()) + 1)
        * (int(np.abs(vectors).max()) + 1)
    )
    return (
        np.float32 if max_bound < 2**24 else np.float64 if max_bound < 2**53 else object
    )


def _search_shards(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shard_size = math.ceil(
            len(batch) / math.ceil(len(batch) * queries.shape[1] / BLOCK_COMPONENTS)
        )
        for start in range(0, len(batch), shard_size):
            yield from _search_shard(
                k, query_ids, queries, pa.table(batch.slice(start, shard_size))
            ).to_batches()


def _search_shard(
    k: int, query_ids: np.ndarray, queries: np.ndarray, shard: pa.Table
) -> pa.Table:
    """Return each query's top candidates in one shard. Fetches ``k + 1`` because one may be the query itself."""
    ids, vectors = _to_matrix(shard.sort_by("vec_id"), queries.shape[1])
    limit = min(k + 1, len(ids))
    top_rows, scores = np.zeros((2, len(queries), limit), np.int64)
    if top_rows.size:
        dtype = select_exact_dtype(queries, vectors)
        starts = range(0, len(queries), _QUERIES_PER_STEP)
        for start, bounds_iter in zip(
            starts,
            tee(read_sorted_lists(vectors.astype(dtype)), len(starts)),
            strict=True,
        ):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            top_rows[chunk] = find_top_k_rows(
                queries[chunk].astype(dtype), bounds_iter, len(ids), limit
            )
            scores[chunk] = np.einsum(
                "qd,qkd->qk", queries[chunk], vectors[top_rows[chunk]]
            )
    candidates = pa.table(
        {
            "query_id": np.repeat(query_ids, limit),
            "vec_id": ids[top_rows].ravel(),
            "score": scores.ravel(),
        }
    )
    return candidates.filter(pc.not_equal(candidates["query_id"], candidates["vec_id"]))


def _to_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), matrix
