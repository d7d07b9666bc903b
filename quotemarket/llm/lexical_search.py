"""Ranked keyword search over a persisted, sharded inverted index.

Each partition is indexed into shards of bounded size, so the build needs no shuffle and even the most frequent term
cannot overload a task. A search gathers only the query terms' posting lists, runs Block-Max MaxScore per shard and
merges the top-k results. Shards are searched in tiers that grow eightfold, each starting from the score thresholds
of the earlier tiers. Most shards therefore prune against nearly final thresholds and return very few hits.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from quotemarket.llm.max_score import Bm25, Searcher
from quotemarket.llm.postings import Shard, build_inverted_index
from quotemarket.llm.words import normalised_words
from quotemarket.operators.bounded import estimated_bytes, broadcast_if_small
from quotemarket.operators.ordering import top_k_per_group
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.tables import create_small_dataframe
from quotemarket.sources.workspace import checkpoint

SHARD_BYTES = 12 * 2**20
# Queries are sent to the shards in batches of about this size.
QUERY_BATCH_BYTES = 8 * 2**20

# Overhead per document or query term, excluding its text.
_ENTRY_BYTES = 32

# Each shard has one row per term, plus a row with a null term that lists its documents.
_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "df": pa.int64(),
        **dict.fromkeys(["postings", "skips", "peaks"], pa.binary()),
        **dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64())),
        "tier": pa.int64(),
    }
)
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


class _Query(NamedTuple):
    item_id: Any
    terms: list[bytes]


class LexicalIndex:
    """An inverted index stored in a folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters. Matching is ASCII case-insensitive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = spark.read.schema(from_arrow_schema(_SCHEMA)).parquet(folder)
        n_terms = aggregate(
            "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
        )
        aggs = (
            count("*").alias("shards"),
            F.sum(size("lengths")).alias("documents"),
            F.sum(n_terms).alias("terms"),
        )
        self._tiers = sorted(
            self._rows.where("term is null").groupBy("tier").agg(*aggs).collect()
        )

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> Self:
        """Build an index of the full texts and write it to a new folder.

        Rows with a null id or no terms, such as null and empty texts, are skipped. Every other row is a document, even
        if rows or ids are duplicated. A text larger than ``SHARD_BYTES`` is not split and is the last in its shard.
        Empty input produces an empty index.
        """
        spark = docs.sparkSession
        num_tasks = max(
            estimated_bytes(docs) // SHARD_BYTES, spark.sparkContext.defaultParallelism
        )
        texts = docs.selectExpr(
            "bigint(doc_id) as doc_id", "binary(text) as text"
        ).dropna()
        rows = texts.coalesce(min(num_tasks, 2**31 - 1)).mapInArrow(
            _build_shard_indexes, from_arrow_schema(_SCHEMA)
        )
        rows.write.parquet(folder, partitionBy="tier")
        return cls(spark, folder)

    def search(
        self, items: DataFrame, k: int, k1_tenths: int = 20, b_percent: int = 50
    ) -> DataFrame:
        """Return the exact top ``k`` documents with a positive BM25 score for each item's ``text``.

        The output has ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``; ties go to the smaller ``doc_id``. Query
        terms are deduplicated. Rows with the same ``item_id``, including null, are merged into one query. Items with no
        indexed terms return no rows, and the result is empty if ``items`` or the index is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark, tiers = items.sparkSession, self._tiers
        scorer = Bm25(
            sum(tier.documents for tier in tiers),
            sum(tier.terms for tier in tiers),
            k1_tenths,
            b_percent,
        )
        schema = f"query bigint, item_id {items.select('item_id').dtypes[0][1]}"
        results = []
        for batch in _iter_query_batches(items):
            ids = create_small_dataframe(
                spark,
                [(index, query.item_id) for index, query in enumerate(batch)],
                schema,
            )
            results.append(
                self._ranked(batch, k, scorer).join(broadcast_if_small(ids), "query")
            )
        return union_snapshots(results).select("item_id", "rank", "doc_id", "score")

    def _ranked(self, batch: Sequence[_Query], k: int, scorer: Bm25) -> DataFrame:
        spark = self._rows.sparkSession
        query_terms = [
            (term,)
            for term in {None, *(term for query in batch for term in query.terms)}
        ]
        query_terms = broadcast_if_small(
            create_small_dataframe(spark, query_terms, "asked binary")
        )
        rows = self._rows.join(
            query_terms, col("term").eqNullSafe(col("asked")), "left_semi"
        )
        doc_freqs = rows.where("term is not null").groupBy("term").sum("df").collect()
        weights = Counter(
            {bytes(term): scorer.weight(doc_freq) for term, doc_freq in doc_freqs}
        )
        queries = [
            {term: weights[term] for term in query.terms if weights[term]}
            for query in batch
        ]

        def search_tiers(
            tiers: Sequence[int],
            thresholds: dict[int, int],
            previous: Sequence[DataFrame],
        ) -> DataFrame:
            def find_hits(shard: pa.Table) -> pa.Table:
                return _search_shard(shard, queries, thresholds, k, scorer)

            hits = (
                rows.where(col("tier").isin(*tiers))
                .groupBy("shard")
                .applyInArrow(find_hits, _HITS_SCHEMA)
            )
            return top_k_per_group(
                union_snapshots([hits, *previous]),
                ["query"],
                [desc("score"), "doc_id"],
                k,
                "rank",
            )

        first_stage, *later_stages = self._stages()
        ranked = search_tiers(first_stage, {}, [])
        for tiers in later_stages:
            ranked = checkpoint(ranked)
            thresholds = dict(
                ranked.where(col("rank") == k).select("query", "score").collect()
            )
            ranked = search_tiers(tiers, thresholds, [ranked.drop("rank")])
        return ranked

    def _stages(self) -> list[list[int]]:
        """Group tiers into search stages, smallest first. Tiers too small to use all cores share the first stage."""
        first_stage = []
        later_tiers = []
        idle_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        for tier in reversed(self._tiers):
            (first_stage if idle_cores > 0 else later_tiers).append(tier.tier)
            idle_cores -= tier.shards
        return [first_stage, *([tier] for tier in later_tiers)]


def _build_shard_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_number, (doc_ids, texts) in enumerate(_iter_shards(batches)):
        shard_id = TaskContext.get().partitionId() << 32 | shard_number
        octal_hash = f"{xxh3_64_intdigest(str(shard_id).encode()):o}"
        keys = {
            "shard": shard_id,
            "tier": len(octal_hash) - len(octal_hash.rstrip("0")),
        }
        for rows in build_inverted_index(doc_ids, texts):
            defaults = {
                field.name: pa.repeat(
                    pa.scalar(keys.get(field.name), field.type), len(rows)
                )
                for field in _SCHEMA
            }
            yield pa.record_batch(
                defaults | dict(zip(rows.column_names, rows.columns, strict=True)),
                _SCHEMA,
            )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], list[bytes]]]:
    doc_ids, texts, shard_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            shard_bytes += len(texts[-1]) + _ENTRY_BYTES
            if shard_bytes >= SHARD_BYTES:
                yield doc_ids, texts
                doc_ids, texts, shard_bytes = [], [], 0
    yield doc_ids, texts


def _iter_query_batches(items: DataFrame) -> Iterator[list[_Query]]:
    """Yield batches of queries holding each item's distinct terms. Always yields at least one batch."""
    terms = items.select(
        "item_id", explode(normalised_words(col("text"))).alias("term")
    )
    batch, batch_bytes = [], 0
    for item_id, item_terms in (
        terms.groupBy("item_id").agg(collect_set("term")).toLocalIterator()
    ):
        if batch_bytes >= QUERY_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(_Query(item_id, [term.encode() for term in item_terms]))
        batch_bytes += sum(len(term) + _ENTRY_BYTES for term in batch[-1].terms)
    yield batch


def _search_shard(
    rows: pa.Table,
    queries: Sequence[dict],
    thresholds: dict[int, int],
    k: int,
    scorer: Bm25,
) -> pa.Table:
    """Return each query's top-scoring documents in one shard."""
    hits = [np.empty((3, 0), np.int64)]
    if len(rows) > 1:
        searcher = Searcher(Shard(rows), scorer)
        for query_id, query in enumerate(queries):
            doc_ids, scores = searcher.best(query, k, thresholds.get(query_id, 1))
            hits.append(np.array([np.full(len(scores), query_id), doc_ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query", "doc_id", "score"])
