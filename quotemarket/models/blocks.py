"""Store training rows as checkpointed blocks of arrays and aggregate over them.

Training makes many passes over the data. Each pass sums arrays whose size depends on the models, not on the row count.
"""

import io
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from math import ceil
from types import FunctionType
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from quotemarket.sources.workspace import Materializer

BLOCK_ROWS = 60_000
# Below this range, sending partial sums dominates task time. Above it, use more tasks than cores to keep retries cheap.
ROWS_PER_TASK = (8_192, 4_000_000)
# The driver collects one set of sums plus at most this many extra bytes, regardless of the task count. Partial sums are
# tree-aggregated on the executors, FAN_IN at a time, until they fit.
COLLECTED_BYTES = 4 * 2**20
FAN_IN = 16

_BLOCK_SCHEMA = "block binary, size bigint"

Block = dict[Hashable, Any]
Sums = dict[Hashable, list[np.ndarray]]
PartialSumsFn = Callable[[Block], Iterable[tuple[Hashable, list[np.ndarray]]]]


@dataclass(frozen=True)
class RowBlocks:
    """A table with one serialized block per row, holding ``rows`` training rows across ``tasks`` partitions."""

    table: DataFrame
    tasks: int
    rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        draw: str,
        pack: Callable[[pa.RecordBatch], Block],
        store: Materializer,
    ) -> Self:
        """Build blocks, partitioning and sorting by the random column ``draw`` so that input order has no effect."""
        num_rows = rows.count()
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        max_tasks, min_tasks = (ceil(num_rows / size) for size in ROWS_PER_TASK)
        num_tasks = max(min(max_tasks, num_cores), min_tasks, 2)
        partitioned = rows.repartition(num_tasks, draw).sortWithinPartitions(draw)
        return cls(
            store(partitioned.mapInArrow(partial(_packed, pack), _BLOCK_SCHEMA)),
            num_tasks,
            num_rows,
        )

    def changed(self, change: Callable[[Block], Block], store: Materializer) -> Self:
        """Apply ``change`` to every block and materialize the result so that it survives executor loss."""
        transformed = self.table.mapInArrow(
            _prepickle_task(partial(_map_blocks, change)), _BLOCK_SCHEMA
        )
        return replace(self, table=store(transformed))

    def summed(self, summands: PartialSumsFn, size: int) -> Sums:
        """Sum by key the arrays that ``summands`` yields per block. ``size`` is the estimated result size in bytes."""
        partials = self.table.mapInArrow(
            _prepickle_task(partial(_sum_partition, summands)),
            "key string, sums binary",
        )
        if ((num_partials := self.tasks) - 1) * size <= COLLECTED_BYTES:
            return _added(map(_decode_sparse, partials.toArrow()["sums"]))
        partials = partials.withColumn("sender", spark_partition_id().cast("bigint"))
        while (num_partials - 1) * size > COLLECTED_BYTES:
            merge_groups = partials.withColumn(
                "team", expr(f"sender div {FAN_IN}")
            ).groupBy("key", "team")
            partials = merge_groups.applyInArrow(_merge_partial_sums, partials.schema)
            num_partials = ceil(num_partials / FAN_IN)
        return _sum_in_sender_order(partials.toArrow())


class _CachingPickler(pickle.Pickler):
    """Caches this package's pickled classes and functions. Re-pickling them would take a fifth of a short pass."""

    pickled = staticmethod(cache(cloudpickle.dumps))

    def reducer_override(self, value: object) -> tuple:
        if isinstance(value, type | FunctionType) and value.__module__.startswith(
            __package__
        ):
            return pickle.loads, (self.pickled(value),)
        return NotImplemented


def _prepickle_task(task: Callable) -> Callable:
    _CachingPickler(buffer := io.BytesIO()).dump(task)
    pickled = buffer.getvalue()
    return lambda batches: pickle.loads(pickled)(batches)


def _serialize_block(block: Block) -> pa.RecordBatch:
    """Pickle and compress a block. Levels, roles and flags have low cardinality, so this cuts disk usage and I/O."""
    pickled = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {"block": [pa.compress(pickled, "zstd", asbytes=True)], "size": [len(pickled)]}
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for compressed, size in zip(
            batch["block"], batch["size"].to_pylist(), strict=True
        ):
            yield pickle.loads(pa.decompress(compressed.as_buffer(), size, "zstd"))


def _packed(
    pack: Callable[[pa.RecordBatch], Block], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= BLOCK_ROWS:
            yield _serialize_block(pack(pa.concat_batches(pending)))
            pending = []
    if pending:
        yield _serialize_block(pack(pa.concat_batches(pending)))


def _map_blocks(
    change: Callable[[Block], Block], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_serialize_block(change(block)) for block in _deserialize_blocks(batches))


def _sum_partition(
    summands: PartialSumsFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, sums in _added(
        summand for block in _deserialize_blocks(batches) for summand in summands(block)
    ).items():
        yield pa.record_batch({"key": [repr(key)], "sums": [_encode_sparse(key, sums)]})


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    [(key, sums)] = _sum_in_sender_order(parts).items()
    return pa.table(
        {
            "key": parts["key"][:1],
            "sums": [_encode_sparse(key, sums)],
            "sender": parts["team"][:1],
        }
    )


def _sum_in_sender_order(parts: pa.Table) -> Sums:
    """Add partial sums in ``sender`` order, so that floating-point rounding doesn't depend on shuffle order."""
    return _added(
        _decode_sparse(parts["sums"][index])
        for index in parts["sender"].to_numpy().argsort().tolist()
    )


def _added(summands: Iterable[tuple[Hashable, list[np.ndarray]]]) -> Sums:
    totals: Sums = {}
    for key, arrays in summands:
        if totals.setdefault(key, arrays) is not arrays:
            for total, array in zip(totals[key], arrays, strict=True):
                total += array
    return totals


def _encode_sparse(key: Hashable, arrays: list[np.ndarray]) -> bytes:
    """Encode each array as a bitmask plus its nonzero values. Most histogram cells are zero and take only one bit."""
    sparse_arrays = []
    for array in arrays:
        nonzero_mask = array.ravel() != 0
        sparse_arrays.append(
            (
                array.shape,
                np.packbits(nonzero_mask),
                array.ravel()[np.flatnonzero(nonzero_mask)],
            )
        )
    return pickle.dumps((key, sparse_arrays))


def _decode_sparse(value: pa.BinaryScalar) -> tuple[Hashable, list[np.ndarray]]:
    key, sparse_arrays = pickle.loads(value.as_buffer())
    arrays = [np.zeros(shape, values.dtype) for shape, _, values in sparse_arrays]
    for array, (_, nonzero_mask, values) in zip(arrays, sparse_arrays, strict=True):
        array.ravel()[np.flatnonzero(np.unpackbits(nonzero_mask).view(bool))] = values
    return key, arrays
