"""Compare members pairwise within buckets of any size, in bounded memory and without materialising a row per pair.

Each bucket is split into blocks, and each pair of blocks forms a tile that any task can process. Most buckets fit in a
single tile.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemarket.llm.frames import release_memory
from quotemarket.sources.workspace import checkpoint

BLOCK_MEMBERS = 1024
BLOCK_WEIGHT = 400_000

_OUTPUT_ROWS = 10_000
# These types convert to Python objects much faster through NumPy than element by element.
_PRIMITIVE_TYPES = (pa.bool_(), pa.int32(), pa.int64(), pa.string())


class Tile(NamedTuple):
    """A subset of a bucket's members. Each candidate pair is ``members[left[i]]`` and ``members[right[i]]``."""

    bucket: int
    members: list[SimpleNamespace]
    left: np.ndarray
    right: np.ndarray


TileComparator = Callable[[Tile], Iterable[tuple]]
BatchTileComparator = Callable[[Iterator[Tile]], Iterable[tuple]]


class Tiling:
    """Splits buckets into blocks so that each pair with at least one active member appears in exactly one tile.

    ``memberships`` has one row per ``bucket`` and ``member``, with the member's ``weight`` (token or character count)
    and its ``active`` flag for that bucket. Large buckets put active members in separate blocks, so the cost is the
    bucket size times the active member count. A bucket with more than ``max_blocks`` active blocks is oversized: only
    pairs within each block are generated, and the caller must find the remaining pairs among ``crowded_members``.
    """

    def __init__(self, memberships: DataFrame, max_blocks: int | None = None):
        active = col("active")
        bucket_stats = memberships.groupBy("bucket").agg(
            count("*").alias("size"),
            _count_blocks(lit(True)).alias("blocks"),
            _count_blocks(active).alias("leading"),
            _count_blocks(~active).alias("trailing"),
        )
        buckets_with_pairs = bucket_stats.where(
            (col("size") > 1) & (col("leading") > 0)
        )
        trailing = when(col("blocks") > 1, col("trailing")).otherwise(0)
        self._cuts = checkpoint(
            buckets_with_pairs.select("bucket", "leading", trailing.alias("trailing"))
        )
        self._memberships = memberships
        self._crowded = (
            lit(False) if max_blocks is None else col("leading") > max_blocks
        )

    def compare(
        self, members: DataFrame, compare: TileComparator, schema: str
    ) -> DataFrame:
        """Apply ``compare`` to every tile and return the rows it yields.

        ``members`` has one row per ``member``. Tile members expose its columns and the membership columns as
        attributes.
        """
        return self.compare_together(
            members, lambda tiles: chain.from_iterable(map(compare, tiles)), schema
        )

    def compare_together(
        self, members: DataFrame, compare: BatchTileComparator, schema: str
    ) -> DataFrame:
        """Like ``compare``, but pass the comparator an iterator over all tiles in a partition."""
        leading = col("leading")
        trailing = col("trailing")
        block = col("block")
        member_hash = xxhash64("member")
        is_leading = col("active") | (trailing == 0)
        paired_blocks = sequence(
            lit(0), leading + when(is_leading, trailing).otherwise(0) - 1
        )
        tile_assignments = (
            self._memberships.join(self._cuts, "bucket")
            .withColumn(
                "block",
                when(is_leading, pmod(member_hash, leading)).otherwise(
                    leading + pmod(member_hash, trailing)
                ),
            )
            .withColumn(
                "other",
                explode(when(self._crowded, array(block)).otherwise(paired_blocks)),
            )
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .drop("leading", "trailing", "other")
        )
        tile_key = ["bucket", "low", "high"]
        partitioned = (
            tile_assignments.join(members, "member")
            .repartition(*tile_key)
            .sortWithinPartitions(*tile_key, "block")
        )
        return partitioned.mapInArrow(
            partial(_compared, compare, to_arrow_schema(StructType.fromDDL(schema))),
            schema,
        )

    def crowded_members(self) -> DataFrame | None:
        """Return each ``member`` of an oversized bucket (not deduplicated), or None if no bucket is oversized."""
        oversized = self._cuts.where(self._crowded)
        return (
            None
            if oversized.isEmpty()
            else self._memberships.join(oversized, "bucket", "left_semi").select(
                "member"
            )
        )


def _count_blocks(condition: Column) -> Column:
    """Count the blocks needed for the bucket members that satisfy ``condition``."""
    num_members = count_if(condition)
    total_weight = F.sum(when(condition, col("weight")))
    return least(
        greatest(ceil(num_members / BLOCK_MEMBERS), ceil(total_weight / BLOCK_WEIGHT)),
        num_members,
    )


def _compared(
    compare: BatchTileComparator, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batched(compare(_tiles(batches)), _OUTPUT_ROWS):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
    release_memory()


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for (bucket, low, high), group in groupby(
        _members(batches), lambda row: (row.bucket, row.low, row.high)
    ):
        members = list(group)
        order_keys = (
            np.arange(len(members))
            if low == high
            else np.array([member.block for member in members])
        )
        active = np.array([member.active for member in members])
        left, right = np.nonzero(
            (order_keys[:, None] < order_keys) & (active[:, None] | active)
        )
        if len(left):
            yield Tile(bucket, members, left, right)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_column_to_list, batch.columns), strict=True):
            yield SimpleNamespace(**dict(zip(names, values, strict=True)))


def _column_to_list(column: pa.Array) -> list:
    if column.type in _PRIMITIVE_TYPES and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    items = column.values.to_numpy()
    return [
        items[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]
