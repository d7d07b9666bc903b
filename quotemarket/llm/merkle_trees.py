"""Distributed Merkle trees of any size, stored as tables of blocks.

Aligned ranges of leaves form the blocks of the first tier. Their roots become the leaves of the next tier, until each
tree is reduced to one block. No task holds more than one block of a tree, regardless of the tree's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemarket.functions.columns import nested_literal
from quotemarket.llm.merkle_blocks import Block
from quotemarket.sources.files import write_and_reload, union_snapshots
from quotemarket.sources.storage import Storage

# One step per level, holding the concatenated digests of a node's left siblings and of its right siblings.
PROOF_TYPE = "array<struct<before string, after string>>"

_BLOCK_SCHEMA = "tree string, block bigint, blocks bigint, height bigint, width bigint, root string, nodes binary"


@dataclass(frozen=True)
class TreeShape:
    """Maximum children per node (``arity``) and levels per block (``block_height``, which does not affect digests)."""

    arity: int = 8
    block_height: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "The arity must be at least 2, and the block height at least 1"
            )

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height


class MerkleTrees:
    """Merkle trees stored in a directory, keyed by the ``tree`` column."""

    def __init__(self, spark: SparkSession, path: str, shape: TreeShape):
        self._shape = shape
        reader = spark.read.schema(_BLOCK_SCHEMA)
        self._tiers = [
            reader.parquet(f"{path}/{tier}") for tier in Storage(spark).children(path)
        ]

    @classmethod
    def build(cls, leaves_df: DataFrame, path: str, shape: TreeShape) -> Self:
        """Build and write trees from ``tree``, ``leaf``, zero-based ``position`` and the tree's count of ``leaves``."""
        block_size = shape.block_leaves
        for tier in count():
            block_cols = expr(f"position div {block_size} as block"), expr(
                f"(leaves + {block_size - 1}) div {block_size} as blocks"
            )
            sorted_leaves = sort_array(collect_list(struct("position", "leaf")))["leaf"]
            grouped_df = leaves_df.groupBy("tree", *block_cols).agg(
                sorted_leaves.alias("run")
            )
            blocks_df = write_and_reload(
                grouped_df.mapInArrow(partial(_build_blocks, shape), _BLOCK_SCHEMA),
                f"{path}/tier-{tier:02}",
            )
            leaves_df = blocks_df.where("blocks > 1").selectExpr(
                "tree", "root leaf", "block position", "blocks leaves"
            )
            if leaves_df.isEmpty():
                return cls(leaves_df.sparkSession, path, shape)

    def roots(self) -> DataFrame:
        """Return the ``root`` of each ``tree``."""
        return union_snapshots(
            tier_df.where("blocks = 1").select("tree", "root")
            for tier_df in self._tiers
        )

    def prove(
        self, requests_df: DataFrame, root_proofs_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``proof`` and ``roots`` to rows keyed by ``tree`` and ``position``. A key may repeat only a few times.

        If the roots are leaves of a parent tree, ``root_proofs_df`` gives the proof and roots to append per ``tree``.
        """
        if root_proofs_df is None:
            root_proofs_df = self.roots().withColumns(
                {
                    "proof": nested_literal([], PROOF_TYPE),
                    "roots": nested_literal([], "array<string>"),
                }
            )
        return self._prove(
            requests_df, root_proofs_df.select("tree", "proof", "roots"), 0
        )

    def _prove(
        self, requests_df: DataFrame, root_proofs_df: DataFrame, tier: int
    ) -> DataFrame:
        """Build proofs from ``tier`` up. A block's leaves share its root's proof, so it is shuffled once per block."""
        blocks_df = self._tiers[tier]
        join_keys = ["tree", "block"]
        block_proofs_df = blocks_df.where("blocks = 1").join(root_proofs_df, "tree")
        block_proofs_df = block_proofs_df.select(
            *join_keys, "proof", array_prepend("roots", col("root")).alias("roots")
        )
        if tier + 1 < len(self._tiers):
            parent_requests_df = blocks_df.where("blocks > 1").selectExpr(
                "tree", "block as position"
            )
            block_proofs_df = block_proofs_df.unionByName(
                self._prove(
                    parent_requests_df, root_proofs_df, tier + 1
                ).withColumnRenamed("position", "block")
            )
        requests_by_block = requests_df.groupBy(
            "tree", expr(f"position div {self._shape.block_leaves} as block")
        )
        requests_by_block = requests_by_block.agg(
            collect_list(struct(*requests_df.columns)).alias("asked")
        )
        columns = [
            *(f"{name} {dtype}" for name, dtype in requests_df.dtypes),
            f"proof {PROOF_TYPE}",
            "roots array<string>",
        ]
        schema = StructType.fromDDL(", ".join(columns))
        build_proofs = partial(_proved, self._shape.arity, to_arrow_schema(schema))
        return (
            requests_by_block.join(blocks_df, join_keys)
            .join(block_proofs_df, join_keys)
            .mapInArrow(build_proofs, schema)
        )


def _build_blocks(
    shape: TreeShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            leaves = row.pop("run")
            height = shape.block_height
            # A tree's top block uses the minimum height that fits its leaves.
            while (
                row["blocks"] == 1
                and height
                and shape.arity ** (height - 1) >= len(leaves)
            ):
                height -= 1
            block = Block.build(shape.arity, height, leaves)
            block_fields = {
                "height": height,
                "width": block.width,
                "root": block.root,
                "nodes": block.nodes.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row | block_fields])


def _proved(
    arity: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = Block.from_bytes(
                arity,
                *(batch[name][i].as_py() for name in ("height", "width", "nodes")),
            )
            requests, root_proof = (
                batch[name][i].values for name in ("asked", "proof")
            )
            proofs = block.proofs(
                requests.field("position").to_numpy() % arity**block.height, root_proof
            )
            yield pa.record_batch(
                [
                    *requests.flatten(),
                    proofs,
                    pa.repeat(batch["roots"][i], len(requests)),
                ],
                schema,
            )
