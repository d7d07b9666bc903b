"""Merkle manifest for a corpus: a root digest that commits to every document, and an inclusion proof for each.

Each language's documents, sorted by id, form a tree with a *subroot*. The subroots, sorted by language, form the tree
of the *root*. Given a trusted root, a document can be verified from its proof alone, without the rest of the corpus.
"""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)

from quotemarket.functions.columns import column
from quotemarket.llm.merkle_trees import MerkleTrees, TreeShape
from quotemarket.operators.ordering import with_running_totals
from quotemarket.sources.files import write_and_reload
from quotemarket.sources.storage import Storage
from quotemarket.sources.workspace import checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILE = "manifest.json"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256. Each field is encoded as ``-`` if null, otherwise as ``<UTF-8 length>:<text>``."""
    values = (column(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Return null if the leaf is null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


class Manifest:
    """A manifest stored in a directory. ``root`` is None if the corpus is empty."""

    def __init__(self, spark: SparkSession, path: str):
        summary = Storage(spark).read_json(f"{path}/{_SUMMARY_FILE}")
        self.root: str | None = summary["root"]
        self._fields = summary["fields"]
        self._entries = spark.read.parquet(f"{path}/entries").select(
            "tree", "position", "doc_id", "leaf"
        )
        self._languages = spark.read.parquet(f"{path}/languages")
        self._trees = MerkleTrees(
            spark, f"{path}/language_trees", TreeShape(**summary["shape"])
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        fields: Sequence[str] = FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> Self:
        """Build a manifest over the ``fields`` of every row and write it to a new directory.

        Texts of any length are read once and never shuffled. Null and empty values are distinct in every field. Null
        ids and languages sort first, and languages are ordered by their UTF-8 bytes. Rows that share an id are ordered
        by digest, and each duplicate row gets its own leaf.
        """
        spark = docs.sparkSession
        tree_key = coalesce(concat(lit(":"), "lang"), lit(""))
        leaves_df = docs.select(
            tree_key.alias("tree"), "doc_id", leaf_digest(fields).alias("leaf")
        )
        # A unique row id lets the sort spread identical rows across partitions.
        leaves_df = checkpoint(
            leaves_df.withColumn("row", monotonically_increasing_id())
        )
        entries_df = write_and_reload(
            _with_leaf_positions(leaves_df, ["doc_id", "leaf", "row"]).drop("row"),
            f"{path}/entries",
        )
        subroots_df = MerkleTrees.build(
            entries_df, f"{path}/language_trees", shape
        ).roots()

        subroots_df = _with_leaf_positions(
            subroots_df.selectExpr("'' as tree", "tree as language", "root as leaf"),
            ["language"],
        )
        proofs_df = MerkleTrees.build(subroots_df, f"{path}/root_tree", shape).prove(
            subroots_df
        )
        languages_df = write_and_reload(
            proofs_df.selectExpr("language as tree", "leaf", "proof", "roots"),
            f"{path}/languages",
        )
        first_row = languages_df.select("roots").first()
        summary = {
            "root": first_row and first_row.roots[0],
            "fields": list(fields),
            "shape": asdict(shape),
        }
        Storage(spark).create_json(f"{path}/{_SUMMARY_FILE}", summary)
        return cls(spark, path)

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``lang``."""
        return self._languages.selectExpr(
            "if(tree = '', null, substr(tree, 2)) as lang", "leaf as subroot"
        )

    def proofs(self, condition: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` where ``doc_id`` satisfies ``condition``."""
        return self._proved(self._entries.where(condition))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning ``proofs`` for all entries plus ``folded_root`` and ``verified``.

        The root is recomputed from the copy's row with the same id. If several rows match, an unchanged one is
        preferred, then the one with the smallest digest. A document missing from the copy has a null ``folded_root``
        and fails verification.
        """
        actual_df = checkpoint(
            docs.select("doc_id", leaf_digest(self._fields).alias("leaf")).distinct()
        )
        by_id_df = actual_df.groupBy(col("doc_id").alias("found_id")).agg(
            F.min("leaf").alias("least")
        )
        by_leaf_df = actual_df.select("leaf", col("leaf").alias("unchanged"))
        entries_df = self._entries.join(
            by_id_df, expr("doc_id <=> found_id"), "left"
        ).join(by_leaf_df, "leaf", "left")
        proofs_df = self._proved(
            entries_df.select(
                *self._entries.columns, coalesce("unchanged", "least").alias("found")
            )
        )
        recomputed_df = proofs_df.withColumn(
            "folded_root", folded_root(col("found"), col("proof"))
        ).drop("found")
        return recomputed_df.withColumn("verified", expr("folded_root <=> root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are not in the manifest because they were added or modified."""
        leaves_df = self._entries.select("leaf")
        return docs.join(
            leaves_df, leaf_digest(self._fields) == leaves_df["leaf"], "left_anti"
        )

    def _proved(self, entries_df: DataFrame) -> DataFrame:
        proofs_df = self._trees.prove(entries_df, self._languages)
        return proofs_df.selectExpr(
            "*", "roots[0] as subroot", "roots[1] as root"
        ).drop("tree", "position", "roots")


def _with_leaf_positions(leaves_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each leaf's ``position`` in its tree and the tree's count of ``leaves``. A tree may span many partitions."""
    counts_df = with_running_totals(
        leaves_df.withColumn("one", lit(1)), ["tree"], order_by, ["one"]
    )
    return counts_df.selectExpr(
        *leaves_df.columns, "one_running - 1 as position", "one_total as leaves"
    )
