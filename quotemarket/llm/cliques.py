"""Find cliques of near-duplicates in large buckets without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality, sets within half the distance threshold of a common centre
are within the threshold of each other. A group's centre is the set of shingles found in a majority of its members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    struct,
)

from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.sources.workspace import checkpoint

# Below this bucket size, pairwise comparison is cheaper than computing a centre.
CROWD_MEMBERS = 256


def find_cliques(
    shingle_sets: DataFrame, memberships: DataFrame, threshold: tuple[int, int]
) -> DataFrame | None:
    """Return the ``clique`` of each ``member`` that has one, or None if no bucket reaches ``CROWD_MEMBERS``.

    Any two members of a clique have a Jaccard similarity of at least ``threshold``, given as (numerator, denominator).
    ``shingle_sets`` holds each ``member``'s distinct ``shingles``. Each member is compared with the centre of its
    largest ``bucket``.
    """
    large_buckets = checkpoint(
        memberships.groupBy("bucket").count().where(col("count") >= CROWD_MEMBERS)
    )
    if large_buckets.isEmpty():
        return None
    largest_bucket = F.max(struct("count", "bucket"))["bucket"]
    assignments = (
        memberships.join(large_buckets, "bucket")
        .groupBy("member")
        .agg(largest_bucket.alias("clique"))
    )
    candidates = shingle_sets.select("member", "shingles").join(
        checkpoint_join_side(assignments), "member"
    )

    numerator, denominator = threshold
    overlaps = candidates.join(
        checkpoint_join_side(_compute_centres(candidates)), "clique"
    ).select(
        "member",
        "clique",
        size(array_intersect("shingles", "centre")).cast("bigint").alias("common"),
        (size("shingles") + size("centre")).cast("bigint").alias("total"),
    )
    is_near_centre = 2 * denominator * col("common") >= (
        denominator + numerator
    ) * expr("total - common")
    return checkpoint(overlaps.where(is_near_centre).select("member", "clique"))


def _compute_centres(candidates: DataFrame) -> DataFrame:
    """Compute each ``clique``'s ``centre`` by majority vote, which keeps it under twice the members' mean set size."""
    clique_sizes = checkpoint_join_side(
        candidates.groupBy("clique").agg(count("*").alias("residents"))
    )
    shingle_counts = (
        candidates.select("clique", explode("shingles").alias("shingle"))
        .groupBy("clique", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(clique_sizes, "clique").where(
        "2 * count > residents"
    )
    return majority_shingles.groupBy("clique").agg(
        collect_list("shingle").alias("centre")
    )


def mark_active_memberships(memberships: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add a nullable ``clique`` and an ``active`` flag that is false only for each bucket's largest clique."""
    with_cliques = memberships.join(cliques, "member", "left")
    clique_sizes = (
        with_cliques.where("clique is not null").groupBy("bucket", "clique").count()
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique"))["clique"].alias("resting")
    )
    joined = with_cliques.join(checkpoint_join_side(largest_cliques), "bucket", "left")
    return joined.withColumn("active", expr("(clique = resting) is not true")).drop(
        "resting"
    )
