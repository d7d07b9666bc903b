"""Nearest-neighbour search by cosine similarity, without an all-pairs comparison.

For unit vectors, maximizing cosine similarity is equivalent to minimizing Euclidean distance. Rows with the same unit
vector are deduplicated into one point, and the space is partitioned by axis-aligned splits until no cell has more than
``POINTS_PER_CELL`` points. Each point first searches its own cell. The best distance found there bounds the search
radius, so only the other cells within that radius are then probed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, sequence, struct

from quotemarket.functions.columns import quoted
from quotemarket.functions.numbers import count_edges_below
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.sources.workspace import checkpoint

POINTS_PER_CELL = 4096
_BRANCHING_FACTOR = 8
_QUERIES_PER_BLOCK = 256

# Tolerance for floating-point error in distances computed from cosines near 1.
_DISTANCE_MARGIN = 1e-7


def _assign_child_cells(
    points_df: DataFrame, splits_df: DataFrame, radius: Column
) -> DataFrame:
    """Assign each point in a cell split by ``splits_df`` to every child cell within ``radius`` of it."""
    coordinate = col("unit")[col("axis")]
    child_indices = sequence(
        count_edges_below(coordinate - radius, "edges"),
        count_edges_below(coordinate + radius, "edges"),
    )
    exploded_df = points_df.join(splits_df, "cell", "left").select(
        *points_df.columns, explode_outer(child_indices).alias("part")
    )
    return exploded_df.withColumn(
        "cell", F.expr("if(part is null, cell, xxhash64(cell, part))")
    ).drop("part")


def _cuts(points_df: DataFrame, num_dims: int, cell_points: int) -> DataFrame:
    """For each oversized cell, return its highest-variance axis and the approximate quantiles at which to split it."""
    quantiles_sql = ", ".join(
        f"{index / _BRANCHING_FACTOR}D" for index in range(1, _BRANCHING_FACTOR)
    )
    axis_stats_sql = ", ".join(
        f"""struct(max(unit[{axis}]) > min(unit[{axis}]) as divisible, stddev_pop(unit[{axis}]) as spread,
                   {axis} as axis, min(unit[{axis}]) as low, max(unit[{axis}]) as high,
                   percentile_approx(unit[{axis}], array({quantiles_sql}), 200) as edges)"""
        for axis in range(num_dims)
    )
    cell_stats_df = points_df.groupBy("cell").agg(
        count("*").alias("points"),
        F.expr(f"array_max(array({axis_stats_sql})) as widest"),
    )
    oversized_df = cell_stats_df.where(col("points") > cell_points).select(
        "cell", "widest.*"
    )
    # An edge at the maximum would not split the cell. If no other edge remains, use the minimum, which always does.
    splits_df = oversized_df.withColumn(
        "edges", F.expr("array_remove(array_distinct(edges), high)")
    )
    return splits_df.selectExpr(
        "cell", "axis", "if(size(edges) = 0, array(low), edges) as edges"
    )


def _partition_points(
    points_df: DataFrame, num_dims: int, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the splits applied at each level."""
    assigned_df = points_df.withColumn("cell", F.expr("0L"))
    splits_by_level = []
    while num_oversized := (
        splits_df := checkpoint(_cuts(assigned_df, num_dims, cell_points))
    ).count():
        splits_by_level.append(broadcast_if_small(splits_df, rows=num_oversized))
        assigned_df = _assign_child_cells(assigned_df, splits_by_level[-1], lit(0.0))
    return assigned_df, splits_by_level


def _group_by_cell(points_df: DataFrame) -> GroupedData:
    return points_df.selectExpr(
        "cell as cell", "point as point", "unit as unit"
    ).groupBy("cell")


def _search_cells(
    queries_df: DataFrame, candidates_df: DataFrame, num_dims: int
) -> DataFrame:
    """For each query point and assigned cell, find the most similar point in that cell, excluding the query itself."""

    def extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["point"].to_numpy(), table[
            "unit"
        ].combine_chunks().flatten().to_numpy().reshape(-1, num_dims)

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
            extract_ids_and_vectors(queries if len(candidates) else queries[:0]),
            extract_ids_and_vectors(candidates),
        )
        neighbour_ids = np.empty_like(query_ids)
        best_similarities = np.empty(len(query_vectors))
        for start in range(0, len(query_vectors), _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            similarities = query_vectors[block] @ candidate_vectors.T
            similarities[query_ids[block, None] == candidate_ids] = -np.inf
            best_indices = similarities.argmax(axis=1)
            neighbour_ids[block], best_similarities[block] = (
                candidate_ids[best_indices],
                similarities[np.arange(len(best_indices)), best_indices],
            )
        has_match = np.isfinite(best_similarities)
        best_similarities = np.minimum(best_similarities, 1.0)
        return pa.table(
            {
                "point": query_ids[has_match],
                "neighbour_id": neighbour_ids[has_match],
                "similarity": best_similarities[has_match],
            }
        )

    output_schema = "point bigint, neighbour_id bigint, similarity double"
    return (
        _group_by_cell(queries_df)
        .cogroup(_group_by_cell(candidates_df))
        .applyInArrow(search_cell, output_schema)
    )


def _nearest_points(
    points_df: DataFrame, num_dims: int, slack: float, cell_points: int
) -> DataFrame:
    """Find the nearest neighbour of each point that represents exactly one row."""
    assigned_df, splits_by_level = _partition_points(points_df, num_dims, cell_points)
    singletons_df = assigned_df.where("point = last_id")
    local_matches_df = _search_cells(singletons_df, assigned_df, num_dims)
    if not splits_by_level:
        return local_matches_df
    local_matches_df = checkpoint(local_matches_df)
    radius_sql = (
        f"coalesce(sqrt(abs(2 - 2 * similarity) / {slack}D), 2D) + {_DISTANCE_MARGIN}D"
    )
    probes_df = singletons_df.join(local_matches_df, "point", "left")
    probes_df = probes_df.selectExpr(
        "point", "unit", "cell as home", f"{radius_sql} as radius", "0L as cell"
    )
    for splits_df in splits_by_level:
        probes_df = _assign_child_cells(probes_df, splits_df, col("radius"))
    matches_df = local_matches_df.unionByName(
        _search_cells(probes_df.where("cell != home"), assigned_df, num_dims)
    )
    best_matches_df = matches_df.groupBy("point").agg(
        F.max(struct("similarity", "neighbour_id")).alias("best")
    )
    return best_matches_df.select("point", "best.*")


def find_nearest_neighbours(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    slack: float = 1.0,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """For each row, find the ``neighbour_id`` with the highest cosine ``similarity`` over the features.

    ``id_col`` must hold unique integers. Rows with a null feature or an all-zero vector are excluded; if only one row
    remains, its neighbour is null. The search is exact by default. A ``slack`` above 1 searches fewer cells and
    guarantees each row a neighbour whose ``1 - similarity`` is at most ``slack`` times that of its true nearest one.
    """
    feature_exprs = [f"double({quoted(feature)})" for feature in features]
    norm_sql = f"sqrt({' + '.join(f'{expr} * {expr}' for expr in feature_exprs)})"
    vectors_df = df.withColumn("_length", F.expr(norm_sql)).where(
        "_length > 0 and _length < double('inf')"
    )
    unit_vector_sql = ", ".join(
        f"try_divide({expr}, _length)" for expr in feature_exprs
    )
    vectors_df = vectors_df.selectExpr(
        f"bigint({quoted(id_col)}) as {quoted(id_col)}",
        f"array({unit_vector_sql}) as unit",
    )
    points_df = checkpoint(
        vectors_df.groupBy("unit").agg(
            F.min(id_col).alias("point"), F.max(id_col).alias("last_id")
        )
    )

    nearest_df = _nearest_points(points_df, len(features), slack, cell_points)
    singletons_df = points_df.where("point = last_id").join(nearest_df, "point", "left")
    duplicates_df = vectors_df.join(points_df.where("point != last_id"), "unit")
    return singletons_df.selectExpr(
        f"point as {quoted(id_col)}", "neighbour_id", "similarity"
    ).union(
        duplicates_df.selectExpr(
            quoted(id_col), f"if({quoted(id_col)} = point, last_id, point)", "1D"
        )
    )
