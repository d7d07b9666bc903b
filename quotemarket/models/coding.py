"""Encode features as the integer levels (bin or category indices) that the models take as input."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import inf
from typing import Self
from zlib import crc32

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, desc, lit, size, zip_with
from pyspark.sql.types import BooleanType, NumericType

from quotemarket.functions.columns import nested_literal, quoted
from quotemarket.functions.numbers import magnitude_bin
from quotemarket.operators.ordering import top_k_per_group
from quotemarket.operators.profiling import unpivot_features
from quotemarket.session import run_concurrently

LEVELS_COLUMN = "_levels"
RARE_COLUMN = "_rare"

# Vocabulary size per feature. The most frequent categories get their own level; the rare ones use lookup tables.
MAX_LISTED_CATEGORIES = 400

# Quantiles, in thousandths, used as numeric bin edges. They are denser in the tails, where tariffs change fastest.
_EDGE_QUANTILE_LEVELS = (2, 5, 10, 20, 35, *range(50, 951, 50), 965, 980, 990, 995, 998)
# Flags and counts up to this value each get their own level, regardless of frequency.
_MAX_COUNT = 30

# Missing numeric values are binned below this edge.
_MISSING_EDGE = -1e300
_CATEGORIES_PER_SLOT = 4


def _compute_bin_edges(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Compute quantile bin edges per feature from a fine-grained histogram whose size is independent of row count."""
    edges: dict[str, list[float]] = {feature: [] for feature in features}
    if features:
        values = unpivot_features(rows, features, "double").where(
            F.abs("value") < -_MISSING_EDGE
        )
        bins = values.groupBy("feature", magnitude_bin("value")).agg(
            F.expr("min(value) low"), F.expr("count(*) n")
        )
        for feature, feature_bins in (
            bins.toArrow().to_pandas().sort_values("low").groupby("feature")
        ):
            lower_bounds = feature_bins["low"].to_numpy()
            cum_counts = feature_bins["n"].cumsum().to_numpy()
            is_edge = np.isin(lower_bounds, range(_MAX_COUNT + 1))
            is_edge[
                np.searchsorted(
                    cum_counts, np.array(_EDGE_QUANTILE_LEVELS) / 1000 * cum_counts[-1]
                )
            ] = True
            edges[feature] = lower_bounds[1:][is_edge[1:]].tolist()
    return edges


def _frequent_categories(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    """Return up to ``MAX_LISTED_CATEGORIES + 1`` categories per feature, in descending order of frequency."""
    top_categories: dict[str, list[str]] = {feature: [] for feature in features}
    if features:
        counts = (
            unpivot_features(rows, features, "string")
            .where("value is not null")
            .groupBy("feature", "value")
            .count()
        )
        ranked = top_k_per_group(
            counts, ["feature"], [desc("count"), "value"], MAX_LISTED_CATEGORIES + 1
        )
        for _, feature, value in sorted(
            ranked.select("place", "feature", "value").collect()
        ):
            top_categories[feature].append(value)
    return top_categories


def _build_hash_table(categories: Sequence[str]) -> list[dict[str, int]]:
    """Build a category-to-level hash table, using CRC32 so that Spark can compute the same slot."""
    slots: list[dict[str, int]] = [
        {} for _ in range(len(categories) // _CATEGORIES_PER_SLOT + 1)
    ]
    for level, category in enumerate(categories, start=1):
        slots[crc32(category.encode()) % len(slots)][category] = level
    return slots


@dataclass(frozen=True)
class FeatureEncoder:
    """Maps feature values to levels learned from the training data.

    A numeric value's level is 1 plus the number of ``edges`` at or below it; a categorical value's level is its 1-based
    index in ``categories``. Level 0 is reserved for missing and out-of-vocabulary values. ``open_ended`` lists the
    high-cardinality features that exceed the vocabulary size. Their rare categories also get factors, which the models
    store in tables, so their number is unbounded.
    """

    edges: Mapping[str, Sequence[float]]
    categories: Mapping[str, Sequence[str]]
    open_ended: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Self:
        schema = rows.schema
        numeric_cols = [
            name
            for name in features
            if isinstance(schema[name].dataType, NumericType | BooleanType)
        ]
        categorical_cols = [name for name in features if name not in numeric_cols]
        jobs = partial(_compute_bin_edges, rows, numeric_cols), partial(
            _frequent_categories, rows, categorical_cols
        )
        edges, top_categories = run_concurrently(rows.sparkSession, jobs)
        vocabularies = {
            name: sorted(values[:MAX_LISTED_CATEGORIES])
            for name, values in top_categories.items()
        }
        return cls(
            edges,
            vocabularies,
            [
                name
                for name in categorical_cols
                if len(top_categories[name]) > MAX_LISTED_CATEGORIES
            ],
        )

    @property
    def features(self) -> list[str]:
        return [*self.edges, *self.categories]

    @property
    def sizes(self) -> list[int]:
        """The number of levels per feature."""
        return [len(edges) + 2 for edges in self.edges.values()] + [
            len(vocab) + 1 for vocab in self.categories.values()
        ]

    @property
    def starts(self) -> np.ndarray:
        """Each feature's start offset in the flattened array of all levels, followed by the total number of levels."""
        return np.cumsum([0, *self.sizes])

    @property
    def columns(self) -> list[str]:
        """The names of the columns added by ``encode``."""
        return [LEVELS_COLUMN, RARE_COLUMN] if self.open_ended else [LEVELS_COLUMN]

    def levels(self, feature: str, values: Sequence) -> list[int]:
        """Map non-null values of a feature to their levels."""
        if feature in self.edges:
            return [1 + bisect_right(self.edges[feature], value) for value in values]
        level_by_category = {
            category: level
            for level, category in enumerate(self.categories[feature], start=1)
        }
        return [level_by_category.get(value, 0) for value in values]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``LEVELS_COLUMN``, an array of each row's levels in ``features`` order. Supports streaming DataFrames.

        If there are ``open_ended`` features, also add ``RARE_COLUMN``, which holds the row's category for each of them,
        or null if that category is in the vocabulary.
        """
        numeric_cols, bin_cols = (
            [f"_{stage}_{i}" for i in range(len(self.edges))]
            for stage in ("number", "bin")
        )
        fill_exprs = [
            f"coalesce(nanvl(double({quoted(name)}), null), double('-inf'))"
            for name in self.edges
        ]
        binned = df.selectExpr(
            "*",
            *(
                f"{expr} as {name}"
                for expr, name in zip(fill_exprs, numeric_cols, strict=True)
            ),
        )
        if self.edges:
            splits = [
                [-inf, _MISSING_EDGE, *edges, inf] for edges in self.edges.values()
            ]
            binned = Bucketizer(
                splitsArray=splits, inputCols=numeric_cols, outputCols=bin_cols
            ).transform(binned)
        hash_tables = nested_literal(
            list(map(_build_hash_table, self.categories.values())),
            "array<array<map<string, int>>>",
        )
        categories_sql = ", ".join(
            f"string({quoted(name)})" for name in self.categories
        )
        # Use a higher-order function: one expression per feature would generate a method too large for the JIT.
        category_levels = zip_with(
            F.expr(f"cast(array({categories_sql}) as array<string>)"),
            hash_tables,
            lambda value, slots: coalesce(
                slots[F.crc32(value.cast("binary")) % size(slots)][value], lit(0)
            ),
        )
        levels = concat(
            F.expr(f"cast(array({', '.join(bin_cols)}) as array<int>)"), category_levels
        )
        encoded = binned.withColumn(LEVELS_COLUMN, levels).drop(
            *numeric_cols, *bin_cols
        )
        rare_exprs = [
            f"if({LEVELS_COLUMN}[{self.features.index(name)}] = 0, string({quoted(name)}), null)"
            for name in self.open_ended
        ]
        return (
            encoded.withColumn(RARE_COLUMN, F.expr(f"array({', '.join(rare_exprs)})"))
            if rare_exprs
            else encoded
        )
