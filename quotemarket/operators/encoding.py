"""Ordinal encoding and one-hot encoding and decoding of categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, xxhash64

from quotemarket.functions.columns import column, deduplicate_column_names
from quotemarket.operators.bounded import collect_settings, broadcast_if_small
from quotemarket.operators.ordering import with_group_positions
from quotemarket.operators.reshape import unpivot_non_null

# Category label of the missing-value indicator. The same string in the data is also treated as missing.
MISSING = "nan"


def _distinct_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    string_cols = {feature: column(feature).cast("string") for feature in features}
    return unpivot_non_null(df, [], string_cols, "feature", "category").distinct()


def category_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a lookup table of ``feature``, ``category`` and ``code``.

    Each feature's distinct values are numbered from 0 in code point order.
    """
    indexed_df = with_group_positions(
        _distinct_values(df, features), ["feature"], ["category"], "code"
    )
    return indexed_df.withColumn("code", col("code").cast("int"))


def ordinal_encode(
    df: DataFrame,
    categories_df: DataFrame,
    output_cols: Mapping[str, str],
    unknown: int | None = None,
) -> DataFrame:
    """Add each feature's code as the column named in ``output_cols``. Null and unseen values map to ``unknown``."""
    for feature, output_col in output_cols.items():
        lookup_df = categories_df.where(col("feature") == feature)
        lookup_df = broadcast_if_small(
            lookup_df.select(
                col("category").alias("_category"), col("code").alias(output_col)
            )
        )
        df = df.join(
            lookup_df, column(feature).cast("string") == col("_category"), "left"
        ).drop("_category")
    return df if unknown is None else df.fillna(unknown, list(output_cols.values()))


def align_categories(
    df: DataFrame, categories_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Set values that are not in the category table to null, so that a model treats them as missing."""
    code_cols = {feature: f"_code_{index}" for index, feature in enumerate(features)}
    aligned_cols = {
        feature: when(col(code_col).isNotNull(), column(feature))
        for feature, code_col in code_cols.items()
    }
    return (
        ordinal_encode(df, categories_df, code_cols)
        .withColumns(aligned_cols)
        .drop(*code_cols.values())
    )


def category_lists(df: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Collect each feature's distinct values in code point order, for encodings with one column per value."""
    categories_by_feature: dict[str, list[str]] = {feature: [] for feature in features}
    rows = (
        collect_settings(_distinct_values(df, features), "categories to give a column")
        if features
        else []
    )
    for feature, category in sorted(rows):
        categories_by_feature[feature].append(category)
    return categories_by_feature


@dataclass(frozen=True)
class Indicator:
    """A 0/1 indicator column. ``stored_as`` is its ``name``, numbered to resolve case-insensitive collisions."""

    feature: str
    category: str
    name: str
    stored_as: str


def feature_manifest(
    df: DataFrame, features: Sequence[str], dummies: Sequence[str] = ()
) -> dict[str, dict]:
    """Build a manifest of each feature's data type and, for ``dummies``, its categories with ``MISSING`` last."""
    dtypes = dict(df.dtypes)
    manifest = {feature: {"dtype": dtypes[feature]} for feature in features}
    for feature, categories in category_lists(df, dummies).items():
        manifest[feature]["categories"] = [
            *(category for category in categories if category != MISSING),
            MISSING,
        ]
    return manifest


def indicators(manifest: Mapping[str, Mapping]) -> list[Indicator]:
    """Return the indicator columns defined by a manifest."""
    pairs = [
        (feature, category)
        for feature, entry in manifest.items()
        for category in entry.get("categories", ())
    ]
    names = [f"{feature}__{category}__dummy" for feature, category in pairs]
    return [
        Indicator(*pair, *name_fields)
        for pair, *name_fields in zip(
            pairs, names, deduplicate_column_names(names), strict=True
        )
    ]


def expand_manifest(manifest: Mapping[str, Mapping]) -> list[str]:
    """Return a manifest's stored column names: unencoded features first, then indicators."""
    unencoded_features = [
        feature for feature, entry in manifest.items() if "categories" not in entry
    ]
    return unencoded_features + [
        indicator.stored_as for indicator in indicators(manifest)
    ]


def dummy_encode(df: DataFrame, manifest: Mapping[str, Mapping]) -> DataFrame:
    """Replace the manifest's categorical features with one-hot indicators. Unseen values are treated as missing."""

    def matches_category(indicator: Indicator) -> Column:
        value = column(indicator.feature).cast("string")
        if indicator.category == MISSING:
            return ~value.isin(
                *manifest[indicator.feature]["categories"][:-1]
            ).eqNullSafe(True)
        return value.eqNullSafe(indicator.category)

    indicator_cols = indicators(manifest)
    encoded_df = df.withColumns(
        {
            indicator.stored_as: matches_category(indicator).cast("int")
            for indicator in indicator_cols
        }
    )
    return encoded_df.drop(*{indicator.feature for indicator in indicator_cols})


def dummy_decode(df: DataFrame, manifest: Mapping[str, Mapping]) -> DataFrame:
    """Decode one-hot indicators back into their original feature columns."""
    indicator_cols = indicators(manifest)
    cases_by_feature: dict[str, list[Column]] = {}
    for indicator in indicator_cols:
        category = None if indicator.category == MISSING else indicator.category
        cases_by_feature.setdefault(indicator.feature, []).append(
            when(column(indicator.stored_as) == 1, category)
        )
    decoded_cols = {
        feature: coalesce(*cases).cast(manifest[feature]["dtype"])
        for feature, cases in cases_by_feature.items()
    }
    return df.withColumns(decoded_cols).drop(
        *(indicator.stored_as for indicator in indicator_cols)
    )


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a checksum that is independent of row and column order."""
    hash_inputs = [
        expr
        for name in sorted(df.columns)
        for expr in (column(name), column(name).isNull())
    ]
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38,0)"))
    ).first()
    return row_count, int(checksum or 0)
