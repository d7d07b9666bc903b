"""Operators that infer competitor tariffs from sweeps: crawls of one base profile that vary a single feature.

Every operator starts from ``sweep_points``, which deduplicates a sweep to one row per feature value. Downstream data
is therefore bounded by the grid of ages, powers or postal codes, regardless of how often a profile was crawled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from quotemarket.functions.columns import column
from quotemarket.functions.numbers import ratio
from quotemarket.functions.text import class_code
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.ordering import with_group_positions, top_k_per_group
from quotemarket.operators.reshape import fan_out, unpivot_non_null
from quotemarket.sources.workspace import checkpoint

SWEEP_KEY = ("base_profile", "date_crawled", "varied_feature")
_SERIES_KEY = ("base_profile", "varied_feature")


def sweep_points(
    quotes: DataFrame,
    price_cols: Mapping[str, str],
    features: Sequence[str],
    ignore_nulls: bool = False,
) -> DataFrame:
    """Return one row per sweep and value ``x`` of its varied feature, with a price column named after each insurer.

    Bonus-malus classes are converted to numeric codes. Repeated values are deduplicated to the latest quote or, with
    ``ignore_nulls``, to each insurer's latest non-null price.
    """

    def encode_feature(feature: str) -> Column:
        return (
            class_code(feature)
            if feature.startswith("bonus_malus")
            else column(feature)
        )

    def get_latest_price(price: Column) -> Column:
        return max_by(
            price,
            when(price.isNotNull(), col("id_case")) if ignore_nulls else "id_case",
        )

    x = coalesce(
        *(
            when(col("varied_feature") == feature, encode_feature(feature))
            for feature in features
        )
    )
    sweep_quotes = (
        quotes.where(col("varied_feature").isin(*features))
        .withColumn("x", x)
        .dropna(subset=[*SWEEP_KEY, "x"])
    )
    return sweep_quotes.groupBy(*SWEEP_KEY, "x").agg(
        *(
            get_latest_price(column(price)).alias(name)
            for name, price in price_cols.items()
        )
    )


def _unpivot_offers(
    points: DataFrame, insurers: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    return unpivot_non_null(
        points, [*SWEEP_KEY, "x", *extra_cols], insurers, "insurer", "price"
    )


def _rank_by_price(levels: DataFrame, rank_col: str) -> DataFrame:
    ranked = with_group_positions(levels, [*SWEEP_KEY, "insurer"], ["price"], rank_col)
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def collapse_runs(df: DataFrame, array_col: str = "members") -> DataFrame:
    """Add the bounds ``lo`` and ``hi`` of an array of distinct integers, and flag it ``contiguous`` if it has no gaps."""
    with_bounds = df.withColumns(
        {"lo": array_min(array_col), "hi": array_max(array_col)}
    )
    return with_bounds.withColumn(
        "contiguous", col("hi").cast("bigint") - col("lo") + 1 == size(array_col)
    )


def price_brackets(points: DataFrame, insurers: Sequence[str]) -> DataFrame:
    """Group feature values by price for each sweep and insurer, numbering each ``bracket`` by ascending price."""
    brackets = _unpivot_offers(points, insurers).groupBy(*SWEEP_KEY, "insurer", "price")
    brackets = _rank_by_price(
        brackets.agg(sort_array(collect_list("x")).alias("members")), "bracket"
    )
    return collapse_runs(
        brackets.select(*SWEEP_KEY, "insurer", "bracket", "price", "members")
    )


def bracket_intervals(points: DataFrame, insurers: Sequence[str]) -> DataFrame:
    """Return the minimum and maximum feature value for each sweep, insurer and price."""
    brackets = _unpivot_offers(points, insurers).groupBy(*SWEEP_KEY, "insurer", "price")
    return brackets.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))


def merge_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping closed intervals ``lo``..``hi``. Intervals that are only adjacent stay separate.

    Intervals with the same start are aggregated first, so each window partition holds one row per distinct start.
    """
    starts = df.groupBy(*keys, "lo").agg(
        F.max("hi").alias("hi"), count("*").alias("intervals")
    )
    start_window = Window.partitionBy(*keys).orderBy("lo")
    previous_max_end = F.max("hi").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = starts.withColumn(
        "opens", coalesce(col("lo") > previous_max_end, lit(True))
    )
    ranges = starts.withColumn(
        "range_no", count_if("opens").over(start_window)
    ).groupBy(*keys, "range_no")
    merged = ranges.agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("intervals").alias("intervals"),
    )
    return merged.drop("range_no")


def relativity_curve(points: DataFrame, insurers: Sequence[str]) -> DataFrame:
    """Divide each price by the insurer's price at the sweep's lowest value, and add its dense rank as ``level``."""
    points = checkpoint(points)
    base_prices = points.groupBy(*SWEEP_KEY).agg(
        *(min_by(name, "x").alias(f"_base_{name}") for name in insurers)
    )
    insurer_variants = (
        {"insurer": name, "price": col(name), "base": col(f"_base_{name}")}
        for name in insurers
    )
    curves = fan_out(
        points.join(broadcast_if_small(base_prices), list(SWEEP_KEY)),
        [*SWEEP_KEY, "x"],
        insurer_variants,
    )
    level_keys = [*SWEEP_KEY, "insurer", "price"]
    levels = _rank_by_price(
        _unpivot_offers(points, insurers).select(*level_keys).distinct(), "level"
    )
    return curves.join(broadcast_if_small(levels), level_keys).select(
        *SWEEP_KEY,
        "insurer",
        "x",
        "price",
        ratio("price", "base").alias("relativity"),
        "level",
    )


def snapshot_ratio(points: DataFrame, insurers: Sequence[str]) -> DataFrame:
    """Divide each price by the price of the same profile in the immediately preceding sweep."""
    points = checkpoint(points)
    date_window = Window.partitionBy(*_SERIES_KEY).orderBy("date_crawled")
    sweeps = (
        points.select(*SWEEP_KEY)
        .distinct()
        .withColumn("previous_date", lag("date_crawled").over(date_window))
    )
    previous_aliases = {
        "date_crawled": "previous_date",
        **{name: f"_was_{name}" for name in insurers},
    }
    pairs = points.join(broadcast_if_small(sweeps), list(SWEEP_KEY))
    pairs = pairs.join(
        points.withColumnsRenamed(previous_aliases),
        [*_SERIES_KEY, "previous_date", "x"],
    )
    insurer_variants = (
        {"insurer": name, "price": col(name), "was": col(f"_was_{name}")}
        for name in insurers
    )
    price_pairs = fan_out(
        pairs, [*SWEEP_KEY, "x", "previous_date"], insurer_variants
    ).dropna(subset=["price", "was"])
    return price_pairs.select(
        *_SERIES_KEY,
        "date_crawled",
        "insurer",
        "x",
        "previous_date",
        ratio("price", "was").alias("ratio"),
    )


def changed_brackets(points: DataFrame, insurers: Sequence[str]) -> DataFrame:
    """For each profile and insurer, flag whether the price brackets differ between the first and last sweep.

    Only values priced in both sweeps are compared. The brackets match if and only if the number of distinct price
    pairs equals the number of distinct prices in each sweep.
    """
    date_bounds = F.min("date_crawled").alias("first_date"), F.max(
        "date_crawled"
    ).alias("last_date")
    date_ranges = (
        points.groupBy(*_SERIES_KEY).agg(*date_bounds).where("first_date < last_date")
    )
    first_last_points = points.join(
        broadcast_if_small(date_ranges), list(_SERIES_KEY)
    ).where("date_crawled in (first_date, last_date)")
    group_keys = [*_SERIES_KEY, "insurer", "first_date", "last_date"]
    prices = (
        _unpivot_offers(first_last_points, insurers, ["first_date", "last_date"])
        .groupBy(*group_keys, "x")
        .agg(
            expr("max(if(date_crawled = first_date, price, null)) as first_price"),
            expr("max(if(date_crawled = last_date, price, null)) as last_price"),
        )
    )
    pair_counts = (
        prices.dropna(subset=["first_price", "last_price"])
        .groupBy(*group_keys, "first_price", "last_price")
        .count()
    )
    return pair_counts.groupBy(*group_keys).agg(
        expr("int(sum(count)) as compared"),
        expr("int(count(distinct first_price)) as first_brackets"),
        expr("int(count(distinct last_price)) as last_brackets"),
        expr(
            "count(*) > least(count(distinct first_price), count(distinct last_price)) as changed"
        ),
    )


def representative_values(
    points: DataFrame, insurers: Sequence[str], max_zones: int = 10
) -> DataFrame:
    """Select a few values ``x`` per sweep that cover every price zone of the insurers with at most ``max_zones`` zones.

    The selection is greedy: zones are processed by ascending size, and each uncovered zone adds its minimum value.
    Only those minimums can be selected, so one row per zone is collected instead of all of its values.
    """
    tariff_keys = [*SWEEP_KEY, "insurer"]
    offers = _unpivot_offers(
        points.withColumn("prices", array(*insurers)), insurers, ["prices"]
    )
    zones = offers.groupBy(*tariff_keys, "price").agg(
        count("*").alias("size"),
        F.min("x").alias("x"),
        min_by("prices", "x").alias("prices"),
    )
    zones = top_k_per_group(zones, tariff_keys, ["price"], max_zones + 1)
    zones = zones.withColumn(
        "zones", count("*").over(Window.partitionBy(*tariff_keys))
    ).where(col("zones") <= max_zones)
    insurer_index = (
        (array_position(lit(list(insurers)), col("insurer")) - 1)
        .cast("int")
        .alias("slot")
    )
    sorted_zones = sort_array(
        collect_list(struct("size", "x", insurer_index, "prices"))
    )
    zones_by_sweep = zones.groupBy(*SWEEP_KEY).agg(sorted_zones.alias("zones"))

    def append_if_uncovered(acc: Column, zone: Column) -> Column:
        is_covered = exists(
            acc,
            lambda point: point["prices"][zone["slot"]].eqNullSafe(
                zone["prices"][zone["slot"]]
            ),
        )
        return when(is_covered, acc).otherwise(array_append(acc, zone))

    selected_values = aggregate("zones", F.slice("zones", 1, 0), append_if_uncovered)[
        "x"
    ]
    return zones_by_sweep.select(
        *SWEEP_KEY, posexplode(selected_values).alias("pick", "x")
    ).selectExpr(*SWEEP_KEY, "x", "pick + 1 as pick_no")
