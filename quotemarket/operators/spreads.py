"""Price and feature spread statistics within groups of quotes or vehicles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.ordering import with_running_totals
from quotemarket.operators.reshape import fan_out, unpivot_non_null

# Sentinel values of the proportionality check, for a group with fewer than two distinct rows and for a zero divisor.
NO_CONTRAST = 10.0
UNDEFINED_RATIO = 100.0


def first_and_last(
    df: DataFrame, keys: Sequence[str], id_col: str, price_col: str
) -> DataFrame:
    """Count each group's ``deliveries`` and distinct ``quotes``, and return its first and last quote's id and price."""
    quotes = df.groupBy(*keys, id_col).agg(
        count("*").alias("deliveries"), F.max(price_col).alias(price_col)
    )
    return quotes.groupBy(*keys).agg(
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("quotes"),
        min_by(price_col, id_col).alias("first_price"),
        max_by(price_col, id_col).alias("last_price"),
    )


def group_spread(
    df: DataFrame, keys: Sequence[str], price_col: str, id_col: str
) -> DataFrame:
    """Compute each group's price count, min, max, exact median and range, and the lowest row id at the min and max."""
    price_counts = df.where(col(price_col).isNotNull()).groupBy(
        *keys, col(price_col).alias("value")
    )
    price_counts = price_counts.agg(
        count("*").alias("n"), F.min(id_col).alias("first_id")
    )
    # A price is one of the two middle values if at most half of the group's rows lie on either side of it.
    median_condition = "2 * (n_running - n) <= n_total and 2 * n_running >= n_total"
    return (
        with_running_totals(price_counts, keys, ["value"], ["n"])
        .groupBy(*keys)
        .agg(
            expr("sum(n) as n"),
            expr("min(value) as min_price"),
            expr(f"avg(if({median_condition}, value, null)) as median_price"),
            expr("max(value) as max_price"),
            expr("max(value) - min(value) as price_range"),
            expr("min_by(first_id, value) as min_id"),
            expr("max_by(first_id, value) as max_id"),
        )
    )


def proportionality_check(
    df: DataFrame, keys: Sequence[str], value_col: str, price_col: str, id_col: str
) -> DataFrame:
    """Compare the price ratio with the value ratio of the highest- and lowest-valued car in each profile group.

    A ``deviation`` near 0 means that the price is proportional to the value. Incomplete rows are dropped.
    """

    def build_car_struct(tie_breaker: Column) -> Column:
        return struct(
            col(value_col).alias("value"),
            tie_breaker,
            col(id_col).alias("id"),
            col(price_col).alias("price"),
        )

    extremes = (
        df.dropna(subset=[*keys, value_col, price_col])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.min(build_car_struct(col(id_col).alias("tie_break"))).alias("low"),
            F.max(build_car_struct(bitwise_not(id_col).alias("tie_break"))).alias(
                "high"
            ),
        )
    )
    ratio_diff = expr(
        "abs(try_divide(high.price, low.price) - try_divide(high.value, low.value))"
    )
    deviation = when(expr("low.id = high.id"), NO_CONTRAST).otherwise(
        coalesce(ratio_diff, lit(UNDEFINED_RATIO))
    )
    return extremes.withColumn("deviation", deviation).selectExpr(
        *keys,
        "n",
        "low.id as min_id",
        "high.id as max_id",
        "high.value - low.value as value_range",
        "deviation",
    )


def equal_price_spread(
    df: DataFrame, price_cols: Mapping[str, str], features: Sequence[str]
) -> DataFrame:
    """For each insurer and feature, find the group of equally priced quotes with the widest feature range.

    A wide range means the feature has little effect on the tariff. Ties go to the larger group, then the lower price.
    """
    price_groups = (
        unpivot_non_null(df, features, price_cols, "insurer", "price")
        .groupBy("insurer", "price")
        .agg(
            count("*").alias("group_rows"),
            *(
                struct(F.min(feature).alias("lo"), F.max(feature).alias("hi")).alias(
                    feature
                )
                for feature in features
            ),
        )
    )
    ranges = unpivot_non_null(
        price_groups, ["insurer", "price", "group_rows"], features, "feature", "ends"
    )
    sort_key = expr(
        "if(ends.lo is null, null, struct(double(ends.hi) - ends.lo, group_rows, -price))"
    )
    widest_ranges = ranges.groupBy("insurer", "feature").agg(
        max_by(struct("price", "group_rows", "ends.lo", "ends.hi"), sort_key).alias(
            "widest"
        ),
        count("*").alias("price_groups"),
    )
    return widest_ranges.where("widest is not null").select(
        "insurer", "feature", "widest.*", "price_groups"
    )


def closest_trim_pairs(catalogue: DataFrame, powers: range) -> DataFrame:
    """For each engine power and model, find the two trims one power step apart with the closest list prices.

    Crawling such a pair isolates the effect of power. The closest lower- and higher-powered trims are adjacent when
    sorted by price, so no self-join is needed. ``best`` flags the model with the closest pair for each power.
    """
    model_keys = ["kw", "car_make", "car_model"]
    trims = catalogue.dropna(subset=["car_model", "kw", "car_value"])
    power_variants = (
        {"kw": try_subtract("kw", lit(step)), "stronger": bool(step)}
        for step in (0, powers.step)
    )
    candidates = fan_out(
        trims, ["car_make", "car_model", "car_value", "car_trim_id"], power_variants
    )
    price_levels = (
        candidates.where(col("kw").isin(*powers))
        .groupBy(*model_keys, "car_value")
        .agg(
            expr("min(if(stronger, null, car_trim_id)) as weak"),
            expr("min(if(stronger, car_trim_id, null)) as strong"),
        )
    )
    price_window = Window.partitionBy(*model_keys).orderBy("car_value")
    price_levels = price_levels.withColumn(
        "below", lag(struct("car_value", "weak", "strong")).over(price_window)
    )
    price_diff = expr("car_value - below.car_value")
    pair_specs = (
        (0.0, "weak", "strong"),
        (price_diff, "weak", "below.strong"),
        (price_diff, "below.weak", "strong"),
    )
    pair_variants = (
        {
            "value_gap": gap,
            "low_trim_id": col(low_trim_col),
            "high_trim_id": col(high_trim_col),
        }
        for gap, low_trim_col, high_trim_col in pair_specs
    )
    pairs = (
        fan_out(price_levels, model_keys, pair_variants).dropna().groupBy(*model_keys)
    )
    pairs = pairs.agg(
        F.min(struct("value_gap", "low_trim_id", "high_trim_id")).alias("pair")
    )
    closest_by_power = pairs.groupBy("kw").agg(F.min("pair").alias("closest"))
    return pairs.join(
        broadcast_if_small(closest_by_power, rows=len(powers)), "kw"
    ).selectExpr(
        *model_keys,
        "pair.low_trim_id",
        "pair.high_trim_id",
        "pair.value_gap",
        "pair = closest as best",
    )
