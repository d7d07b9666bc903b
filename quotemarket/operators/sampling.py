"""Deterministic random sampling: results do not depend on row order, partitioning or task retries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import IntegralType

from quotemarket.functions.columns import ColumnLike, column, nested_literal, quoted
from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.operators.bounded import broadcast_if_small
from quotemarket.operators.ordering import (
    with_group_positions,
    with_row_ids,
    with_running_totals,
)
from quotemarket.operators.quantiles import quantile_bins
from quotemarket.operators.reshape import fan_out
from quotemarket.sources.workspace import checkpoint

# Fractional weights are scaled to integers by this factor so that their running totals are exact.
_SAMPLING_RESOLUTION = 2**44


class WeightedSampler:
    """Samples with replacement from a table of weighted choices, one choice per input row.

    Each group's choices divide the unit interval by cumulative weight in ``order_by`` order. The interval is split
    into about as many buckets as a group has choices, so sampling is an equi-join on the bucket with one or two
    candidates, and buckets are distributed evenly across tasks even when the weights are skewed.
    """

    def __init__(
        self,
        choices: DataFrame,
        weight_col: str,
        order_by: Sequence[str],
        group_cols: Sequence[str] = (),
    ):
        is_integral = isinstance(choices.schema[weight_col].dataType, IntegralType)
        scaled_weight = (
            col(weight_col)
            if is_integral
            else ceil(col(weight_col) * _SAMPLING_RESOLUTION)
        )
        candidates = (
            choices.where(col(weight_col) > 0)
            .withColumn("_tickets", scaled_weight)
            .drop(weight_col)
        )
        self._groups = list(group_cols)
        self._columns = [
            name for name in choices.columns if name not in {weight_col, *group_cols}
        ]
        self._tiles = with_running_totals(
            candidates, group_cols, order_by, ["_tickets"]
        )
        self.size, group_count, scaled_weight = self._tiles.selectExpr(
            "count(*)",
            "count_if(_tickets_running = _tickets)",
            "coalesce(sum(double(_tickets)), 0D)",
        ).first()
        self.total_weight = (
            scaled_weight if is_integral else scaled_weight / _SAMPLING_RESOLUTION
        )
        self._slots = 2 * self.size // max(group_count, 1)

    def draw(
        self,
        df: DataFrame,
        random_value: Column,
        group_values: Sequence[ColumnLike] | None = None,
        columns: Sequence[str] | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Join each row to the ``columns`` of the choice whose interval contains its ``random_value`` in [0, 1).

        ``group_values`` are matched against the sampler's group columns and default to the same columns of ``df``.
        """
        join_keys = [f"_group_{index}" for index in range(len(self._groups))]
        intervals = self._tiles.select(
            *(
                column(name).alias(key)
                for name, key in zip(self._groups, join_keys, strict=True)
            ),
            *map(column, columns or self._columns),
            expr("(_tickets_running - _tickets) / _tickets_total as _from"),
            expr("_tickets_running / _tickets_total as _to"),
        ).withColumn(
            "_slot",
            expr(
                f"explode(sequence(floor(_from * {self._slots}), floor(_to * {self._slots})))"
            ),
        )
        conditions = [
            column(value) == col(key)
            for value, key in zip(group_values or self._groups, join_keys, strict=True)
        ]
        conditions.append(
            expr(
                f"floor(_chance * {self._slots}) = _slot and _chance >= _from and _chance < _to"
            )
        )
        sampled = df.withColumn("_chance", random_value).join(
            broadcast_if_small(intervals, rows=3 * self.size), conditions, how
        )
        return sampled.drop("_chance", "_slot", "_from", "_to", *join_keys)


def sample_jointly(
    df: DataFrame,
    donors: DataFrame,
    column_groups: Sequence[Sequence[str]],
    key: Sequence[str],
    seed: str,
) -> DataFrame:
    """Overwrite each column group with the values of one random donor row, keeping those columns consistent.

    Groups are sampled independently. Donors with a null in the group are excluded; if none remain, the group is null.
    ``donors`` is scanned once and aggregated to distinct value combinations, which are weighted by frequency.
    """
    column_names = [name for group in column_groups for name in group]
    projections = (
        {
            "_donation": when(
                expr(" and ".join(f"{quoted(name)} is not null" for name in group)),
                index,
            ),
            **{name: column(name) if name in group else None for name in column_names},
        }
        for index, group in enumerate(column_groups)
    )
    combinations = (
        fan_out(donors, [], projections)
        .where("_donation is not null")
        .groupBy("_donation", *column_names)
        .count()
    )
    sampler = WeightedSampler(combinations, "count", column_names, ["_donation"])
    df = df.drop(*column_names)
    for index, group in enumerate(column_groups):
        df = sampler.draw(
            df,
            deterministic_uniform(f"{seed}:{','.join(group)}", *key),
            [lit(index)],
            group,
        )
    return df


def held_out(key: ColumnLike, fraction: float, seed: str = "validation") -> Column:
    """Flag a random ``fraction`` of the keys as holdout. Assignments are stable when rows are added."""
    return deterministic_uniform(seed, key) < fraction


def train_test_split(
    df: DataFrame, key: str, test_fraction: float, seed: str = "validation"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets, holding out a random ``test_fraction`` of the keys."""
    is_test = held_out(key, test_fraction, seed)
    return df.where(~is_test), df.where(is_test)


def folds_within(
    df: DataFrame, key: str, stratum: str, folds: int, seed: str = "folds"
) -> DataFrame:
    """Assign each row a random ``fold``. Fold sizes differ by at most one within each stratum.

    Rows are ordered randomly within their stratum and assigned to folds round-robin.
    """
    numbered = with_row_ids(
        df, [stratum, deterministic_uniform(seed, key), key], "fold"
    )
    return numbered.withColumn("fold", (col("fold") % folds).cast("int"))


def stratified_folds(
    df: DataFrame, key: str, target: str, folds: int, strata: int = 10
) -> DataFrame:
    """Add a ``stratum`` (the quantile bin of a numeric target) and a ``fold`` that is balanced within each stratum."""
    return folds_within(
        quantile_bins(df, target, strata, name="stratum"), key, "stratum", folds
    )


def stratified_extract(
    df: DataFrame, key: str, strata: Mapping[str, tuple[Column, int]], seed: str
) -> DataFrame:
    """Sample a quota of distinct keys matching each stratum's condition, or all of them if there are fewer.

    Returns one row per sampled key, with the sorted ``strata`` it was sampled for. Keys with the lowest random values
    are selected, so only those below a threshold are shuffled and ranked. The threshold is raised for any stratum
    that misses its quota.
    """
    memberships = (
        {"stratum": when(condition, name), "quota": quota}
        for name, (condition, quota) in strata.items()
    )
    members = fan_out(df, [key], memberships).where("stratum is not null")
    members = members.withColumn("draw", deterministic_uniform(seed, "stratum", key))
    sizes = members.groupBy("stratum").agg(approx_count_distinct(key, 0.1)).collect()
    thresholds = {
        name: 2 * (strata[name][1] + 10) / max(size, 1) for name, size in sizes
    }
    while True:
        below_threshold = (
            col("draw")
            < nested_literal(thresholds, "map<string, double>")[col("stratum")]
        )
        candidates = checkpoint(members.where(below_threshold).distinct())
        counts = dict(candidates.groupBy("stratum").count().collect())
        under_quota = [
            name
            for name, threshold in thresholds.items()
            if threshold < 1 and counts.get(name, 0) < strata[name][1]
        ]
        if not under_quota:
            break
        thresholds |= {name: 4 * thresholds[name] for name in under_quota}
    ranked = with_group_positions(candidates, ["stratum"], ["draw", key], "turn")
    return (
        ranked.where("turn < quota")
        .groupBy(key)
        .agg(sort_array(collect_list("stratum")).alias("strata"))
    )
