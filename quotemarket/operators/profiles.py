"""Generate the customer profiles that the crawler submits to competitors for pricing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil, prod
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    replace,
    sequence,
    struct,
    try_divide,
    when,
)

from quotemarket.functions.columns import column, quoted
from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.functions.text import class_code, number_ranges
from quotemarket.operators.bounded import broadcast_if_small, repartition_if_small
from quotemarket.operators.joins import range_join, range_matches, cross_join_choices
from quotemarket.operators.ordering import dedupe, with_row_ids
from quotemarket.operators.quantiles import exact_quantiles
from quotemarket.operators.reshape import fan_out
from quotemarket.operators.sampling import WeightedSampler
from quotemarket.session import run_concurrently
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.tables import create_small_dataframe
from quotemarket.sources.workspace import checkpoint

# Car age is clamped to this minimum for lookups, because the catalogue lags behind the market.
MIN_LISTED_CAR_AGE = 2

# Drivers below this age cannot yet have earned a bonus-malus class that sorts strictly between these two.
EXPERIENCED_DRIVER_AGE = 29
EARNED_CLASSES_BETWEEN = ("B05", "M01")

# Placeholder for the field value in a form template tag.
PLACEHOLDER = "iii"

# Number of candidates sampled per batch for each requested hard profile.
CANDIDATES_PER_PROFILE = 3

_PARAMS = ("age", "bonus_malus", "postal_code", "car_make", "car_age", "power")
_BATCHES_PER_PASS = 1000


def _categories(distributions: DataFrame, *params: str) -> DataFrame:
    return distributions.where(col("param").isin(*params))


def _parse_category_ranges(distributions: DataFrame, *params: str) -> DataFrame:
    """Explode range categories into ``lo``..``hi`` rows, with the probability of each integer in ``number_prob``."""
    parsed = _categories(distributions, *params).withColumn(
        "_ranges", number_ranges("cat")
    )
    num_values = aggregate(
        "_ranges", lit(0.0), lambda acc, bounds: acc + bounds["hi"] - bounds["lo"] + 1
    )
    number_prob = try_divide("prob", num_values).alias("number_prob")
    return parsed.select(*distributions.columns, number_prob, inline("_ranges")).where(
        "lo <= hi"
    )


def weighted_draw(
    df: DataFrame,
    distributions: DataFrame,
    key: str,
    cat_params: Sequence[str],
    range_params: Sequence[str],
    seed: str,
) -> DataFrame:
    """Sample a ``cat``, weighted by probability, for each input row and ``param``.

    For ``range_params``, ``drawn`` is an integer sampled uniformly from the selected category's ranges.
    """
    ranges = _parse_category_ranges(distributions, *range_params).withColumn(
        "prob", expr("number_prob * (hi - lo + 1)")
    )
    choices = ranges.unionByName(
        _categories(distributions, *cat_params), allowMissingColumns=True
    )
    sampler = WeightedSampler(choices, "prob", ["line_no", "lo", "hi"], ["param"])

    exploded = df.withColumn("param", explode(lit([*range_params, *cat_params])))
    sampled = sampler.draw(
        exploded,
        deterministic_uniform(f"{seed}:cat", "param", key),
        columns=["cat", "lo", "hi"],
    )
    offset = floor(
        deterministic_uniform(f"{seed}:number", "param", key)
        * (col("hi") - col("lo") + 1)
    )
    return sampled.withColumn("drawn", (col("lo") + offset).cast("int")).drop(
        "lo", "hi"
    )


def _banded_vehicles(catalogue: DataFrame, distributions: DataFrame) -> DataFrame:
    """Join catalogue rows to every matching power band and count the ``candidates`` per make, year and band."""
    bands = _parse_category_ranges(distributions, "power").selectExpr(
        "line_no as band_no", "prob as band_prob", "lo", "hi"
    )
    vehicles = range_join(catalogue, bands, "kw").drop("lo", "hi").distinct()
    window = Window.partitionBy("car_make", "car_make_year", "band_no")
    return vehicles.withColumn("candidates", F.count("*").over(window))


def candidate_join(
    profiles: DataFrame,
    catalogue: DataFrame,
    distributions: DataFrame,
    key: str,
    as_of: date,
    seed: str,
) -> DataFrame:
    """Assign each profile one catalogue vehicle, sampled from those matching its make, year and power band.

    Profiles without a candidate are dropped. Each profile joins only to its sampled vehicle, which avoids fanning
    out to all of its candidates.
    """
    vehicles = _banded_vehicles(
        catalogue.select("car_trim_id", "car_make", "car_make_year", "kw"),
        distributions,
    )
    group_cols = ["car_make", "car_make_year", "band_no"]
    sampler = WeightedSampler(
        vehicles.withColumn("weight", lit(1)), "weight", ["car_trim_id"], group_cols
    )

    bands = _parse_category_ranges(distributions, "power").select(
        "line_no", "cat", "lo", "hi"
    )
    banded = range_matches(
        profiles.dropna(subset=["vehicle_make_year"]),
        bands,
        "vehicle_power",
        "line_no",
        "_bands",
    )
    banded = banded.withColumns(
        {"_band": get("_bands", 0)["line_no"], "band": get("_bands", 0)["cat"]}
    )
    lookup_year = least("vehicle_make_year", lit(as_of.year - MIN_LISTED_CAR_AGE))
    join_keys = [F.upper("vehicle_maker"), lookup_year, "_band"]
    sampled = sampler.draw(
        banded,
        deterministic_uniform(seed, key),
        join_keys,
        ["candidates", "car_trim_id", "kw"],
        "inner",
    )
    return sampled.drop("_bands", "_band")


def _vehicle_choices(
    distributions: DataFrame, catalogue: DataFrame, as_of: date
) -> DataFrame:
    makes = _categories(distributions, "car_make").selectExpr(
        "upper(cat) as car_make", "prob as make_prob"
    )
    ages = _categories(distributions, "car_age").selectExpr(
        "try_cast(cat as int) as car_age", "prob as age_prob"
    )
    ages = ages.dropna().withColumn(
        "car_make_year", as_of.year - greatest("car_age", lit(MIN_LISTED_CAR_AGE))
    )
    vehicles = _banded_vehicles(catalogue, distributions).where("car_model is not null")
    vehicles = vehicles.join(broadcast_if_small(makes), "car_make").join(
        broadcast_if_small(ages), "car_make_year"
    )
    group_cols = [
        "car_trim_id",
        "car_age",
        "car_make",
        "car_model",
        "kw",
        "ccm",
        "kg",
        "car_value",
    ]
    return vehicles.groupBy(*group_cols).agg(
        expr("sum(make_prob * age_prob * band_prob / candidates) as prob")
    )


def _place_choices(distributions: DataFrame, postal_areas: DataFrame) -> DataFrame:
    numeric_code = col("postal_code").try_cast("int")
    valid_areas = postal_areas.where(numeric_code.cast("string") == col("postal_code"))
    valid_areas = valid_areas.select(
        numeric_code.alias("postal_code"), "latitude", "longitude", "line_no"
    )
    ranges = _parse_category_ranges(distributions, "postal_code").select(
        "lo", "hi", "number_prob"
    )
    matched = range_join(
        dedupe(valid_areas, ["postal_code"], "line_no"), ranges, "postal_code"
    )
    return matched.groupBy("postal_code", "latitude", "longitude").agg(
        F.sum("number_prob").alias("prob")
    )


def _class_choices(distributions: DataFrame) -> DataFrame:
    """Return the eligible bonus-malus classes for experienced (``seasoned``) and inexperienced drivers."""
    classes = _categories(distributions, "bonus_malus").selectExpr(
        "line_no",
        "cat as bonus_malus",
        "prob",
        "explode(array(false, true)) as seasoned",
    )
    lower, upper = EARNED_CLASSES_BETWEEN
    return classes.where(
        col("seasoned") | (col("bonus_malus") <= lower) | (col("bonus_malus") >= upper)
    )


def _age_choices(distributions: DataFrame) -> DataFrame:
    """Return age probabilities, scaled by the total probability of the classes each age is eligible for."""
    eligible_share = (
        _class_choices(distributions)
        .groupBy("seasoned")
        .agg(F.sum("prob").alias("open_share"))
    )
    ages = _parse_category_ranges(distributions, "age").select(
        "number_prob", explode(sequence("lo", "hi")).alias("age")
    )
    ages = ages.withColumn("seasoned", col("age") >= EXPERIENCED_DRIVER_AGE).join(
        broadcast_if_small(eligible_share, rows=2), "seasoned"
    )
    return ages.groupBy("age", "seasoned").agg(
        expr("sum(number_prob * open_share) as prob")
    )


class ProfileGenerator:
    """Generates realistic profiles for policies that begin on ``start``.

    A valid profile needs a catalogue vehicle, a known postal code and a class the customer is old enough for. These
    constraints apply to separate attributes, so each component is sampled from its population distribution with
    invalid values removed. This gives the same distribution as rejection sampling, in a single pass.
    """

    def __init__(
        self,
        distributions: DataFrame,
        catalogue: DataFrame,
        postal_areas: DataFrame,
        start: date,
    ):
        self._spark = distributions.sparkSession
        self._start = start
        self._distributions = distributions
        vehicles = _vehicle_choices(distributions, catalogue, start)
        factories = {
            "age": partial(
                WeightedSampler, _age_choices(distributions), "prob", ["age"]
            ),
            "class": partial(
                WeightedSampler,
                _class_choices(distributions),
                "prob",
                ["line_no"],
                ["seasoned"],
            ),
            "postal code": partial(
                WeightedSampler,
                _place_choices(distributions, postal_areas),
                "prob",
                ["postal_code"],
            ),
            "vehicle": partial(
                WeightedSampler, vehicles, "prob", ["car_trim_id", "car_age"]
            ),
        }
        self._lotteries = dict(
            zip(
                factories,
                run_concurrently(self._spark, factories.values()),
                strict=True,
            )
        )

    def acceptance(self) -> float:
        """Return the probability that a candidate with independently sampled attributes is a valid profile."""
        valid_weight = prod(
            self._lotteries[component].total_weight
            for component in ("age", "postal code", "vehicle")
        )
        param_totals = (
            _categories(self._distributions, *_PARAMS)
            .where("prob > 0")
            .groupBy("param")
            .sum("prob")
        )
        return valid_weight / prod(total for _, total in param_totals.collect())

    def draw(self, count: int, seed: str) -> DataFrame:
        """Sample exactly ``count`` profiles, each with a zero-based ``profile_id``."""
        if count:
            self._require_choices()
        return self._filled(self._spark.range(count).toDF("profile_id"), seed)

    def draw_hardest(
        self,
        count: int,
        scorer: Callable[[DataFrame], DataFrame],
        percentile: int,
        seed: str,
    ) -> DataFrame:
        """Sample exactly ``count`` profiles whose ``score``, added by ``scorer``, exceeds their batch's ``threshold``.

        Each ``batch`` samples three times ``count`` candidates and rejects the invalid ones. Its threshold is the
        given ``percentile`` of the remaining scores; if none exceeds it, scores equal to it qualify. The estimated
        number of batches needed is sampled at once, and surplus profiles at the end are dropped regardless of score.
        """
        if count:
            self._require_choices()
        batch_size = CANDIDATES_PER_PROFILE * count
        acceptance_rate = self.acceptance()
        expected_per_batch = (
            batch_size * acceptance_rate * max(100 - percentile, 1) / 100
        )
        results, batches, num_selected = [], 0, 0
        while num_selected < count or not results:
            new_batches = min(
                ceil((count - num_selected) / (expected_per_batch or 1)) + 1,
                _BATCHES_PER_PASS,
            )
            candidates = self._spark.range(
                batches * batch_size, (batches + new_batches) * batch_size
            ).toDF("profile_id")
            accepted = candidates.where(
                deterministic_uniform(f"{seed}:accepted", "profile_id")
                < acceptance_rate
            )
            accepted = accepted.withColumn(
                "batch", expr(f"int(profile_id div {batch_size or 1}) + 1")
            )
            results.append(
                _select_hardest_profiles(
                    checkpoint(scorer(self._filled(accepted, seed))),
                    percentile,
                    new_batches,
                )
            )
            batches = batches + new_batches
            num_selected = num_selected + results[-1].count()
        return with_row_ids(
            union_snapshots(results), ["profile_id"], "profile_id"
        ).where(col("profile_id") < count)

    def _require_choices(self) -> None:
        for component, sampler in self._lotteries.items():
            if not sampler.size:
                raise ValueError(
                    f"No profile can be accepted: the distributions leave no possible {component}"
                )

    def _filled(self, profiles: DataFrame, seed: str) -> DataFrame:
        for component, sampler in self._lotteries.items():
            profiles = sampler.draw(
                profiles, deterministic_uniform(f"{seed}:{component}", "profile_id")
            )
        derived_cols = {
            "class_code": class_code("bonus_malus"),
            "policy_start_date": lit(self._start),
        }
        return profiles.drop("seasoned", "line_no").withColumns(derived_cols)


def _select_hardest_profiles(
    scored: DataFrame, percentile: int, num_batches: int
) -> DataFrame:
    """Return the rows scoring above their batch's ``threshold``, or equal to it if none in the batch is above."""
    thresholds = exact_quantiles(scored, "score", ["batch"], [percentile]).selectExpr(
        "batch", "quantile as threshold"
    )
    thresholds = thresholds.join(
        scored.groupBy("batch").agg(F.max("score").alias("_highest")), "batch"
    )
    joined = scored.join(broadcast_if_small(thresholds, rows=num_batches), "batch")
    return checkpoint(
        joined.where("score > threshold or score = _highest").select(
            *scored.columns, "threshold"
        )
    )


def generate_profiles(
    count: int,
    distributions: DataFrame,
    catalogue: DataFrame,
    postal_areas: DataFrame,
    start: date,
    seed: str,
) -> DataFrame:
    """Generate exactly ``count`` realistic profiles for policies that begin on ``start``."""
    return ProfileGenerator(distributions, catalogue, postal_areas, start).draw(
        count, seed
    )


@dataclass(frozen=True)
class Variation:
    """One entry of a variation plan: features that vary together and the values they take.

    The values are either a list of tuples, used in list order, or a feature DataFrame of any size, sorted ascending.
    """

    name: str
    features: tuple[str, ...]
    values: Sequence[tuple[Any, ...]] | DataFrame

    @classmethod
    def stepped(cls, feature: str, minimum: int, maximum: int, step: int = 1) -> Self:
        return cls(
            feature,
            (feature,),
            [(value,) for value in range(minimum, maximum + 1, step)],
        )

    @classmethod
    def observed(cls, name: str, df: DataFrame, features: Sequence[str]) -> Self:
        """Create a variation from the distinct feature combinations in ``df`` that have no missing values."""
        return cls(
            name, tuple(features), df.select(*map(column, features)).dropna().distinct()
        )

    def numbered(self, base_profiles: DataFrame) -> tuple[DataFrame, int]:
        """Return the values with a zero-based ``variant`` ID, and their count. Lists use the base profiles' dtypes."""
        if isinstance(self.values, DataFrame):
            variant_values = with_row_ids(self.values, self.features, "variant")
            return variant_values, variant_values.count()
        dtypes = dict(base_profiles.dtypes)
        schema = ", ".join(
            [
                *(f"{quoted(name)} {dtypes[name]}" for name in self.features),
                "variant bigint",
            ]
        )
        rows = [(*values, variant) for variant, values in enumerate(self.values)]
        return create_small_dataframe(base_profiles.sparkSession, rows, schema), len(
            rows
        )


def vary_profile(base_profiles: DataFrame, plan: Sequence[Variation]) -> DataFrame:
    """Return one row per base profile and plan value, with other features fixed. Adds ``variant`` and ``varied``."""
    features = list(
        dict.fromkeys(feature for entry in plan for feature in entry.features)
    )
    entry_dfs, offset = [], 0
    for entry in plan:
        values, count = entry.numbered(base_profiles)
        entry_dfs.append(
            values.withColumns(
                {"variant": col("variant") + offset, "varied": lit(entry.name)}
            )
        )
        offset += count
    changes = union_snapshots(entry_dfs).select(
        "variant", "varied", struct(*map(column, features)).alias("_change")
    )

    def resolve_value(feature: str) -> Column:
        is_varied = col("varied").isin(
            *(entry.name for entry in plan if feature in entry.features)
        )
        return when(is_varied, col("_change")[feature]).otherwise(column(feature))

    variants = cross_join_choices(
        repartition_if_small(base_profiles), changes, "variant"
    )
    return variants.withColumns(
        {feature: resolve_value(feature) for feature in features}
    ).drop("_change")


@dataclass(frozen=True)
class FormLine:
    """One line of a form template. ``value`` and ``used`` are SQL expressions on a profile's columns."""

    field: str
    value: str
    tag: str
    used: str = "true"


def render_template(
    profiles: DataFrame, template: Sequence[FormLine], key: str
) -> DataFrame:
    """Render one row per profile and template line, in order, with the form input and the tag it applies to.

    Numbers are truncated to integers. A null value leaves the tag's placeholder in place.
    """
    dtypes = profiles.selectExpr(*(line.value for line in template)).dtypes
    lines = []
    for position, (line, (_, dtype)) in enumerate(
        zip(template, dtypes, strict=True), start=1
    ):
        value = expr(line.value)
        if dtype.startswith(("double", "float", "decimal")):
            value = value.try_cast("bigint")
        lines.append(
            {
                "position": position,
                "field": line.field,
                "form_value": value.cast("string"),
                "tag": line.tag,
                "used": expr(line.used),
            }
        )
    rendered_tag = coalesce(replace("tag", lit(PLACEHOLDER), "form_value"), "tag")
    return fan_out(profiles, [key], lines).withColumn("tag", rendered_tag)
