"""The model used for all predictions: a rating table plus gradient-boosted trees.

Insurers build prices from one factor per feature level, so the first stage is a rating table of the same form. Boosted
trees then fit the residuals to capture interactions and hard rules, with early stopping on held-out rows. Boolean
labels are modelled as log-odds.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    sinh,
    transform,
    zip_with,
)

from quotemarket.functions.columns import column, nested_literal
from quotemarket.models.coding import LEVELS_COLUMN, RARE_COLUMN, FeatureEncoder
from quotemarket.models.config import TreeParams
from quotemarket.models.trees import Forest, Scorer, to_matrix
from quotemarket.operators.bounded import broadcast_if_small

# Scores are clipped to this magnitude so that the exponential doesn't overflow.
_MAX_EXPONENT = 700.0

RARE_FACTORS_COLUMN = "_rare_factors"


class EncodedFeatureValue(NamedTuple):
    """An encoded value of the feature at index ``slot``."""

    slot: int
    level: int
    rare_factor: float


@dataclass(frozen=True)
class TariffModel:
    """A fitted model. Its raw score sums ``intercept``, one of the ``factors`` per feature, and ``trees`` on ``bins``.

    ``scale`` defines the raw score: a price ('plain'), its natural logarithm ('logged'), its ``asinh`` ('log', a
    log-like transform that also handles the zero price of a free add-on), or log-odds ('chance').

    ``rare_factors`` holds a ``category`` to ``factor`` lookup table, of any size, for each high-cardinality feature.
    """

    coder: FeatureEncoder
    scale: str
    intercept: float
    factors: Sequence[Sequence[float]]
    bins: Sequence[Sequence[int]]
    training_rows: int
    params: TreeParams | None = None
    trees: Forest | None = None
    rare_factors: Sequence[DataFrame] = ()

    def scorer(self) -> Scorer:
        factors = np.fromiter(chain(*self.factors), float)
        bins = np.fromiter(chain(*self.bins), np.uint8)
        return Scorer(self.intercept, factors, bins, self.trees or Forest.unsplit(0))

    def row_factors(self) -> Column:
        """Return an array column with the rating factors of each encoded row."""
        return zip_with(
            LEVELS_COLUMN,
            nested_literal(self.factors, "array<array<double>>"),
            lambda level, table: table[level],
        )

    def rating(self) -> Column:
        """Return the sum of the intercept and the ``row_factors``."""
        return aggregate(
            self.row_factors(), lit(self.intercept), lambda acc, factor: acc + factor
        )

    def from_score(self, score: Column) -> Column:
        """Convert a raw score to a price or probability. The result is always finite."""
        if self.scale == "plain":
            return score
        exponent = least(greatest(score, lit(-_MAX_EXPONENT)), lit(_MAX_EXPONENT))
        if self.scale == "chance":
            return 1 / (1 + exp(-exponent))
        return sinh(exponent) if self.scale == "log" else exp(exponent)

    def truth(self, label: str) -> Column:
        """Return the label on the same scale as the predictions."""
        return exp(column(label)) if self.scale == "logged" else column(label)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is never null. Supports streaming DataFrames."""
        return predict_all(df, {output_col: self})

    def predict_coded(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column to rows already encoded by this model's encoder."""
        return _predict_encoded(encoded_df, self.coder, {output_col: self})

    def settings(self, feature: str, values: Sequence) -> list[EncodedFeatureValue]:
        """Encode non-null values of a feature as overrides for ``predict_changed``."""
        encoder, rare_factors = self.coder, {}
        if feature in encoder.open_ended:
            factors_df = self.rare_factors[encoder.open_ended.index(feature)]
            rare_factors = dict(
                factors_df.where(col("category").isin(*values)).collect()
            )
        levels = zip(values, encoder.levels(feature, values), strict=True)
        return [
            EncodedFeatureValue(
                encoder.features.index(feature), level, rare_factors.get(value, 0.0)
            )
            for value, level in levels
        ]

    def predict_changed(
        self,
        encoded_df: DataFrame,
        overrides: Sequence[EncodedFeatureValue],
        output_col: str,
    ) -> DataFrame:
        """Add an array column with one prediction per feature override, holding all other features fixed."""
        scorer, offsets = self.scorer(), self.coder.starts
        rare_indices = np.array(
            [self.coder.features.index(feature) for feature in self.coder.open_ended]
        )

        def score_overrides(
            level_ids: np.ndarray, rare_factors: np.ndarray
        ) -> Iterable[np.ndarray]:
            for feature_index, level, factor in overrides:
                modified_ids = level_ids.copy()
                modified_ids[:, feature_index] = offsets[feature_index] + level
                yield scorer.score(modified_ids) + sum(
                    np.where(rare_indices == feature_index, factor, rare_factors).T
                )

        df = with_rare_factors(encoded_df, [self]).withColumn(
            output_col, _scores(score_overrides, offsets, len(rare_indices))
        )
        return df.withColumn(
            output_col,
            transform(column(output_col), lambda score: self.from_score(score)),
        ).drop(RARE_FACTORS_COLUMN)


def with_rare_factors(df: DataFrame, models: Iterable[TariffModel]) -> DataFrame:
    """Add ``RARE_FACTORS_COLUMN`` to encoded rows.

    The array has one entry per model and high-cardinality feature: the factor of the row's rare category, or 0.
    """
    factor_cols = []
    for model in models:
        for i, factors_df in enumerate(model.rare_factors):
            factor_cols.append(f"_rare_factor_{len(factor_cols)}")
            lookup_df = broadcast_if_small(
                factors_df.toDF("_category", factor_cols[-1])
            )
            df = df.join(
                lookup_df, col(RARE_COLUMN)[i] == col("_category"), "left"
            ).drop("_category")
    factor_array = array(*(coalesce(name, lit(0.0)) for name in factor_cols)).cast(
        "array<double>"
    )
    return df.withColumn(RARE_FACTORS_COLUMN, factor_array).drop(*factor_cols)


def predict_all(df: DataFrame, models: Mapping[str, TariffModel]) -> DataFrame:
    """Add one prediction column per model, named by its key. Models trained together share one encoding step."""
    encoders = [model.coder for model in models.values()]
    sorted_models = sorted(
        models.items(), key=lambda item: encoders.index(item[1].coder)
    )
    for encoder, model_group in groupby(sorted_models, key=lambda item: item[1].coder):
        df = _predict_encoded(encoder.encode(df), encoder, dict(model_group)).drop(
            *encoder.columns
        )
    return df


def _predict_encoded(
    encoded_df: DataFrame, encoder: FeatureEncoder, models: Mapping[str, TariffModel]
) -> DataFrame:
    scorers = [model.scorer() for model in models.values()]
    factors_per_model = len(encoder.open_ended)

    def score_models(
        level_ids: np.ndarray, rare_factors: np.ndarray
    ) -> Iterable[np.ndarray]:
        for i, scorer in enumerate(scorers):
            yield scorer.score(level_ids) + sum(
                rare_factors.T[i * factors_per_model : (i + 1) * factors_per_model]
            )

    df = with_rare_factors(encoded_df, models.values())
    df = df.withColumn(
        "_scores",
        _scores(score_models, encoder.starts, factors_per_model * len(models)),
    )
    prediction_cols = {
        name: model.from_score(col("_scores")[i])
        for i, (name, model) in enumerate(models.items())
    }
    return df.withColumns(prediction_cols).drop("_scores", RARE_FACTORS_COLUMN)


def _scores(
    score_fn: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]],
    offsets: np.ndarray,
    num_rare: int,
) -> Column:
    """Return an array column of raw scores by applying ``score_fn`` to level IDs and rare factors in an Arrow UDF."""

    def score_batch(levels: pa.Array, factors: pa.Array) -> pa.Array:
        scores = np.array(
            list(
                score_fn(
                    to_matrix(levels, len(offsets) - 1) + offsets[:-1],
                    to_matrix(factors, num_rare),
                )
            )
        )
        return pa.ListArray.from_arrays(
            np.arange(len(levels) + 1, dtype=np.int32) * len(scores), scores.T.ravel()
        )

    return arrow_udf(score_batch, "array<double>")(LEVELS_COLUMN, RARE_FACTORS_COLUMN)
