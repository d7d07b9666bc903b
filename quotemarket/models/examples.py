"""Encode training data once and fit multiple models on it in shared passes."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
    xxhash64,
)

from quotemarket.functions.columns import quoted
from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.models.blocks import Block, RowBlocks
from quotemarket.models.boosting import Ensemble, IterationMetrics, grow
from quotemarket.models.coding import LEVELS_COLUMN, RARE_COLUMN, FeatureEncoder
from quotemarket.models.config import ModelConfig, TreeParams
from quotemarket.models.logistic_tables import LogisticTable, fit_logistic_tables
from quotemarket.models.passes import SEEN, TESTED, WATCHED, EnsembleInit
from quotemarket.models.rating import FoldMoments, Moments, isotonic_regression
from quotemarket.models.splits import SplitRule
from quotemarket.models.tariff_model import TariffModel
from quotemarket.models.trees import to_matrix
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.session import run_concurrently
from quotemarket.sources.workspace import (
    Materializer,
    TemporaryCheckpoints,
    checkpoint,
    compact_checkpoint,
)

EARLY_STOPPING_SHARE = 0.15
# Maximum number of tree bins per categorical feature. Categories are ordered by their rating factors.
CATEGORY_BINS = 32
# Maximum number of models that share passes over the data. All but small datasets always use several groups, so the
# cluster stays busy while one group selects its splits.
MODELS_PER_GROUP = 16
_FEW_ROWS, _LEAST_TEAMS = 50_000, 3

# Larger labels risk overflow when squared and are not plausible prices.
_MAX_LABEL = 1e100
_DRAW, _WATCHED = "_draw", "_watched"


class DataSplit(NamedTuple):
    """A ``label`` and SQL predicates for the training (``seen``), test (``tested``) and validation (``watched``) rows.

    The validation rows drive early stopping and default to a random sample of the training rows. The rating table is
    fitted on that sample too, but the trees are not. If the validation set is empty or covers every row, all rows are
    used for both training and validation. Rows with a null label are excluded.
    """

    label: str
    seen: str = "true"
    tested: str = "false"
    watched: str | None = None


class FitSpec(NamedTuple):
    """Specification of one model. Early stopping evaluates one of the ``STOPPING_CRITERIA`` on the validation rows."""

    rows: DataSplit
    params: TreeParams = TreeParams()
    criterion: str = "loss"


@dataclass(frozen=True)
class FitResult:
    """The best ``model``, the metric ``history`` from iteration 0, and the count of training or validation ``rows``."""

    model: TariffModel
    history: Sequence[IterationMetrics]
    rows: int

    @property
    def tested_loss(self) -> float | None:
        return (
            self.history[self.model.params.trees].tested_loss if self.history else None
        )


@dataclass(frozen=True)
class Examples:
    """Encoded and checkpointed training data."""

    rows: DataFrame
    coder: FeatureEncoder
    config: ModelConfig

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        encoder: FeatureEncoder,
        config: ModelConfig,
        keep: Sequence[str],
        group_key: Column | None = None,
    ) -> Self:
        """Encode the features and retain the ``keep`` columns.

        Rows with the same ``group_key`` fall on the same side of the training/validation split.
        """
        keep_cols = list(map(quoted, keep))
        group_key = (
            xxhash64(LEVELS_COLUMN, *keep_cols) if group_key is None else group_key
        )
        row_hash = xxhash64(group_key, LEVELS_COLUMN, *keep_cols)
        is_val = deterministic_uniform("stopping", group_key) < EARLY_STOPPING_SHARE
        encoded_df = encoder.encode(df).select(
            *keep_cols, *encoder.columns, row_hash.alias(_DRAW), is_val.alias(_WATCHED)
        )
        return cls(compact_checkpoint(encoded_df), encoder, config)

    def where(self, condition: Column | str) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def scale(self, label: str) -> str:
        """Return the model ``scale`` to use for this label."""
        if dict(self.rows.dtypes)[label] == "boolean":
            return "chance"
        return (
            "logged"
            if self.config.logged
            else "log" if self.config.multiplicative else "plain"
        )

    def fit(self, label: str, params: TreeParams = TreeParams()) -> TariffModel:
        """Fit a model on all labelled rows. The model is constant if there are none or the label has zero variance."""
        return self.fit_all([FitSpec(DataSplit(label), params)])[0].model

    def fit_all(
        self,
        specs: Sequence[FitSpec],
        on_complete: Callable[[int, FitResult], None] | None = None,
    ) -> list[FitResult]:
        """Fit all specs in shared passes, calling ``on_complete`` with each spec's index and result as it finishes."""
        if invalid_features := [
            feature
            for feature in self.config.monotone
            if feature not in self.coder.edges
        ]:
            raise ValueError(
                f"{invalid_features[0]} cannot be monotone: it is no numeric feature of the model"
            )
        results, results_lock = {}, threading.Lock()

        def record_result(ensemble: Ensemble) -> None:
            with results_lock:
                results[ensemble.number] = data.result(ensemble)
                if on_complete:
                    on_complete(ensemble.number, results[ensemble.number])

        with TemporaryCheckpoints() as checkpoints:
            data = _SharedTrainingData(self, specs, checkpoints.supersede)
            num_groups = max(
                ceil(len(specs) / MODELS_PER_GROUP),
                _LEAST_TEAMS if data.blocks.rows > _FEW_ROWS else 1,
            )
            index_groups = np.array_split(range(len(specs)), num_groups)
            groups = (
                [data.ensemble(spec_idx) for spec_idx in indices.tolist()]
                for indices in index_groups
            )
            run_concurrently(
                self.rows.sparkSession,
                (partial(grow, data.blocks, group, record_result) for group in groups),
            )
        return [results[spec_idx] for spec_idx in range(len(specs))]


class _SharedTrainingData:
    """Row ``blocks`` and rating tables shared by a set of fits."""

    def __init__(
        self, examples: Examples, specs: Sequence[FitSpec], materialize: Materializer
    ):
        self._examples = examples
        self._coder = examples.coder
        self._config = examples.config
        self._scales = {
            spec.rows.label: examples.scale(spec.rows.label) for spec in specs
        }
        self._lessons = [spec._replace(params=self._with_loss(spec)) for spec in specs]
        self._splits = list(dict.fromkeys(spec.rows for spec in specs))
        self._labels = [list(self._scales).index(split.label) for split in self._splits]
        self._wanted = list(dict.fromkeys(map(self._table_of, specs)))

        self.blocks = self._packed(examples.rows, [], materialize)
        self._moments = FoldMoments(self.blocks, self._coder, self._labels)
        logistic_fits = self._logistic_tables()
        self._tables = [
            self._table(*table_key, logistic_fits.get(table_key))
            for table_key in self._wanted
        ]
        if self._coder.open_ended:
            self.blocks = self._packed(*self._fit_rare_factors(), materialize)

    def ensemble(self, spec_idx: int) -> Ensemble:
        spec = self._lessons[spec_idx]
        split_idx = self._splits.index(spec.rows)
        table_idx = self._wanted.index(self._table_of(spec))
        table = self._tables[table_idx]
        offset_idx = table_idx if self._coder.open_ended else None
        directions = np.array(
            [self._config.monotone.get(feature, 0) for feature in self._coder.features]
        )
        rule = SplitRule(
            spec.params, np.array([max(bins) + 1 for bins in table.bins]), directions
        )
        init = EnsembleInit(
            self._labels[split_idx], split_idx, offset_idx, table.scale, table.scorer()
        )
        return Ensemble(spec_idx, init, rule, spec.criterion)

    def result(self, ensemble: Ensemble) -> FitResult:
        spec = self._lessons[ensemble.number]
        table = self._tables[self._wanted.index(self._table_of(spec))]
        model = replace(
            table,
            params=replace(spec.params, trees=ensemble.best),
            trees=ensemble.best_trees() or None,
        )
        return FitResult(model, ensemble.history, ensemble.rows)

    def _with_loss(self, spec: FitSpec) -> TreeParams:
        if self._scales[spec.rows.label] == "chance":
            return replace(spec.params, loss="logistic")
        if spec.params.loss == "logistic":
            raise ValueError("The logistic loss is for boolean labels")
        return spec.params

    def _table_of(self, spec: FitSpec) -> tuple[DataSplit, float]:
        return spec.rows, self._config.credibility * spec.params.table_penalty

    def _label(self, label: str) -> str:
        """Return a SQL expression that converts the label to the score scale, with null for invalid values."""
        value = f"double({quoted(label)})"
        scaled = f"asinh({value})" if self._scales[label] == "log" else value
        return f"if(abs({scaled}) < {_MAX_LABEL}, {scaled}, null)"

    def _packed(
        self, rows: DataFrame, offsets: Sequence[Column], materialize: Materializer
    ) -> RowBlocks:
        def build_role_sql(split: DataSplit) -> str:
            predicates = {
                SEEN: split.seen,
                WATCHED: split.watched or f"({split.seen}) and {_WATCHED}",
                TESTED: split.tested,
            }
            bitmask_sql = " + ".join(
                f"if({condition}, {bit}, 0)" for bit, condition in predicates.items()
            )
            return f"tinyint(if({self._label(split.label)} is null, 0, {bitmask_sql}))"

        labels = ", ".join(map(self._label, self._scales))
        roles = ", ".join(map(build_role_sql, self._splits))
        rows = rows.withColumn("_offsets", array(*offsets).cast("array<double>"))
        # Downcast the levels to reduce shuffle size when the rows are repartitioned.
        levels = f"cast({LEVELS_COLUMN} as array<smallint>) {LEVELS_COLUMN}"
        rows = rows.selectExpr(
            levels,
            _DRAW,
            f"array({labels}) labels",
            f"array({roles}) roles",
            "_offsets offsets",
        )
        widths = {
            "labels": len(self._scales),
            "roles": len(self._splits),
            "offsets": len(offsets),
        }
        build_block = partial(_build_block, self._coder.starts, widths)
        return RowBlocks.of(
            rows.where("array_max(roles) > 0"), _DRAW, build_block, materialize
        )

    def _logistic_tables(
        self,
    ) -> dict[tuple[DataSplit, float], tuple[float, np.ndarray]]:
        """Fit the intercept and factors of every rating table required for a boolean label."""

        def init_table(rows: DataSplit, penalty: float) -> LogisticTable:
            split_idx = self._splits.index(rows)
            return LogisticTable(
                self._labels[split_idx], split_idx, self._moments.of(split_idx), penalty
            )

        if not self._config.rating_table:
            return {}
        table_keys = [
            (split, penalty)
            for split, penalty in self._wanted
            if self._scales[split.label] == "chance"
        ]
        solutions = fit_logistic_tables(
            self.blocks, starmap(init_table, table_keys), int(self._coder.starts[-1])
        )
        return dict(zip(table_keys, solutions, strict=True))

    def _table(
        self,
        rows: DataSplit,
        penalty: float,
        logistic_fit: tuple[float, np.ndarray] | None,
    ) -> TariffModel:
        """Build the base model for boosting. Tree-only models use the rating factors only to order categories."""
        moments = self._moments.of(self._splits.index(rows))
        scale = self._scales[rows.label]
        intercept, factors = logistic_fit or moments.least_squares(penalty)
        factors, counts = (
            np.split(values, self._coder.starts[1:-1])
            for values in (factors.copy(), moments.counts)
        )
        bins = []
        for feature, coefs, level_counts in zip(
            self._coder.features, factors, counts, strict=True
        ):
            bins.append(
                _category_bins(coefs, level_counts)
                if feature in self._coder.categories
                else list(range(len(coefs)))
            )
            if feature in self._config.monotone:
                coefs[1:] = isotonic_regression(
                    coefs[1:], self._config.monotone[feature], level_counts[1:] + 1
                )
        if not self._config.rating_table:
            intercept, factors = _best_constant(moments, scale), [
                0 * coefs for coefs in factors
            ]
        return TariffModel(
            self._coder,
            scale,
            intercept,
            [coefs.tolist() for coefs in factors],
            bins,
            moments.rows,
        )

    def _fit_rare_factors(self) -> tuple[DataFrame, list[Column]]:
        """Fit rare-category factors with one regularised Newton step from each table, one feature at a time.

        The factors are never collected to the driver. Return the rows joined with the factors, and one offset column
        per table that sums them.
        """
        df = self._examples.rows
        offsets = [lit(0.0)] * len(self._tables)
        df = df.withColumn(
            "_ratings", array(*(table.rating() for table in self._tables))
        )
        for feature_idx in range(len(self._coder.open_ended)):
            steps = []
            category = col(RARE_COLUMN)[feature_idx]
            steps_col = f"_steps_{feature_idx}"
            for i, (table, (split, penalty)) in enumerate(
                zip(self._tables, self._wanted, strict=True)
            ):
                prediction = col("_ratings")[i] + offsets[i]
                hessian = lit(1.0)
                if table.scale == "chance":
                    # The log loss Hessian is at most 1/4 per row.
                    prediction = table.from_score(prediction)
                    penalty = penalty / 4
                    hessian = prediction * (1 - prediction)
                residual = when(
                    expr(split.seen), expr(self._label(split.label)) - prediction
                )
                step = try_divide(
                    F.sum(residual),
                    F.sum(when(residual.isNotNull(), hessian)) + penalty,
                )
                steps.append(coalesce(step, lit(0.0)))
            factors = df.where(category.isNotNull()).groupBy(
                category.alias("_category")
            )
            factors = checkpoint(factors.agg(array(*steps).alias(steps_col)))
            df = df.join(
                checkpoint_join_side(factors), category == col("_category"), "left"
            ).drop("_category")
            for i, table in enumerate(self._tables):
                offsets[i] += coalesce(col(steps_col)[i], lit(0.0))
                lookup_df = factors.selectExpr(
                    "_category as category", f"{steps_col}[{i}] as factor"
                ).where("factor != 0")
                self._tables[i] = replace(
                    table, rare_factors=[*table.rare_factors, lookup_df]
                )
        return df, offsets


def _build_block(
    starts: np.ndarray, widths: dict[str, int], rows: pa.RecordBatch
) -> Block:
    """Convert a batch to a block with one ``levels`` array per feature. ``starts`` holds each feature's cell offset."""
    levels = zip(
        to_matrix(rows[LEVELS_COLUMN], len(starts) - 1).T, np.diff(starts), strict=True
    )
    levels = [column.astype(np.min_scalar_type(size - 1)) for column, size in levels]
    columns = {
        name: to_matrix(rows[name], width).T.copy() for name, width in widths.items()
    }
    return {
        "levels": levels,
        "starts": starts,
        "draws": rows[_DRAW].to_numpy().astype(np.uint32),
        **columns,
    }


def _best_constant(moments: Moments, scale: str) -> float:
    return moments.log_odds() if scale == "chance" else moments.mean


def _category_bins(factors: np.ndarray, counts: np.ndarray) -> list[int]:
    """Bin categories in factor order, weighting row and category counts equally to keep rare extremes separate."""
    order = np.argsort(factors, kind="stable")
    bins = np.arange(len(factors))
    if len(order) > CATEGORY_BINS:
        weights = counts[order] + max(counts.mean(), 1)
        bins = (
            (weights.cumsum() - weights / 2) * CATEGORY_BINS / weights.sum()
        ).astype(int)
    return bins[np.argsort(order)].tolist()
