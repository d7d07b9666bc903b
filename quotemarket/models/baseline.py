"""One-rule (OneR) baseline: the best single-feature rule, which an error model must outperform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from quotemarket.functions.columns import column, nested_literal
from quotemarket.functions.numbers import count_edges_below
from quotemarket.operators.ordering import rank_top_k
from quotemarket.operators.profiling import describe_features, numeric_columns
from quotemarket.operators.reshape import fan_out

# Numeric features with fewer distinct values than this are grouped by value instead of by quartile.
_MIN_DISTINCT_FOR_QUARTILES = 4


def _quartiles(rows: DataFrame, features: Sequence[str]) -> Mapping[str, Column]:
    numeric_features = [name for name in numeric_columns(rows) if name in features]
    return {
        row["feature"]: nested_literal(
            [row["q25"], row["q50"], row["q75"]], "array<double>"
        )
        for row in (
            describe_features(rows, numeric_features).collect()
            if numeric_features
            else ()
        )
        if row["distinct_values"] >= _MIN_DISTINCT_FOR_QUARTILES
    }


def one_rule_baseline(
    rows: DataFrame, features: Sequence[str], is_test: Column | None = None
) -> DataFrame:
    """Score each feature by predicting the majority ``label`` per group, and flag the best feature as ``chosen``.

    Nulls form their own group, and ties predict false. Rows matching ``is_test`` are held out from training and used
    to compute ``test_accuracy``.
    """
    rows = rows.withColumn("is_test", lit(False) if is_test is None else is_test)
    quartiles = _quartiles(rows.where("not is_test"), features)
    groupings = (
        {
            "feature": name,
            "listed": position,
            "grouped_as": (
                count_edges_below(name, quartiles[name])
                if name in quartiles
                else column(name)
            ).cast("string"),
        }
        for position, name in enumerate(features)
    )
    label_counts = (
        fan_out(rows, ["label", "is_test"], groupings)
        .groupBy("feature", "listed", "grouped_as")
        .agg(
            expr("count_if(label and not is_test) as yes"),
            expr("count_if(not label and not is_test) as no"),
            expr("count_if(label and is_test) as test_yes"),
            expr("count_if(not label and is_test) as test_no"),
        )
    )
    rule_metrics = label_counts.groupBy("feature", "listed").agg(
        expr("int(count_if(yes + no > 0)) as groups"),
        expr("sum(least(yes, no)) as errors"),
        expr("1 - try_divide(sum(least(yes, no)), sum(yes + no)) as accuracy"),
        expr(
            "try_divide(sum(if(yes > no, test_yes, test_no)), sum(test_yes + test_no)) as test_accuracy"
        ),
    )
    ranked = rank_top_k(rule_metrics, ["errors", "listed"], len(features))
    return ranked.selectExpr(
        "feature",
        "groups",
        "errors",
        "accuracy",
        "place = 1 as chosen",
        "test_accuracy",
    )
