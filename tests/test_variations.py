from pyspark.sql.functions import lit

from quotemarket.operators.bounded import MAX_SETTINGS_ROWS
from quotemarket.operators.profiles import Variation, vary_profile
from quotemarket.sources.tables import create_small_dataframe
from tests.support import collect_tuples


def test_variations_preserve_list_order_sort_dataframe_values_and_apply_independently(
    spark,
):
    base_df = create_small_dataframe(
        spark, [(1, 40, 5, None)], "id int, age int, share int, amount int"
    )
    observed_df = create_small_dataframe(
        spark, [(20, 1), (10, 9), (10, 2), (10, 9), (None, 3)], "share int, amount int"
    )
    variations = [
        Variation("amount", ("amount",), [(7,), (6,)]),
        Variation.observed("nothing", observed_df.where("false"), ["share"]),
        Variation.observed("deductible", observed_df, ["share", "amount"]),
        Variation.stepped("age", 19, 21, 2),
    ]
    assert sorted(
        collect_tuples(vary_profile(base_df, variations)), key=lambda row: row[4]
    ) == [
        (1, 40, 5, 7, 0, "amount"),
        (1, 40, 5, 6, 1, "amount"),
        (1, 40, 10, 2, 2, "deductible"),
        (1, 40, 10, 9, 3, "deductible"),
        (1, 40, 20, 1, 4, "deductible"),
        (1, 19, 5, None, 5, "age"),
        (1, 21, 5, None, 6, "age"),
    ]
    assert collect_tuples(vary_profile(base_df, variations[1:2])) == []


def test_variation_values_can_exceed_collect_limit(spark):
    values_df = spark.range(MAX_SETTINGS_ROWS + 1).selectExpr("3 * id as amount")
    base_df = spark.range(2).withColumn("amount", lit(-1).cast("bigint"))
    variants_df = vary_profile(
        base_df, [Variation.observed("amount", values_df, ["amount"])]
    )
    assert dict(variants_df.dtypes)["variant"] == "int"
    assert collect_tuples(
        variants_df.selectExpr("count(*)", "every(amount = 3 * variant)")
    ) == [(2 * MAX_SETTINGS_ROWS + 2, True)]
