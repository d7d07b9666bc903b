"""Parse, match and apply the known loadings included in competitor prices."""

from pyspark.sql import DataFrame, SparkSession

from quotemarket.datasets.casco import DEDUCTIBLE_COLUMNS
from quotemarket.functions.text import recode
from quotemarket.market import price_columns
from quotemarket.operators import loadings
from quotemarket.plans import inputs
from quotemarket.sources.factor_files import read_factors, write_factor_file
from quotemarket.sources.files import write_and_reload, write_table
from quotemarket.sources.tables import TableCatalog, load_table
from quotemarket.sources.workspace import checkpoint, resolve_output_folder

RANGE_FEATURES = ("contractor_age", "vehicle_age", "vehicle_power", "vehicle_value")


def parse_loading_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the loadings to the factor file that analysts edit, then read it back with literals parsed to types."""
    path = f"{resolve_output_folder(spark, 'factors', output_dir)}/loading_factors.csv"
    write_factor_file(load_table(spark, data_dir, "loading_factors"), path)
    return read_factors(spark, path).drop("has_range")


def match_range_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join crawled quotes to the loadings on customer age or vehicle age, power or value."""
    quotes = load_table(spark, data_dir, "crawl_quotes")
    return loadings.match_ranges(
        quotes, inputs.loading_factors(spark, data_dir), "id_case", RANGE_FEATURES
    )


def remove_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled price both net of its known surcharges and discounts and with them reapplied."""
    insurer_by_col = {
        price_col: insurer for insurer, price_col in price_columns().items()
    }
    quotes = load_table(spark, data_dir, "crawl_quotes")
    factors = checkpoint(inputs.loading_factors(spark, data_dir))
    net_price = loadings.net_of_loadings("price", "added", "multiplier")
    return loadings.match_loadings(
        quotes, factors, "id_case", list(insurer_by_col)
    ).select(
        "id_case",
        recode("current_target", insurer_by_col).alias("insurer"),
        "price",
        "added",
        "multiplier",
        net_price.alias("net_price"),
        loadings.with_loadings_restored(net_price, "added", "multiplier").alias(
            "restored_price"
        ),
    )


def apply_deductible_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adjust the stored price predictions for each quote's deductible and export them as CSV."""
    tables = TableCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, "deductibles", output_dir)
    grid = loadings.factor_grid(
        inputs.loading_factors(spark, data_dir), DEDUCTIBLE_COLUMNS
    )
    factors = write_and_reload(
        loadings.unpivot_factors(grid, DEDUCTIBLE_COLUMNS, "target_variable"),
        f"{folder}/factors.parquet",
    )

    predictions = tables["stored_predictions"].where("model_kind = 'price'")
    predictions = predictions.join(
        tables["crawl_quotes"].select("id_case", *DEDUCTIBLE_COLUMNS), "id_case"
    )
    adjusted = loadings.apply_factor_columns(
        predictions, factors, DEDUCTIBLE_COLUMNS, "target_variable", "prediction"
    )
    adjusted = checkpoint(
        adjusted.select(
            "run_id", "id_case", "target_variable", "factor", "adjusted_price"
        )
    )
    write_table(adjusted, f"{folder}/adjusted_predictions.csv")
    return adjusted
