"""Estimate competitor prices for real customers using models trained on crawled quotes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemarket.datasets import casco
from quotemarket.datasets.processing import SOURCES
from quotemarket.market import AS_OF, price_columns
from quotemarket.models.config import ModelConfig
from quotemarket.models.scoring import fit_competitors, score_dataset
from quotemarket.models.store import ModelStore
from quotemarket.operators.reshape import fan_out
from quotemarket.plans import inputs
from quotemarket.plans.training.jobs import CASCO_MODEL
from quotemarket.session import run_concurrently
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.reports import published
from quotemarket.sources.tables import TableCatalog
from quotemarket.sources.workspace import checkpoint, resolve_output_folder

# Maps each broker source to its value in the feed column.
BROKER_FEEDS = {
    "bought_quotes": "bought",
    "logged_quotes": "logged",
    "portfolio": "portfolio",
}

# Broker data doesn't include the engine size.
CUSTOMER_MODEL = ModelConfig(
    "customer_profile",
    include=[name for name in CASCO_MODEL.include if name != "vehicle_engine_size"],
)


def score_broker_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    trained_on: str = "crawler_v1",
    sources: Sequence[str] = tuple(BROKER_FEEDS),
) -> DataFrame:
    """Predict each competitor's casco price for broker enquiries and policies, alongside any actual bought price.

    If ``models_dir`` is given, models are loaded from its ``trained_on`` subfolder (the training dataset's name) and
    nothing is trained. Otherwise, missing models are first trained on all crawled quotes. For each of the
    ``sources``, quotes with no negative price are published with one price column per insurer.
    """
    folder = resolve_output_folder(spark, "broker-prices", output_dir)
    tables = TableCatalog(spark, data_dir)
    price_cols = price_columns()
    store = ModelStore(
        spark, f"{models_dir or f'{folder}/models'}/{trained_on}/{CUSTOMER_MODEL.name}"
    )
    factors = checkpoint(inputs.loading_factors(spark, data_dir))
    targets = list(price_cols.values())
    if models_dir is None and (
        untrained := [target for target in targets if not store.has(target, "price")]
    ):
        training_data = inputs.build_crawl_dataset(spark, data_dir)
        fit = partial(
            fit_competitors,
            training_data.rows,
            training_data.roles.key,
            training_data.roles.model,
        )
        fit(untrained, CUSTOMER_MODEL, store, factors, with_presence=False, strict=True)

    def score_source(source: str) -> DataFrame:
        raw_quotes = tables["broker_quotes"].where(col("feed") == BROKER_FEEDS[source])
        dataset = casco.with_default_terms(
            SOURCES[source].process(raw_quotes, tables, AS_OF)
        )
        scored = score_dataset(
            dataset, store, targets, factors, keep=["feed", *casco.DEDUCTIBLE_COLUMNS]
        )
        published(
            scored.where("kept").select("unique_id", *targets), f"{folder}/{source}"
        )
        suffixes = {
            "net_price": "_net",
            "added": "_added",
            "multiplier": "_multiplier",
            "price": "",
        }
        insurer_fields = (
            {
                "insurer": insurer,
                **{name: col(name) for name in ("feed", *casco.DEDUCTIBLE_COLUMNS)},
                **{name: col(target + suffix) for name, suffix in suffixes.items()},
                "kept": col("kept"),
                "actual": col(f"{target}_actual"),
            }
            for insurer, target in price_cols.items()
        )
        return fan_out(scored, ["unique_id"], insurer_fields)

    return union_snapshots(
        run_concurrently(spark, (partial(score_source, source) for source in sources))
    )
