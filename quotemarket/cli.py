"""Command-line interface: ``python -m quotemarket <command> --help``.

``run`` executes a built-in job. The other commands operate on a project directory containing the dataset registry,
saved models and leaderboard.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from quotemarket.datasets.processing import (
    SOURCES,
    resolve_delivery_names,
    process_deliveries,
)
from quotemarket.datasets.registry import ENCODINGS, Registry
from quotemarket.functions.columns import quoted
from quotemarket.market import AS_OF
from quotemarket.models import training
from quotemarket.models.config import ModelConfig, SearchSpace
from quotemarket.models.leaderboard import Leaderboard
from quotemarket.models.report import report_saved_model
from quotemarket.models.scoring import Market
from quotemarket.models.store import ModelStore
from quotemarket.operators.cleaning import drop_negative_predictions
from quotemarket.plans import all_jobs
from quotemarket.session import build_session
from quotemarket.sources.factor_files import read_factors
from quotemarket.sources.files import write_table
from quotemarket.sources.reports import (
    ReportStore,
    as_run,
    save_predictions,
    saved_runs,
)
from quotemarket.sources.tables import TableCatalog

Options = argparse.Namespace


def _run(spark: SparkSession, options: Options) -> None:
    job = all_jobs()[options.job]
    paths = {
        name: path
        for name in ("output_dir", "models_dir", "pricing_path")
        if (path := getattr(options, name))
    }
    if unsupported_args := sorted(
        paths.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"The job {options.job} takes no {' and no '.join(unsupported_args)}"
        )
    result_df = job(spark, options.data_dir, **paths)
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show()


def _process_deliveries(spark: SparkSession, options: Options) -> None:
    status, entry = process_deliveries(
        spark,
        Registry(spark, options.project),
        options.service,
        options.source,
        options.raw_dir,
        TableCatalog(spark, options.data_dir),
        options.names,
        options.names_file,
        options.benchmark,
        options.encoding,
        options.as_of,
        options.description,
    )
    print(f"{status}: {entry.name}, {entry.num_rows} rows")


def _merge(spark: SparkSession, options: Options) -> None:
    names = resolve_delivery_names(spark, options.names, options.names_file)
    status, entry = Registry(spark, options.project).merge(options.service, names)
    print(f"{status}: {entry.name}, {entry.num_rows} rows")


def _remove_dataset(spark: SparkSession, options: Options) -> None:
    Registry(spark, options.project).remove(options.dataset)


def _list_datasets(spark: SparkSession, options: Options) -> None:
    entries_df = Registry(spark, options.project).table()
    entries_df.show(entries_df.count(), truncate=60)


def _load_model_config(options: Options) -> ModelConfig:
    fields = (
        json.loads(Path(options.config).read_text(encoding="utf-8"))
        if options.config
        else {}
    )
    return ModelConfig(**fields | {"search": SearchSpace(**fields.get("search", {}))})


def _get_model_store(
    spark: SparkSession, options: Options, dataset_name: str
) -> ModelStore:
    return ModelStore(
        spark,
        f"{options.project}/models/{dataset_name}/{_load_model_config(options).name}",
    )


def _train(spark: SparkSession, options: Options) -> None:
    dataset = Registry(spark, options.project).load(options.dataset)
    target = options.target
    config = _load_model_config(options)
    store = _get_model_store(spark, options, options.dataset)
    version = options.dataset.split("_")[-1]
    if options.kind == "price":
        factors = read_factors(spark, options.factors) if options.factors else None
        leaderboard = Leaderboard(spark, f"{options.project}/leaderboard")
        result = training.train_price_model(
            dataset, target, config, store, factors, leaderboard, version
        )
        print(f"Leaderboard: {leaderboard.export_view()}")
    elif options.kind == "presence":
        result = training.train_presence_model(dataset, target, config, store)
    else:
        roles = dataset.roles.for_target(target)
        pairs_df = training.load_prediction_pairs(dataset, target, store)
        result = training.train_error_model(
            pairs_df, roles.key, roles.model, target, config, store
        )
    runs_dir = f"{options.project}/predictions"
    kind = "rank1" if target == "rank1_price" else options.kind
    run_id = max(saved_runs(spark, runs_dir), default=0) + 1
    save_predictions(
        as_run(
            result.predictions,
            dataset.roles.key,
            run_id,
            kind,
            target,
            version,
            config.name,
        ),
        runs_dir,
    )
    print(json.dumps(result.report, indent=1))


def _report(spark: SparkSession, options: Options) -> None:
    dataset = Registry(spark, options.project).load(options.dataset)
    store = _get_model_store(spark, options, options.dataset)
    tables = report_saved_model(
        dataset,
        options.target,
        options.kind,
        store,
        ReportStore(spark, options.output_dir),
    )
    print(f"Published {', '.join(tables)} in {options.output_dir}")


def _predict(spark: SparkSession, options: Options) -> None:
    registry = Registry(spark, options.project)
    dataset = registry.load(options.dataset)
    store = _get_model_store(spark, options, options.trained_on)
    targets = (
        [options.target]
        if options.target
        else registry.entry(options.trained_on).roles.targets
    )
    market = Market.load(spark, store, targets, dataset.rows.columns, options.presence)
    if not market.targets:
        raise LookupError(
            f"No usable price model was trained on {options.trained_on}: {dict(market.skipped)}"
        )
    predictions_df = market.predict(
        dataset.rows, read_factors(spark, options.factors) if options.factors else None
    )
    prices_df = predictions_df.select(
        *map(quoted, [dataset.roles.key, *market.targets])
    )
    write_table(drop_negative_predictions(prices_df, market.targets), options.result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemarket", description="Market-price analytics for insurance quotes."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, summary: str, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    def add_name_options(subparser: argparse.ArgumentParser) -> None:
        group = subparser.add_mutually_exclusive_group(required=True)
        group.add_argument(
            "--names", type=lambda text: text.split(","), help="separated by commas"
        )
        group.add_argument("--names-file", help="a file with one name per line")

    add_command("jobs", None, "List the ready-made jobs.")

    run = add_command(
        "run", _run, "Run a ready-made job on a folder of tables.", "--data-dir"
    )
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("--output-dir", help="where the job keeps what it stores")
    run.add_argument(
        "--models-dir",
        help="saved models to serve, such as a project's folder 'models'",
    )
    run.add_argument(
        "--pricing-path", help="a pricing file in place of the bundled one"
    )
    run.add_argument(
        "--result",
        help="a new .parquet, .csv or .json path for the result; it is shown otherwise",
    )

    process = add_command(
        "process",
        _process_deliveries,
        "Register deliveries as a dataset.",
        "--project",
        "--service",
        "--raw-dir",
        "--data-dir",
    )
    add_name_options(process)
    process.add_argument("--source", required=True, choices=sorted(SOURCES))
    process.add_argument(
        "--benchmark", action="store_true", help="never to be trained on"
    )
    process.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
    process.add_argument(
        "--as-of", type=date.fromisoformat, default=AS_OF, help="the valuation day"
    )
    process.add_argument("--description", help="a note to keep in the registry")

    add_name_options(
        add_command(
            "merge",
            _merge,
            "Merge datasets into a new version.",
            "--project",
            "--service",
        )
    )
    add_command(
        "remove",
        _remove_dataset,
        "Unregister a dataset and log where its files remain.",
        "--project",
        "--dataset",
    )
    add_command(
        "datasets", _list_datasets, "List the registered datasets.", "--project"
    )

    model_options = ("--project", "--dataset", "--target")
    train = add_command("train", _train, "Train a model of one target.", *model_options)
    report = add_command(
        "report",
        _report,
        "Publish a saved model's report tables.",
        *model_options,
        "--output-dir",
    )
    for subparser in (train, report):
        subparser.add_argument(
            "--kind", choices=("price", "presence", "error"), default="price"
        )

    predict = add_command(
        "predict",
        _predict,
        "Predict competitors' prices.",
        "--project",
        "--dataset",
        "--trained-on",
        "--result",
    )
    predict.add_argument("--target", help="one model instead of all")
    predict.add_argument(
        "--presence",
        action="store_true",
        help="blank prices where an offer is unlikely",
    )

    for subparser in (train, report, predict):
        subparser.add_argument(
            "--config", help="a JSON file with the fields of a model configuration"
        )
    for subparser in (train, predict):
        subparser.add_argument(
            "--factors", help="the loading factors, as a factor file or table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemarket").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
