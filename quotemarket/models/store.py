"""Model storage keyed by target and kind ('price', 'presence' or 'error'). Each save creates a new current version."""

from collections.abc import Mapping
from dataclasses import asdict, fields
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from quotemarket.models.coding import FeatureEncoder
from quotemarket.models.config import TreeParams
from quotemarket.models.search import TrialLog
from quotemarket.models.tariff_model import TariffModel
from quotemarket.models.trees import Forest
from quotemarket.session import run_concurrently
from quotemarket.sources.generations import VersionedStore
from quotemarket.sources.storage import Storage


class ModelStore:
    """Stores the models of one dataset and configuration, with their trials, reports and out-of-fold predictions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._storage = Storage(spark)

    def _home(self, target: str, kind: str) -> str:
        return f"{self._root}/{quote(target, safe='').replace('%', '~')}/{kind}"

    def _versions(self, target: str, kind: str) -> VersionedStore:
        return VersionedStore(self._spark, self._home(target, kind))

    def _current(self, target: str, kind: str) -> tuple[str, dict[str, Any]]:
        for version in self._versions(target, kind).history():
            return version
        raise LookupError(f"There is no {kind} model of {target}")

    def has(self, target: str, kind: str) -> bool:
        return self._versions(target, kind).current() is not None

    def version(self, target: str, kind: str) -> int:
        """Return the model's current version number, starting at 1."""
        return int(self._current(target, kind)[0].rpartition("/")[2])

    def trials(self, target: str, kind: str) -> TrialLog:
        return TrialLog(self._spark, f"{self._home(target, kind)}/trials")

    def save(
        self,
        target: str,
        kind: str,
        model: TariffModel,
        predictions_df: DataFrame | None = None,
        report: Mapping[str, Any] | None = None,
    ) -> None:
        model_dict = {field.name: getattr(model, field.name) for field in fields(model)}
        model_dict |= {
            "coder": asdict(model.coder),
            "params": model.params and asdict(model.params),
        }
        model_dict |= {
            "trees": bool(model.trees),
            "rare_factors": len(model.rare_factors),
        }
        with self._versions(target, kind).publish(**(report or {})) as folder:
            writes = [
                partial(self._storage.create_json, f"{folder}/model.json", model_dict)
            ]
            if model.trees:
                nodes_df = self._spark.createDataFrame(model.trees.to_table())
                writes.append(
                    partial(nodes_df.coalesce(1).write.parquet, f"{folder}/trees")
                )
            for i, factors_df in enumerate(model.rare_factors):
                writes.append(
                    partial(factors_df.write.parquet, f"{folder}/rare_factors_{i}")
                )
            if predictions_df is not None:
                writes.append(
                    partial(predictions_df.write.parquet, f"{folder}/predictions")
                )
            run_concurrently(self._spark, writes)

    def load(self, target: str, kind: str) -> TariffModel:
        folder, _ = self._current(target, kind)
        model_dict = self._storage.read_json(f"{folder}/model.json")
        model_dict["coder"] = FeatureEncoder(**model_dict["coder"])
        model_dict["params"] = model_dict["params"] and TreeParams(
            **model_dict["params"]
        )
        read = self._spark.read.parquet
        model_dict["trees"] = (
            Forest.from_table(read(f"{folder}/trees").toArrow())
            if model_dict["trees"]
            else None
        )
        model_dict["rare_factors"] = [
            read(f"{folder}/rare_factors_{i}")
            for i in range(model_dict["rare_factors"])
        ]
        return TariffModel(**model_dict)

    def report(self, target: str, kind: str) -> dict[str, Any]:
        """Return the metrics recorded when the model was trained."""
        return self._current(target, kind)[1]

    def predictions(self, target: str, kind: str) -> DataFrame:
        """Read the out-of-fold predictions saved when the model was trained."""
        return self._spark.read.parquet(f"{self._current(target, kind)[0]}/predictions")
