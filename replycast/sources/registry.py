"""Numbered model versions in a job's output folder, and which of them is in production.

A version's folder holds ``card.json``, ``features.json`` (ordered inputs and medians), ``rates`` (the target encoder),
its classifier, and ``reference_counts``: the value counts of all its train rows, against which drift is measured.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from replycast.sources import storage
from replycast.sources.outputs import JobOutput


@dataclass(frozen=True)
class SavedModel:
    spark: SparkSession
    folder: str

    @classmethod
    def find(cls, spark: SparkSession, model_dir: str) -> "SavedModel":
        """The version in that folder or, if the folder is a registry, the version in production."""
        if storage.exists(spark, f"{model_dir}/card.json"):
            return cls(spark, model_dir)
        return ModelRegistry(spark, model_dir).production()

    @property
    def card(self) -> dict[str, Any]:
        return storage.read_json(self.spark, f"{self.folder}/card.json")

    def reference_counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/reference_counts")


class ModelRegistry:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._output = JobOutput(spark, folder)
        self._models = self._output.table("models")

    def folders(self) -> dict[str, str]:
        """Return the folder of every version, oldest first."""
        if not self._models.version():
            raise LookupError(f"There is no registered model in {self._output.folder}.")
        return {
            str(version): folder for version, folder in self._models.commits().items()
        }

    @contextmanager
    def register(
        self, card: Mapping[str, Any], reference_counts: DataFrame
    ) -> Iterator[SavedModel]:
        """Yield the next model version for writing artifacts, and commit it if the block exits without an error."""
        metadata = {
            "version": str(self._models.version() + 1),
            "trained_at": datetime.now(UTC),
        }
        with self._models.new_version() as folder:
            storage.write_json(self.spark, f"{folder}/card.json", {**metadata, **card})
            reference_counts.write.parquet(f"{folder}/reference_counts")
            yield SavedModel(self.spark, folder)

    def promote(self, version: str | int) -> None:
        """Promote a version to production. The promotion history is retained."""
        if str(version) not in self.folders():
            raise LookupError(
                f"There is no registered model '{version}' in {self._output.folder}."
            )
        self._output.record("production", {"version": str(version)})

    def production(self) -> SavedModel:
        if not self._output.table("reports/production").version():
            raise LookupError(
                f"{self._output.folder} holds neither a model nor a registry with one in production."
            )
        return SavedModel(
            self.spark, self.folders()[self._output.report("production")["version"]]
        )
