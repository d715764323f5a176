"""Load and apply servable models (a feature space and a classifier) from the model tables or a registry."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import ENGAGED, NOT_ENGAGED
from replycast.functions.numbers import bucketize_inclusive
from replycast.operators.feature_space import FeatureSpace
from replycast.operators.learners import with_score
from replycast.operators.trees import Ensemble
from replycast.policy import DECISION_THRESHOLD
from replycast.session import run_concurrently
from replycast.sources import storage
from replycast.sources.registry import ModelRegistry, SavedModel
from replycast.sources.tables import collect_at_most, read_table

CONFIDENCE_FLOORS = {"high": 0.7, "medium": 0.4}
SCORE_DECIMALS = 4
MAX_VERSIONS = 100_000
MODELS_PER_SCAN = 4


@dataclass(frozen=True)
class Model(ABC):
    version: str
    space: FeatureSpace

    @staticmethod
    def from_tables(
        model_features: DataFrame, model_trees: DataFrame, version: str
    ) -> "TreeModel":
        """Load a version from the model tables. Raises ``LookupError`` if it has no trees."""
        trees = model_trees.filter(F.col("model_version") == version)
        load_space = partial(
            FeatureSpace.from_table, model_features, version, required=False
        )
        space, ensemble = run_concurrently(
            trees.sparkSession, [load_space, partial(Ensemble.from_table, trees)]
        )
        if not ensemble.trees:
            raise LookupError(f"There is no stored model '{version}'.")
        return TreeModel(version, space, ensemble)

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "Model":
        """Load a registered version from its directory, or the production version if given a registry root."""
        saved = SavedModel.find(spark, model_dir)
        version = saved.card["version"]
        space = FeatureSpace.load(spark, saved.folder)
        if storage.exists(spark, f"{saved.folder}/pipeline"):
            return PipelineScorer(
                version, space, PipelineModel.load(f"{saved.folder}/pipeline")
            )
        return TreeModel(
            version,
            space,
            Ensemble.from_table(spark.read.parquet(f"{saved.folder}/trees")),
        )

    @abstractmethod
    def apply(
        self,
        leads: DataFrame,
        output_col: str = "probability",
        only: Column | None = None,
    ) -> DataFrame:
        """Add the unrounded reply probability (null for rows not matching ``only``) and ``inference_ms``."""

    def predict(self, leads: DataFrame) -> DataFrame:
        """Score the leads with ``apply`` and add the prediction columns returned by the service."""
        return with_prediction_columns(self.apply(leads), self.version)


@dataclass(frozen=True)
class TreeModel(Model):
    ensemble: Ensemble

    def apply(
        self,
        leads: DataFrame,
        output_col: str = "probability",
        only: Column | None = None,
    ) -> DataFrame:
        """Score the leads with the tree ensemble. ``inference_ms`` is the batch's average time per scored row.

        Features are built in the JVM. The trees run on Arrow batches: as one SQL expression they are too large for
        whole-stage code generation, and take about three times as long.
        """
        ensemble = self.ensemble
        feature_names = self.space.names

        @F.arrow_udf("log_odds double, inference_ms double")
        def score_batch(features: pa.Array) -> pa.Array:
            start = time.perf_counter()
            null_mask = features.is_null().to_numpy(False)
            non_null = features.drop_null()
            log_odds = np.zeros(len(features))
            log_odds[~null_mask] = ensemble.log_odds(
                ensemble.inputs(non_null, feature_names), len(non_null)
            )
            elapsed_ms = np.full(
                len(features),
                1000 * (time.perf_counter() - start) / max(len(non_null), 1),
            )
            results = [pa.array(log_odds, mask=null_mask), pa.array(elapsed_ms)]
            return pa.StructArray.from_arrays(results, ["log_odds", "inference_ms"])

        features_col = (
            F.col("features") if only is None else F.when(only, F.col("features"))
        )
        scored = self.space.transform(leads).select(
            *leads.columns, score_batch(features_col).alias("_result")
        )
        results = {
            output_col: sigmoid(F.col("_result.log_odds")),
            "inference_ms": F.col("_result.inference_ms"),
        }
        return scored.withColumns(results).drop("_result")


@dataclass(frozen=True)
class PipelineScorer(Model):
    """A Spark ML classifier fitted by an experiment. It runs in Spark's own operators, so inference is not timed."""

    fitted: PipelineModel

    def apply(
        self,
        leads: DataFrame,
        output_col: str = "probability",
        only: Column | None = None,
    ) -> DataFrame:
        encoded = self.space.transform(leads).select(
            F.struct(*leads.columns).alias("lead"), "features"
        )
        scored = with_score(self.fitted, encoded).select(
            "lead.*", F.col("score").alias("_result")
        )
        probability = (
            F.col("_result") if only is None else F.when(only, F.col("_result"))
        )
        return scored.withColumns(
            {output_col: probability, "inference_ms": F.lit(None).cast("double")}
        ).drop("_result")


def load_model(
    spark: SparkSession, data_dir: str, version: str, model_dir: str | None = None
) -> Model:
    """Load the registered model from ``model_dir`` if given, otherwise load ``version`` from the model tables."""
    if model_dir:
        return Model.load(spark, model_dir)
    tables = read_table(spark, data_dir, "model_features"), read_table(
        spark, data_dir, "model_trees"
    )
    return Model.from_tables(*tables, version)


def load_tree_model(
    spark: SparkSession, data_dir: str, version: str, model_dir: str | None = None
) -> TreeModel:
    """Load a model for tree inspection. Raises ``ValueError`` if it is not a ``TreeModel``."""
    model = load_model(spark, data_dir, version, model_dir)
    if not isinstance(model, TreeModel):
        raise ValueError(
            f"Model '{model.version}' comes from an experiment; only exported trees can be explained."
        )
    return model


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def with_prediction_columns(leads: DataFrame, version: str) -> DataFrame:
    """Add the rounded ``score``, the model version, and a label and confidence from the unrounded ``probability``."""
    probability = F.col("probability")
    return leads.withColumns(
        {
            "score": F.bround(probability, SCORE_DECIMALS),
            "predicted_label": bucketize_inclusive(
                probability, {ENGAGED: DECISION_THRESHOLD}, NOT_ENGAGED
            ),
            "confidence": bucketize_inclusive(probability, CONFIDENCE_FLOORS, "low"),
            "model_version": F.lit(version),
        }
    )


def load_logged_models(
    predictions: DataFrame, data_dir: str, registry_dir: str | None = None
) -> list[Model]:
    """Load each logged model version from the registry or else the model tables, skipping any not found."""
    spark = predictions.sparkSession
    load_table = partial(read_table, predictions.sparkSession, data_dir)
    rows = collect_at_most(
        predictions.select("model_version").dropna().distinct(),
        MAX_VERSIONS,
        "model versions",
    )
    versions = {name for (name,) in rows}
    model_dirs = ModelRegistry(spark, registry_dir).folders() if registry_dir else {}
    loaders = [
        partial(Model.load, spark, model_dirs[name])
        for name in sorted(versions & model_dirs.keys())
    ]
    if unregistered := versions - model_dirs.keys():
        stored = (
            load_table("model_trees")
            .select("model_version")
            .filter(F.col("model_version").isin(*unregistered))
            .distinct()
        )
        loaders += [
            partial(load_model, spark, data_dir, name)
            for (name,) in sorted(stored.collect())
        ]
    return run_concurrently(spark, loaders)


def rescore(
    leads: DataFrame, models: Sequence[Model], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and each row's ``probability`` from its ``model_version``, or null if not loaded.

    Each scan applies at most ``MODELS_PER_SCAN`` models to limit the size of the query plan.
    """
    version = F.coalesce("model_version", F.lit(""))
    scored_batches = []
    for offset in range(0, max(len(models), 1), MODELS_PER_SCAN):
        batch, later_models = (
            models[offset : offset + MODELS_PER_SCAN],
            models[MODELS_PER_SCAN:],
        )
        in_batch = (
            version.isin([model.version for model in batch])
            if offset
            else ~version.isin([m.version for m in later_models])
        )
        rows = leads.filter(in_batch).withColumn(
            "probability", F.lit(None).cast("double")
        )
        for model in batch:
            rows = model.apply(rows, "_own", version == model.version)
            rows = rows.withColumn(
                "probability", F.coalesce("probability", "_own")
            ).drop("_own", "inference_ms")
        scored_batches.append(rows.select(*passthrough_cols, "probability"))
    return reduce(DataFrame.union, scored_batches)


def parity_status(expected: Column, actual: Column, tolerance: float) -> Column:
    """Return 'OK' if the scores match within ``tolerance``, 'SKIP' if either is null, and 'FAIL' otherwise."""
    difference = F.abs(expected - actual)
    return (
        F.when(difference.isNull(), "SKIP")
        .when(difference <= tolerance, "OK")
        .otherwise("FAIL")
    )
