"""Production model training and export of the artifacts needed for serving and monitoring."""

import json
import posixpath
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from replycast.functions.draws import draw
from replycast.operators.counting import value_counts
from replycast.operators.feature_space import FeatureSpace, fit_feature_space
from replycast.operators.learners import GradientBoostingLearner, TrainingSet
from replycast.operators.models import Model
from replycast.operators.trees import Ensemble
from replycast.sources import storage
from replycast.sources.registry import ModelRegistry, SavedModel

PRODUCTION_SETTINGS = GradientBoostingLearner(
    n_trees=255,
    max_depth=3,
    learning_rate=0.121,
    min_child_weight=7,
    row_share=0.784,
    column_share=0.988,
    min_gain=3.513,
    positive_weight=2.501,
)
DRIFT_REFERENCE_ROWS = 100


def train_and_register(
    train: DataFrame,
    registry: ModelRegistry,
    learner: GradientBoostingLearner = PRODUCTION_SETTINGS,
) -> Model:
    """Fit the feature space and classifier, register them as a new version and return the reloaded model.

    The classifier is saved twice: as ``trees`` for serving and as ``classifier`` in Spark ML format.
    """
    spark = train.sparkSession
    feature_space = fit_feature_space(train)
    encoded = storage.checkpointed(
        feature_space.transform(train).select("lead_id", "engaged", "features")
    )
    training_set = TrainingSet.of(encoded, feature_space.names)
    pipeline_model = learner.fit(training_set)
    model_card = {
        "model": "boosting",
        "feature_set": "all_features",
        "n_train": training_set.size,
        "settings": asdict(learner),
    }
    with registry.register(model_card, _compute_reference_counts(train)) as saved_model:
        feature_space.save(spark, saved_model.folder)
        ensemble = save_and_load_ensemble(
            spark,
            pipeline_model,
            training_set.names,
            f"{saved_model.folder}/classifier",
        )
        ensemble.to_table(spark).write.parquet(f"{saved_model.folder}/trees")
        drift_reference(encoded, learner.seed).write.parquet(
            f"{saved_model.folder}/drift_reference"
        )
    return Model.load(spark, saved_model.folder)


def register_run(
    run: Mapping[str, Any], train: DataFrame, registry: ModelRegistry
) -> SavedModel:
    """Copy an experiment run's model into a new registry version. ``train`` must be the data it was fitted on."""
    spark = train.sparkSession
    model_card = {name: run[name] for name in ("model", "feature_set", "features")}
    model_card |= {"n_train": train.count(), "settings": json.loads(run["parameters"])}
    with registry.register(model_card, _compute_reference_counts(train)) as saved_model:
        FeatureSpace.load(spark, posixpath.dirname(run["model_dir"])).save(
            spark, saved_model.folder
        )
        PipelineModel.load(run["model_dir"]).save(f"{saved_model.folder}/pipeline")
    return saved_model


def drift_reference(
    encoded: DataFrame, seed: int, sample_size: int = DRIFT_REFERENCE_ROWS
) -> DataFrame:
    """Return a small, reproducible random sample of encoded rows for dashboards that cannot load the training set."""
    return (
        encoded.select("lead_id", "features")
        .orderBy(draw("lead_id", "drift reference", seed))
        .limit(sample_size)
    )


def save_and_load_ensemble(
    spark: SparkSession,
    pipeline_model: PipelineModel,
    feature_names: list[str],
    path: str,
) -> Ensemble:
    """Save the pipeline's gradient-boosted trees and reload them as an ``Ensemble`` for serving."""
    classifier = pipeline_model.stages[-1]
    classifier.save(path)
    return Ensemble.from_spark_ml(
        spark.read.parquet(f"{path}/data"), classifier.treeWeights, feature_names
    )


def _compute_reference_counts(train: DataFrame) -> DataFrame:
    return value_counts(train, NUMERIC_FIELDS, CATEGORICAL_FIELDS)
