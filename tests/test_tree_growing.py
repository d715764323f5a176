"""Tests for histogram-based tree training. All test data is synthetic."""

from collections.abc import Callable
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from replycast.operators import learners
from replycast.operators.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
    with_score,
)
from replycast.operators.matrices import matrix_to_arrow
from replycast.session import HUGE_METHOD_LIMIT_KEY, short_methods

FEATURE_NAMES = ["wide", "steps", "rare", "flag", "noise", "constant"]
NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def encoded(spark):
    rng = np.random.default_rng(3)
    wide = rng.normal(size=NUM_ROWS)
    steps = rng.integers(0, 9, NUM_ROWS)
    noise = rng.random(NUM_ROWS)
    rare = rng.random(NUM_ROWS) < 0.1
    flag = rng.random(NUM_ROWS) < 0.5
    engaged = rng.logistic(size=NUM_ROWS) < 1.5 * wide + 0.3 * steps * flag + rare - 1.5
    features = matrix_to_arrow(
        np.column_stack([wide, steps, rare, flag, noise, np.ones(NUM_ROWS)])
    )
    table = pa.table(
        {
            "lead_id": np.arange(NUM_ROWS),
            "engaged": engaged.astype(np.int32),
            "features": features,
        }
    )
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def data(encoded) -> TrainingSet:
    return TrainingSet.of(encoded, FEATURE_NAMES)


def predict_scores(model: PipelineModel, encoded) -> np.ndarray:
    return with_score(model, encoded).toArrow().sort_by("lead_id")["score"].to_numpy()


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_gradient_boosting_without_subsampling_matches_spark_ml(encoded, data):
    weighted_df = data.rows.withColumn("weight", 1 + F.col("label") / 2)
    params = {"maxIter": 6, "maxDepth": 4, "minInstancesPerNode": 4}
    expected = GBTClassifier(featuresCol="vector", weightCol="weight", **params).fit(
        weighted_df
    )
    actual = GradientBoostingLearner(6, 4, positive_weight=1.5).fit(data)
    np.testing.assert_allclose(
        predict_scores(actual, encoded),
        predict_scores(PipelineModel([expected]), encoded),
        atol=1e-6,
    )
    importances = [
        model.featureImportances.toArray() for model in (actual.stages[-1], expected)
    ]
    np.testing.assert_allclose(*importances, atol=1e-6)


def test_saved_random_forest_without_bootstrap_matches_spark_ml(
    encoded, data, output_dir, monkeypatch
):
    weighted_df = data.rows.withColumn("weight", data.balanced_weight())
    params = {"numTrees": 1, "maxDepth": 5, "bootstrap": False}
    expected = RandomForestClassifier(
        featuresCol="vector", weightCol="weight", **params
    ).fit(weighted_df)
    PipelineModel([expected]).save(f"{output_dir}/expected")
    monkeypatch.setattr(learners, "BOOTSTRAP", None)
    RandomForestLearner(1, 5).fit(data).save(f"{output_dir}/fitted")
    models = [
        PipelineModel.load(f"{output_dir}/{name}") for name in ("fitted", "expected")
    ]
    np.testing.assert_allclose(
        *[predict_scores(model, encoded) for model in models], atol=1e-9
    )
    np.testing.assert_allclose(
        *[model.stages[-1].featureImportances.toArray() for model in models], atol=1e-6
    )


def test_random_forest_is_independent_of_trees_per_pass(data, monkeypatch):
    single_pass_model = RandomForestLearner(5, 4).fit(data).stages[-1]
    monkeypatch.setattr(learners, "TREES_PER_PASS", 2)
    multi_pass_model = RandomForestLearner(5, 4).fit(data).stages[-1]
    importances = single_pass_model.featureImportances.toArray()
    np.testing.assert_array_equal(
        importances, multi_pass_model.featureImportances.toArray()
    )
    assert (
        FEATURE_NAMES[importances.argmax()] == "wide"
        and importances[FEATURE_NAMES.index("constant")] == 0
    )
    assert (
        len(
            {
                tuple(tree.featureImportances.toArray())
                for tree in single_pass_model.trees
            }
        )
        == 5
    )


def test_gradient_boosting_with_subsampling_matches_spark_ml(encoded, data):
    params = {
        "maxIter": 10,
        "maxDepth": 3,
        "minInstancesPerNode": 4,
        "subsamplingRate": 0.7,
        "seed": 5,
    }
    expected = PipelineModel(
        [GBTClassifier(featuresCol="vector", **params).fit(data.rows)]
    )
    actual = GradientBoostingLearner(10, 3, row_share=0.7, seed=5).fit(data)
    np.testing.assert_allclose(
        predict_scores(actual, encoded), predict_scores(expected, encoded), atol=1e-6
    )


def test_training_set_stores_batches_with_feature_means_and_stddevs(encoded):
    shifted_df = encoded.withColumn(
        "features", F.transform("features", lambda value: value + 1e6 + 0.1)
    )
    data = TrainingSet.of(shifted_df, FEATURE_NAMES)
    values = np.array(shifted_df.toArrow()["features"].to_pylist())
    assert data.batches.count() == 2 and data.rows.count() == data.size == NUM_ROWS
    np.testing.assert_allclose(data.means, values.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        data.deviations, [*values.std(axis=0)[:-1], 1], rtol=1e-9
    )


def test_huge_method_limit_is_restored_after_exception(spark):
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    with pytest.raises(LookupError), short_methods(spark):
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
        raise LookupError
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
