"""Tests for model training. Models are kept small because each level of each boosted tree triggers a Spark job."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors

from replycast.fields import NUMERIC_FIELDS, ONE_HOT_FIELDS
from replycast.functions.lead_features import text_features
from replycast.operators.export import PRODUCTION_SETTINGS
from replycast.operators.learners import TrainingSet
from replycast.operators.models import Model
from replycast.plans import scoring, training
from replycast.sources.outputs import JobOutput
from replycast.sources.storage import read_json
from replycast.sources.tables import read_table, create_local_dataframe
from tests.support import collect_by_key, collect_column, roc_auc

FAST_BOOSTING_SETTINGS = replace(PRODUCTION_SETTINGS, n_trees=8)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


@pytest.fixture(scope="module")
def design(spark, awkward) -> tuple[pd.DataFrame, np.ndarray]:
    """Build the standardised design matrix and labels for the linear models using pandas."""
    leads_pdf = to_sorted_pandas(
        read_table(spark, awkward, "training_leads").withColumns(text_features())
    )
    numeric_pdf = leads_pdf[list(NUMERIC_FIELDS)].replace([np.inf, -np.inf], np.nan)
    one_hot_pdf = pd.get_dummies(
        leads_pdf[list(ONE_HOT_FIELDS)].fillna("UNKNOWN"), drop_first=True
    )
    matrix = (
        numeric_pdf.fillna(numeric_pdf.median())
        .join([leads_pdf[list(text_features())], one_hot_pdf])
        .astype(float)
    )
    return (matrix - matrix.mean()) / matrix.std(ddof=0).replace(
        0, 1
    ), leads_pdf.engaged.to_numpy()


def test_stratified_splits_are_exact_and_independent_of_row_order_and_file_layout(
    spark, tiny, tables, output_dir
):
    reversed_rows = tables.given("training_leads").to_pylist()[::-1]
    tables.add("training_leads", reversed_rows[:50]).add(
        "training_leads", reversed_rows[50:]
    )
    split_pdf = to_sorted_pandas(training.stratified_split(spark, tiny, output_dir))
    folds_pdf = to_sorted_pandas(training.stratified_folds(spark, tiny))
    for label in (0, 1):
        assignments = split_pdf.side[split_pdf.engaged == label]
        fold_sizes = folds_pdf.fold[folds_pdf.engaged == label].value_counts()
        assert (assignments == "test").sum() == round(0.2 * len(assignments))
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert split_pdf.equals(
        to_sorted_pandas(training.stratified_split(spark, tables.dir))
    )
    assert folds_pdf.equals(
        to_sorted_pandas(training.stratified_folds(spark, tables.dir))
    )
    assert not folds_pdf.equals(
        to_sorted_pandas(training.stratified_folds(spark, tiny, seed=1))
    )
    assert abs(folds_pdf.fold.corr(folds_pdf.lead_id)) < 0.2
    assert (
        JobOutput(spark, output_dir).report("split")["test"]["size"]
        == (split_pdf.side == "test").sum()
    )


def test_stratified_folds_handle_class_with_fewer_rows_than_folds(spark, tables):
    tables.add("training_leads", [{"engaged": label} for label in (1, 1, 0)])
    first_fold, second_fold, _ = collect_column(
        training.stratified_folds(spark, tables.dir), "fold"
    )
    assert first_fold != second_fold


def test_training_partition_count_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr(
        "id AS lead_id", "int(id % 2) AS engaged", "array(double(id)) AS features"
    )
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        assert TrainingSet.of(df, ["x"]).rows.rdd.getNumPartitions() == 3


def test_exported_model_matches_fitted_model_and_can_be_served(
    spark, awkward, tiny, output_dir
):
    scores_pdf = to_sorted_pandas(
        training.train_and_export_model(
            spark, awkward, output_dir, FAST_BOOSTING_SETTINGS
        )
    )
    test_pdf = scores_pdf[scores_pdf.side == "test"]
    report = JobOutput(spark, output_dir).report("training")
    assert report["metrics"]["test"]["roc_auc"] == pytest.approx(
        roc_auc(test_pdf.engaged, test_pdf.score)
    )
    assert report["metrics"]["test"]["roc_auc"] > 0.6

    model_dir = report["model_dir"]
    leads_df = read_table(spark, awkward, "training_leads")
    inputs = to_sorted_pandas(
        Model.load(spark, model_dir).space.transform(leads_df)
    ).features[:200]
    classifier = GBTClassificationModel.load(f"{model_dir}/classifier")
    np.testing.assert_allclose(
        scores_pdf.score[:200],
        [classifier.predictProbability(Vectors.dense(x))[1] for x in inputs],
    )
    reference_ids = set(
        collect_by_key(spark.read.parquet(f"{model_dir}/drift_reference"))
    )
    assert len(reference_ids) == 100 and reference_ids.isdisjoint(test_pdf.lead_id)
    assert (
        scoring.batch_score_leads(spark, tiny, model_dir=model_dir)
        .first()
        .model_version
        == "1"
    )


def test_holdout_rows_do_not_leak_into_training(spark, tiny, tables, output_dir):
    settings = replace(FAST_BOOSTING_SETTINGS, n_trees=3)
    before_pdf = to_sorted_pandas(
        training.train_and_export_model(spark, tiny, output_dir, settings)
    )
    holdout_ids = set(before_pdf.lead_id[before_pdf.side == "test"])
    overrides = {
        "llm_engagement": 99.0,
        "industry": "Invented",
        "companysize": "Invented",
    }
    leads = tables.given("training_leads").to_pylist()[::-1]
    tables.add(
        "training_leads",
        [
            lead | overrides if lead["lead_id"] in holdout_ids else lead
            for lead in leads
        ],
    )
    after_pdf = to_sorted_pandas(
        training.train_and_export_model(spark, tables.dir, output_dir, settings)
    )
    assert before_pdf[before_pdf.side == "train"].equals(
        after_pdf[after_pdf.side == "train"]
    )
    assert JobOutput(spark, output_dir).table("models").version() == 2


def test_training_raises_on_missing_or_empty_table(spark, tables):
    with pytest.raises(AnalysisException):
        training.train_and_export_model(spark, tables.dir)
    with pytest.raises(ValueError, match="nothing to train on"):
        training.train_and_export_model(spark, tables.add("training_leads", []).dir)


def test_training_rejects_infinite_features(spark):
    rows = [(1, 0, [1.0, np.inf]), (2, 1, [2.0, 0.0])]
    with pytest.raises(ValueError, match="infinite values in age"):
        TrainingSet.of(
            create_local_dataframe(
                spark, rows, "lead_id bigint, engaged int, features array<double>"
            ),
            ["size", "age"],
        )


def test_retraining_holds_out_only_new_leads(spark, awkward, output_dir):
    scores_pdf = to_sorted_pandas(
        training.retrain_and_compare(
            spark, awkward, output_dir, settings=FAST_BOOSTING_SETTINGS
        )
    )
    output = JobOutput(spark, output_dir)
    merged_pdf = to_sorted_pandas(output.table("training_set").read())
    assert (
        scores_pdf.lead_id.tolist()
        == merged_pdf.lead_id[merged_pdf.merge_action != "kept"].tolist()
    )
    test_pdf = scores_pdf[scores_pdf.side == "test"]
    assert test_pdf.engaged.value_counts().equals(
        (0.2 * scores_pdf.engaged.value_counts()).round().astype(int)
    )
    report = output.report("retraining")
    for score_col in ("old_score", "new_score"):
        assert report["metrics"][score_col]["roc_auc"] == pytest.approx(
            roc_auc(test_pdf.engaged, test_pdf[score_col])
        )
    assert read_json(spark, f"{report['model_dir']}/card.json")["n_train"] == len(
        merged_pdf
    ) - len(test_pdf)


def test_retrained_model_exceeds_minimum_auc_on_large_holdout(spark, data_root):
    scores_pdf = to_sorted_pandas(
        training.retrain_and_compare(
            spark, str(data_root / "sf0.1"), settings=FAST_BOOSTING_SETTINGS
        )
    )
    test_pdf = scores_pdf[scores_pdf.side == "test"]
    assert len(test_pdf) >= 1000 and roc_auc(test_pdf.engaged, test_pdf.new_score) > 0.6
