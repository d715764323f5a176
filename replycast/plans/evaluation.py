"""Jobs that evaluate tracked training runs from their logged scores and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from replycast.operators import metrics, runs
from replycast.policy import TARGET_PRECISION
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table

RUN_KEY = ["run_id"]


def run_test_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's test-set confusion matrix, F1, ROC-AUC and average precision to ``run_metrics``."""
    run_metrics = metrics.compute_classification_metrics(
        _load_valid_scores(spark, data_dir, "test"), RUN_KEY
    )
    return JobOutput(spark, output_dir).publish("run_metrics", run_metrics)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 on each run's test set."""
    return metrics.build_classification_report(
        _load_valid_scores(spark, data_dir, "test"), RUN_KEY
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each run's ROC and precision-recall curves."""
    points = metrics.compute_roc_pr_curves(
        _load_valid_scores(spark, data_dir, "test"), RUN_KEY
    )
    return points.select(
        "run_id", "threshold", "tp", "fp", "precision", "recall", "false_positive_rate"
    )


def precision_at_k(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = metrics.TOP_K_VALUES
) -> DataFrame:
    """Compute the reply count and precision among each run's top K leads by score."""
    return metrics.precision_at_k(
        _load_valid_scores(spark, data_dir, "test"), "run_id", "score_id", k_values
    )


def threshold_for_target_precision(
    spark: SparkSession, data_dir: str, target: float = TARGET_PRECISION
) -> DataFrame:
    """Find each run's score threshold that maximises recall while meeting the target precision."""
    return metrics.find_threshold_for_precision(
        _load_valid_scores(spark, data_dir, "test"), RUN_KEY, target
    )


def fold_overfit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overfitted runs, whose mean training F1 across folds is much higher than their mean test F1."""
    return metrics.summarise_overfitting(
        _load_valid_scores(spark, data_dir, "train", "test"), RUN_KEY
    )


def feature_set_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run metrics and identify the best run per experiment and feature set."""
    return runs.build_leaderboard(read_table(spark, data_dir, "experiment_runs"))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the F1 of the paid LLM features and L1-selected features with the classical baseline per experiment."""
    return runs.compare_feature_sets(read_table(spark, data_dir, "experiment_runs"))


def register_best_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each experiment's best model run, creating a new version only when the best run changes."""
    best_runs = runs.select_best_model_runs(
        read_table(spark, data_dir, "experiment_runs")
    )
    registry = JobOutput(spark, output_dir).incremental(
        "run_registry", runs.REGISTRY_SCHEMA
    )
    return runs.register(best_runs, registry).select(*best_runs.columns)


def _load_valid_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "validation_scores"), *splits
    )
