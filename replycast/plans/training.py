"""Jobs that split the labelled leads and train and export the production model."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.operators.export import PRODUCTION_SETTINGS, train_and_register
from replycast.operators.learners import GradientBoostingLearner
from replycast.operators.metrics import compute_classification_metrics
from replycast.operators.models import load_model
from replycast.operators.splits import stratified_fold, stratified_side
from replycast.plans.preparation import training_set_merge
from replycast.policy import DEPLOYED_VERSION, SEED
from replycast.sources.outputs import JobOutput
from replycast.sources.registry import ModelRegistry
from replycast.sources.tables import read_leads


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Write a train/test split stratified by the ``engaged`` label."""
    output = JobOutput(spark, output_dir)
    leads = read_leads(spark, data_dir, "training_leads")
    split = output.publish(
        "split",
        leads.withColumn("side", stratified_side(leads, test_share, seed)),
        ["side"],
    )
    split_stats = split.groupBy("side").agg(
        F.count("*").alias("size"), F.avg("engaged").alias("positive_rate")
    )
    output.record("split", {"seed": seed, **_index_by_first_column(split_stats)})
    return split.select("lead_id", "engaged", "side")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the labelled leads to stratified cross-validation folds of equal size."""
    leads = read_leads(spark, data_dir, "training_leads")
    return leads.select(
        "lead_id", "engaged", stratified_fold(leads, folds, seed).alias("fold")
    )


def train_and_export_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: GradientBoostingLearner = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train the production model on 80% of the leads, register it under ``models``, and score all leads with it.

    Scoring uses the saved model artifacts, which verifies that they are sufficient for serving.
    """
    output = JobOutput(spark, output_dir)
    leads = read_leads(spark, data_dir, "training_leads")
    leads = leads.withColumn("side", stratified_side(leads, seed=settings.seed))
    model = train_and_register(
        leads.filter(F.col("side") == "train"),
        ModelRegistry(spark, output.folder),
        settings,
    )
    scored = model.apply(leads, "score")
    scores = output.publish(
        "training_scores", scored.select("lead_id", "side", "engaged", "score")
    )
    output.record(
        "training",
        _build_training_report(
            output, settings, compute_classification_metrics(scores, ["side"])
        ),
    )
    return scores


def retrain_and_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deployed: str = DEPLOYED_VERSION,
    settings: GradientBoostingLearner = PRODUCTION_SETTINGS,
    model_dir: str | None = None,
    enrichment_dir: str | None = None,
) -> DataFrame:
    """Merge new labels, train and register a new model, and compare it with the deployed one on held-out new leads.

    The deployed model is loaded from ``model_dir`` if set, otherwise from version ``deployed`` in the model tables.
    """
    output = JobOutput(spark, output_dir)
    old_model = load_model(spark, data_dir, deployed, model_dir)
    merged = training_set_merge(spark, data_dir, output.folder, enrichment_dir)
    is_new = F.col("merge_action") != "kept"
    split_assignment = F.when(
        is_new, stratified_side(merged.filter(is_new), seed=settings.seed)
    ).otherwise("train")
    merged = merged.withColumn("side", split_assignment)
    new_model = train_and_register(
        merged.filter(F.col("side") == "train"),
        ModelRegistry(spark, output.folder),
        settings,
    )

    scored = new_model.apply(
        old_model.apply(merged.filter(is_new), "old_score"), "new_score"
    )
    scores = output.publish(
        "comparison",
        scored.select("lead_id", "side", "engaged", "old_score", "new_score"),
    )
    test_scores = scores.filter(F.col("side") == "test").unpivot(
        "engaged", ["old_score", "new_score"], "model", "score"
    )
    output.record(
        "retraining",
        _build_training_report(
            output, settings, compute_classification_metrics(test_scores, ["model"])
        ),
    )
    return scores


def _build_training_report(
    output: JobOutput, settings: GradientBoostingLearner, metrics: DataFrame
) -> dict:
    registry = output.table("models")
    return {
        "version": registry.version(),
        "model_dir": registry.folder(),
        "settings": asdict(settings),
        "metrics": _index_by_first_column(metrics),
    }


def _index_by_first_column(summary: DataFrame) -> dict[str, dict]:
    """Collect a two-row summary (one row per split or model) into a dict keyed by its first column."""
    return {
        key: dict(zip(summary.columns[1:], values, strict=True))
        for key, *values in summary.collect()
    }
