"""Jobs that release a trained model to production. A registry is the output directory of jobs that register models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.operators.experiments import LEARNERS
from replycast.operators.export import register_run
from replycast.operators.learners import Learner
from replycast.operators.splits import stratified_side
from replycast.plans.drift import data_drift_report
from replycast.plans.experiments import model_comparison_experiment
from replycast.plans.scoring import batch_score_leads, score_parity_check
from replycast.policy import SEED
from replycast.session import run_concurrently
from replycast.sources.outputs import JobOutput
from replycast.sources.registry import ModelRegistry
from replycast.sources.tables import read_leads, create_local_dataframe


def release_and_serve_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Compare models, promote the best one, score new leads with it, and check its prediction log for parity and drift.

    ``output_dir`` is the registry. Scoring and both checks load the model only from the artifacts saved there.
    """
    output = JobOutput(spark, output_dir)
    model_comparison_experiment(spark, data_dir, output.folder, seed, learners)
    leads = read_leads(spark, data_dir, "training_leads")
    registry = ModelRegistry(spark, output.folder)
    train = leads.filter(stratified_side(leads, seed=seed) == "train")
    registry.promote(
        register_run(output.report("registered_model"), train, registry).card["version"]
    )

    predictions = serve_production_model(spark, data_dir, output.folder, output.folder)
    check_kwargs = {
        "output_dir": output.folder,
        "log_dir": output.path("prediction_log"),
    }
    parity_check = partial(
        score_parity_check, spark, data_dir, registry_dir=output.folder, **check_kwargs
    )
    run_concurrently(
        spark,
        [
            parity_check,
            partial(
                data_drift_report,
                spark,
                data_dir,
                model_dir=output.folder,
                **check_kwargs
            ),
        ],
    )
    return predictions


def promote_model(spark: SparkSession, registry_dir: str, version: str) -> DataFrame:
    """Promote a registered model version to production, and list all versions in the registry."""
    registry = ModelRegistry(spark, registry_dir)
    registry.promote(version)
    rows = [
        (name, folder, name == str(version))
        for name, folder in registry.folders().items()
    ]
    return create_local_dataframe(
        spark, rows, "model_version string, model_dir string, in_production boolean"
    )


def serve_production_model(
    spark: SparkSession, data_dir: str, registry_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and log submissions with the production model, quarantine invalid ones, and add model metadata to each row."""
    model = ModelRegistry(spark, registry_dir).production()
    scored = batch_score_leads(spark, data_dir, output_dir, model_dir=model.folder)
    metadata = [
        F.lit(model.card[name]).alias(name) for name in ("model", "feature_set")
    ]
    return scored.select(
        "submission_id",
        "lead_id",
        *metadata,
        "model_version",
        "score",
        "predicted_label",
        "confidence"
    )
