"""Jobs for lead scoring, deployment validation and model explainability.

Jobs that take ``version`` and ``model_dir`` load the registered model from ``model_dir`` if it is set, and otherwise
load ``version`` from the model tables. If ``model_dir`` is a registry root, its production version is used.
"""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import LEAD_FIELDS
from replycast.operators import explain, models, prioritise, validation
from replycast.operators.external import Classifier, Encoder, score_with_external_model
from replycast.operators.feature_space import FeatureSpace
from replycast.operators.models import load_model
from replycast.policy import CANDIDATE_VERSION, DEPLOYED_VERSION, SEED
from replycast.session import run_concurrently
from replycast.sources.exports import (
    LEAD_FILE_SCHEMA,
    quarantine_malformed,
    read_exports,
)
from replycast.sources.logs import to_prediction_log_entries, read_predictions
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_leads, read_table

PREDICTION_COLUMNS = (
    "submission_id",
    "lead_id",
    "score",
    "predicted_label",
    "confidence",
    "model_version",
)
TIER_COLUMNS = ("violations", "score", "predicted_label", "confidence", "priority")
PARITY_STATUSES = ("OK", "FAIL", "SKIP")

logger = logging.getLogger(__name__)


def batch_score_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid submissions, quarantine invalid ones, and append the predictions to a JSON Lines log.

    The log is only used for monitoring, so a write failure is logged but does not fail the job.
    """
    output = JobOutput(spark, output_dir)
    model = load_model(spark, data_dir, version, model_dir)
    leads = read_leads(spark, data_dir, "incoming_leads")
    scored, _ = run_concurrently(
        spark,
        [
            lambda: output.publish(
                "scored_leads", model.predict(validation.valid_leads(leads))
            ),
            lambda: output.publish("quarantine", validation.quarantined(leads)),
        ],
    )
    try:
        log_writer = (
            to_prediction_log_entries(scored)
            .write.mode("append")
            .option("timeZone", "UTC")
        )
        log_writer.json(output.path("prediction_log"), ignoreNullFields=True)
    except (PySparkException, Py4JJavaError):
        logger.exception(
            "The scores are stored, but the prediction log could not be written."
        )
    return scored.select(*PREDICTION_COLUMNS)


def external_model_scoring(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    encoder: Encoder | None = None,
    inputs_of: str = DEPLOYED_VERSION,
    version: str = "external",
) -> DataFrame:
    """Score valid submissions with an external classifier, using the features of model version ``inputs_of``."""
    feature_space = FeatureSpace.from_table(
        read_table(spark, data_dir, "model_features"), inputs_of
    )
    leads = validation.valid_leads(read_leads(spark, data_dir, "incoming_leads"))
    return models.with_prediction_columns(
        score_with_external_model(leads, feature_space, classifier, encoder), version
    ).select(*PREDICTION_COLUMNS)


def batch_request_summary(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the mean score and the valid, rejected and high-engagement lead counts for each scoring request."""
    model = load_model(spark, data_dir, version, model_dir)
    return prioritise.summarise_requests(
        read_leads(spark, data_dir, "incoming_leads"), model
    )


def shadow_model_comparison(
    spark: SparkSession,
    data_dir: str,
    deployed: str = DEPLOYED_VERSION,
    candidate: str = CANDIDATE_VERSION,
    candidate_dir: str | None = None,
) -> DataFrame:
    """Count submissions by priority tier transition between the deployed and candidate models."""
    leads = validation.valid_leads(read_leads(spark, data_dir, "incoming_leads"))
    load = partial(load_model, spark, data_dir)
    deployed_model, candidate_model = run_concurrently(
        spark, [partial(load, deployed), partial(load, candidate, candidate_dir)]
    )
    return prioritise.count_tier_transitions(leads, deployed_model, candidate_model)


def score_lead_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    table: str | None = None,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and tier leads that may have missing fields, and export them as CSV in descending score order.

    Leads are read from ``table``, the CSV files in ``export_dir``, or the landed exports by default. A table's other
    columns are passed through. A lead that fails validation gets ``violations`` instead of a score.
    """
    output = JobOutput(spark, output_dir)
    model = load_model(spark, data_dir, version, model_dir)
    if table:
        leads = read_leads(spark, data_dir, table)
        passthrough_columns = leads.drop(*LEAD_FIELDS, *TIER_COLUMNS).columns
    else:
        records, quarantine_metrics = quarantine_malformed(
            read_exports(spark, data_dir, export_dir, LEAD_FILE_SCHEMA), output
        )
        output.record("load", quarantine_metrics)
        leads = records.withColumn("record_no", F.col("record_no").cast("bigint") + 1)
        passthrough_columns = ["file_id", "record_no", "contact_ref"]
    scored = output.publish(
        "scored_leads", prioritise.assign_priority_tiers(leads, model)
    )
    output.publish_csv("scored_leads_csv", scored.orderBy(F.desc("score")))
    return scored.select(*passthrough_columns, *TIER_COLUMNS)


def score_parity_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.0001,
    registry_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Recompute each logged score with its stored model version to detect online/offline scoring mismatches.

    Versions are looked up in the registry first, then in the model tables. ``log_dir`` points to a JSON Lines log.
    """
    output = JobOutput(spark, output_dir)
    passthrough_columns = ["prediction_id", "model_version", "score"]
    predictions = read_predictions(spark, data_dir, log_dir).select(
        *passthrough_columns, "input_features.*"
    )
    # Duplicates get the same score, so deduplicate after scoring, when the rows are narrow.
    rescored = models.rescore(
        predictions,
        models.load_logged_models(predictions, data_dir, registry_dir),
        passthrough_columns,
    ).distinct()
    rescored = rescored.withColumnsRenamed(
        {"score": "logged_score", "probability": "local_score"}
    )
    result, counts = output.publish_measured(
        "score_parity",
        rescored.withColumn(
            "verdict",
            models.parity_status(
                F.col("logged_score"), F.col("local_score"), tolerance
            ),
        ),
        **{
            f"n_{status.lower()}": F.count_if(F.col("verdict") == status)
            for status in PARITY_STATUSES
        },
    )
    output.record(
        "score_parity",
        {"tolerance": tolerance, **counts, "passed": not counts["n_fail"]},
    )
    return result


def score_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute per-feature log-odds contributions for each valid submission, and report their mean absolute values."""
    output = JobOutput(spark, output_dir)
    leads = validation.valid_leads(
        read_leads(spark, data_dir, "incoming_leads", spread_by="submission_id")
    )
    model = models.load_tree_model(spark, data_dir, version, model_dir)
    contributions = output.publish(
        "attributions", explain.attributions(leads, model, "submission_id")
    )
    importances = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("size")
    )
    ranked = sorted(importances.collect(), key=lambda row: -row.size)
    output.record("attributions", {"mean_absolute_contribution": dict(ranked)})
    return contributions


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Measure the drop in ROC-AUC on the training set when each input feature is permuted."""
    model = models.load_tree_model(spark, data_dir, version, model_dir)
    return explain.permutation_importance(
        read_leads(spark, data_dir, "training_leads"), model, seed=seed
    )
