"""Batch jobs for selecting outreach leads and evaluating campaign outcomes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from replycast.operators import outcomes, prioritise
from replycast.operators.models import load_model
from replycast.policy import (
    DEPLOYED_VERSION,
    OUTCOME_HORIZON_DAYS,
    OUTREACH_THRESHOLD,
    SEED,
    TARGET_PRECISION,
)
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_leads, read_table


def outreach_list_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OUTREACH_THRESHOLD,
    top_k: int | None = None,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new leads and export a ranked outreach list of those at or above ``threshold``, or the best ``top_k``."""
    output = JobOutput(spark, output_dir)
    model = load_model(spark, data_dir, version, model_dir)
    leads = prioritise.current_scores(
        read_leads(spark, data_dir, "incoming_leads"), model, "campaign_id", "jobtitle"
    )
    ranked_leads = output.publish(
        "outreach_list", prioritise.outreach_list(leads, threshold, top_k)
    )
    csv_folder = output.publish_csv(
        f"outreach_list_{datetime.now(UTC):%Y-%m-%d}", ranked_leads.orderBy("place")
    )
    counts = dict(ranked_leads.groupBy("priority").count().collect())
    expected_replies = TARGET_PRECISION * sum(counts.values())
    output.record(
        "outreach_list",
        {
            "csv_folder": csv_folder,
            "leads_per_priority": counts,
            "expected_replies": expected_replies,
        },
    )
    return ranked_leads


def top_leads_per_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: int = 100,
    first_wave: int = 50,
    folder_per_campaign: bool = True,
) -> DataFrame:
    """Export each campaign's top ``budget`` leads by score, marking a first wave for model validation.

    If ``folder_per_campaign`` is true, the CSV output is partitioned by campaign. Otherwise, it is written to shared
    files sorted by campaign.
    """
    output = JobOutput(spark, output_dir)
    leads = prioritise.get_latest_campaign_scores(
        read_table(spark, data_dir, "prediction_logs")
    )
    top_leads = output.publish(
        "campaign_lists", prioritise.select_top_leads(leads, budget, first_wave)
    )
    if folder_per_campaign:
        partitioned = top_leads.repartition(
            spark.sparkContext.defaultParallelism, "campaign_id"
        )
        output.publish_csv(
            "campaign_lists_csv",
            partitioned.sortWithinPartitions("campaign_id", "place"),
            ["campaign_id"],
        )
    else:
        output.publish_csv(
            "campaign_lists_csv", top_leads.orderBy("campaign_id", "place")
        )
    return top_leads


def priority_tier_coverage(
    spark: SparkSession, data_dir: str, threshold: float = OUTREACH_THRESHOLD
) -> DataFrame:
    """Count each campaign's leads per priority tier and check that the threshold selects 10 to 20% of them."""
    leads = prioritise.get_latest_campaign_scores(
        read_table(spark, data_dir, "prediction_logs")
    )
    return prioritise.compute_tier_coverage(leads, threshold)


def ab_test_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_share: float = 0.7,
    threshold: float = OUTREACH_THRESHOLD,
    seed: int = SEED,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Build two contact lists of equal size, one model-selected and one random, to measure the model's lift."""
    model = load_model(spark, data_dir, version, model_dir)
    leads = prioritise.current_scores(
        read_leads(spark, data_dir, "incoming_leads"), model
    ).select("lead_id", "score")
    assignments = prioritise.assign_ab_test(leads, model_share, threshold, seed)
    JobOutput(spark, output_dir).publish_csv(
        "contact_lists", assignments.filter("contact").drop("contact"), ["arm"]
    )
    return assignments


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reply rates of model-selected and randomly selected contacts in each campaign."""
    return outcomes.compute_ab_test_results(
        read_table(spark, data_dir, "outreach_events")
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to continue, recalibrate or stop each campaign based on its observed reply rate."""
    return outcomes.compute_campaign_performance(
        read_table(spark, data_dir, "outreach_events")
    )


def delayed_outcome_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    """Label each prediction with its lead's subsequent outcome. Reruns overwrite the table with updated labels."""
    labelled = _load_labelled_predictions(
        spark, data_dir, horizon_days=horizon_days
    ).drop("created_at")
    return JobOutput(spark, output_dir).publish("labelled_predictions", labelled)


def threshold_recalibration(
    spark: SparkSession,
    data_dir: str,
    threshold: float = OUTREACH_THRESHOLD,
    target: float = TARGET_PRECISION,
) -> DataFrame:
    """Find the threshold and list size that would have achieved the target precision for each campaign."""
    return outcomes.recalibrate(
        _load_labelled_predictions(spark, data_dir, "campaign_id"), threshold, target
    )


def concept_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed reply rates by week. A widening gap indicates concept drift."""
    return outcomes.compute_weekly_calibration(
        _load_labelled_predictions(spark, data_dir, "predicted_label")
    )


def _load_labelled_predictions(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    predictions = read_table(spark, data_dir, "prediction_logs")
    events = read_table(spark, data_dir, "outreach_events")
    return outcomes.label_predictions(
        predictions, events, ["score", *extra_columns], horizon_days
    )
