"""Label predictions with observed outcomes and evaluate campaign and model performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.fields import DONE_STATUS, ENGAGED, LEAD_FIELDS, REPLY_STATES, SENT_STATE
from replycast.functions.numbers import bucketize_inclusive, coalesce_zero
from replycast.functions.times import (
    DAY_MICROS,
    SECOND_MICROS,
    periods_since_epoch,
    utc_week,
)
from replycast.operators.joins import grid_join, build_skewed_partition_filter
from replycast.operators.metrics import compute_roc_pr_curves
from replycast.operators.ordered import with_running_minima
from replycast.operators.prioritise import get_latest_campaign_scores
from replycast.policy import (
    OUTCOME_HORIZON_DAYS,
    OUTREACH_THRESHOLD,
    RANDOM_REPLY_RATE,
    TARGET_PRECISION,
)
from replycast.sources.storage import checkpointed

CAMPAIGN_ACTION_THRESHOLDS = {"continue": 0.6, "recalibrate": 0.5}
ARMS = ("model", "random")


def label_predictions(
    predictions: DataFrame,
    events: DataFrame,
    passthrough_cols: Sequence[str],
    horizon_days: int = OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    """Label each distinct prediction with ``replied_at`` and ``engaged`` from its lead's events within the horizon.

    A join would produce a cross product of each lead's predictions and events. Instead, both are unioned into one
    timeline per lead, and a running minimum in reverse time order finds the next reply and the next sequence end.
    Only timelines in skewed partitions are range-partitioned.
    """
    activity = F.col("activity")
    outcomes = events.filter(
        F.col("lead_id").isNotNull() & activity.isin(*REPLY_STATES, DONE_STATUS)
    ).select(
        "lead_id",
        F.col("occurred_at").alias("created_at"),
        F.when(activity != DONE_STATUS, F.col("occurred_at")).alias("reply"),
        F.when(activity == DONE_STATUS, F.col("occurred_at")).alias("end"),
    )
    prediction_rows = predictions.select(
        "prediction_id", "lead_id", "created_at", *passthrough_cols
    )
    timeline = prediction_rows.unionByName(outcomes, allowMissingColumns=True)
    is_skewed = build_skewed_partition_filter(timeline, ["lead_id"])
    latest_first = [F.desc("created_at"), F.asc_nulls_first("prediction_id")]
    backfilled = with_running_minima(
        timeline.distinct(),
        ["lead_id"],
        latest_first,
        ["reply", "end"],
        slice_if=is_skewed,
    )

    horizon_end = F.unix_micros("created_at") + horizon_days * DAY_MICROS
    replied = F.unix_micros("running_reply") <= horizon_end
    ended = F.unix_micros("running_end") <= horizon_end
    return backfilled.filter(F.col("prediction_id").isNotNull()).select(
        *prediction_rows.columns,
        F.when(replied, F.col("running_reply")).alias("replied_at"),
        F.when(replied, 1).when(ended, 0).alias("engaged"),
    )


def build_feedback_rows(
    predictions: DataFrame, events: DataFrame, horizon_days: int = OUTCOME_HORIZON_DAYS
) -> tuple[DataFrame, dict[str, int]]:
    """Return each lead's earliest labelled prediction with its features, and positive/negative/unlabelled lead counts.

    Predictions are labelled and selected on a narrow projection, so the wide input features are shuffled only once.
    When evaluated within ``bloom_filtered_joins``, most unselected feature rows are dropped before the shuffle.
    """
    labelled = label_predictions(
        predictions.dropna(subset="lead_id"), events, [], horizon_days
    )
    earliest = F.min(
        F.when(
            F.col("engaged").isNotNull(),
            F.struct("created_at", "prediction_id", "engaged"),
        )
    )
    leads = checkpointed(
        labelled.groupBy("lead_id")
        .agg(earliest.alias("earliest"))
        .select("lead_id", "earliest.*")
    )
    label_counts = leads.agg(
        F.count_if(F.col("engaged") == 1).alias("n_positive"),
        F.count_if(F.col("engaged") == 0).alias("n_negative"),
        F.count_if(F.col("engaged").isNull()).alias("n_unlabelled"),
    )
    features = predictions.select("prediction_id", "input_features").dropDuplicates(
        ["prediction_id"]
    )
    fields = [f"input_features.{name}" for name in LEAD_FIELDS]
    # Spark only builds a Bloom filter from a join side with a selective predicate, and a null check does not qualify.
    selected = leads.filter(F.col("engaged").isin(0, 1))
    rows = selected.join(features, "prediction_id").select(
        "lead_id", "prediction_id", "created_at", *fields, "engaged"
    )
    return rows, label_counts.first().asDict()


def match_replies(
    predictions: DataFrame, replies: DataFrame, horizon_days: int = OUTCOME_HORIZON_DAYS
) -> DataFrame:
    """Join each prediction to every reply from its lead within the horizon.

    This range join uses time buckets as wide as the horizon. Each reply joins only to predictions in the same or the
    previous bucket, which keeps the number of candidate pairs close to the number of matches.
    """
    horizon_micros = horizon_days * DAY_MICROS
    prediction_rows = predictions.select(
        "prediction_id", "lead_id", "score", "created_at"
    )
    prediction_rows = prediction_rows.withColumn(
        "stretch", periods_since_epoch("created_at", horizon_micros)
    )
    reply_bucket = periods_since_epoch("occurred_at", horizon_micros)
    reply_rows = replies.select("event_id", "lead_id", "activity", "occurred_at")
    reply_rows = reply_rows.withColumn(
        "stretch", F.explode(F.array(reply_bucket - 1, reply_bucket))
    )
    pairs = grid_join(
        prediction_rows, reply_rows, ["lead_id", "stretch"], "prediction_id", "event_id"
    )
    delay = F.unix_micros("occurred_at") - F.unix_micros("created_at")
    matches = pairs.filter(delay.between(0, horizon_micros)).withColumn(
        "delay_seconds", F.floor(delay / SECOND_MICROS)
    )
    return matches.select(
        "prediction_id", "event_id", "lead_id", "score", "activity", "delay_seconds"
    )


def compute_campaign_performance(events: DataFrame) -> DataFrame:
    """Compare each campaign's reply rate with the target precision and the random baseline."""
    precision = F.col("n_responded") / F.col("n_contacted")
    return _count_replies(events, ["campaign_id"]).withColumns(
        {
            "actual_precision": precision,
            "vs_expected": precision / TARGET_PRECISION,
            "lift": precision / RANDOM_REPLY_RATE,
            "verdict": bucketize_inclusive(
                precision, CAMPAIGN_ACTION_THRESHOLDS, "stop"
            ),
        }
    )


def compute_ab_test_results(events: DataFrame) -> DataFrame:
    """Compare the reply rates of the model and random arms for each campaign."""
    agg_exprs = []
    for arm in ARMS:
        contacted, responded = (
            coalesce_zero(F.sum(F.when(F.col("arm") == arm, F.col(name))))
            for name in ("n_contacted", "n_responded")
        )
        agg_exprs += [
            contacted.alias(f"{arm}_contacted"),
            responded.alias(f"{arm}_responded"),
            F.try_divide(responded, contacted).alias(f"{arm}_precision"),
        ]
    arm_counts = _count_replies(
        events.filter(F.col("arm").isin(*ARMS)), ["campaign_id", "arm"]
    )
    pivoted = arm_counts.groupBy("campaign_id").agg(*agg_exprs)
    return pivoted.withColumn(
        "lift", F.try_divide("model_precision", "random_precision")
    )


def recalibrate(
    labelled: DataFrame,
    current_threshold: float = OUTREACH_THRESHOLD,
    target: float = TARGET_PRECISION,
) -> DataFrame:
    """Compute each campaign's precision at the current threshold and the lowest threshold that meets the target."""
    leads = get_latest_campaign_scores(
        labelled.filter(F.col("engaged").isNotNull()), "engaged"
    )
    threshold = F.col("threshold")
    n_selected = F.col("tp") + F.col("fp")
    candidate_threshold = F.when(F.col("precision") >= target, threshold)
    return (
        compute_roc_pr_curves(leads, ["campaign_id"])
        .groupBy("campaign_id")
        .agg(
            F.max(n_selected).alias("n_labelled"),
            F.min_by(
                "precision", F.when(threshold >= current_threshold, threshold)
            ).alias("current_precision"),
            F.min(candidate_threshold).alias("new_threshold"),
            coalesce_zero(F.min_by(n_selected, candidate_threshold)).alias("new_k"),
            F.min_by("precision", candidate_threshold).alias("new_precision"),
        )
    )


def compute_weekly_calibration(labelled: DataFrame) -> DataFrame:
    """Compare predicted and actual reply rates by week for predictions with a known outcome."""
    is_labelled = F.col("engaged").isNotNull()
    predicted_positive = F.col("predicted_label").eqNullSafe(ENGAGED)
    mean_score = F.avg(F.when(is_labelled, F.col("score")))
    return labelled.groupBy(utc_week("created_at").alias("week_start")).agg(
        F.count("*").alias("n_predictions"),
        F.count("engaged").alias("n_labelled"),
        mean_score.alias("mean_score"),
        F.avg(F.when(is_labelled, predicted_positive.cast("int"))).alias(
            "predicted_rate"
        ),
        F.avg("engaged").alias("actual_rate"),
        (mean_score - F.avg("engaged")).alias("calibration_gap"),
        F.avg(F.when(predicted_positive, F.col("engaged"))).alias("precision"),
    )


def _count_replies(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct leads contacted in each group, and how many of those replied."""
    was_sent = F.col("activity") == SENT_STATE
    return (
        events.filter(F.col("activity").isin(SENT_STATE, *REPLY_STATES))
        .dropna(subset=[*keys, "lead_id"])
        .groupBy(*keys, "lead_id")
        .agg(F.max(was_sent).alias("contacted"), F.max(~was_sent).alias("responded"))
        .filter("contacted")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_contacted"),
            F.count_if("responded").alias("n_responded"),
        )
    )
