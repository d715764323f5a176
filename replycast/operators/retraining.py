"""Rules that trigger model retraining. A rule does not fire when its metric is unavailable."""

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.functions.times import DAY_MICROS, utc_week
from replycast.operators import drift, labels, outcomes, weekly_drift
from replycast.policy import OUTREACH_THRESHOLD
from replycast.sources.tables import create_local_dataframe

MIN_ENGAGEMENT = 0.1
MIN_PRECISION = 0.5
MAX_AGE = pd.DateOffset(months=3)
MAX_UNUSED_LABELS = 500


class RuleResult(NamedTuple):
    name: str
    measure: float | None
    fired: bool


def drift_rules(reference: drift.Reference, predictions: DataFrame) -> list[RuleResult]:
    """Check the latest week for feature drift, and for score drift against the first week. Other weeks are skipped."""
    week_micros = F.unix_date(utc_week("created_at")).cast("bigint") * DAY_MICROS
    first_week, latest_week = predictions.agg(
        coalesce_zero(F.min(week_micros)), coalesce_zero(F.max(week_micros))
    ).first()
    in_first_week = F.col("created_at") < F.timestamp_micros(
        F.lit(first_week + 7 * DAY_MICROS)
    )
    in_latest_week = F.col("created_at") >= F.timestamp_micros(F.lit(latest_week))
    inputs = predictions.where(in_latest_week).select(
        utc_week("created_at").alias("week"), "input_features.*"
    )
    feature_drift = drift.Comparison.of(reference, inputs, by="week").verdicts()
    (drift_share,) = (
        drift.summarize_drift(feature_drift).agg(F.max("drift_share")).first()
    )
    score_drift = weekly_drift.compute_weekly_score_drift(
        predictions.where(in_first_week | in_latest_week), ["fixed"]
    )
    (p_value,) = score_drift.agg(F.max("p_value")).first()
    return [
        RuleResult(
            "data_drift",
            drift_share,
            drift_share is not None and drift_share >= drift.DRIFT_SHARE_THRESHOLD,
        ),
        _check_below_limit("score_drift", p_value, drift.ALERT_P_VALUE),
    ]


def outcome_rules(predictions: DataFrame, events: DataFrame) -> list[RuleResult]:
    """Check the observed reply rate of all scored leads and of those at or above the outreach threshold."""
    labelled = outcomes.label_predictions(predictions, events, ["score"])
    engaged_if_selected = F.when(F.col("score") >= OUTREACH_THRESHOLD, F.col("engaged"))
    reply_rate, precision = labelled.agg(
        F.avg("engaged"), F.avg(engaged_if_selected)
    ).first()
    return [
        _check_below_limit("low_engagement", reply_rate, MIN_ENGAGEMENT),
        _check_below_limit("low_precision", precision, MIN_PRECISION),
    ]


def age_rules(trees: DataFrame, predictions: DataFrame) -> list[RuleResult]:
    """Check the model's age, reported in days, as of the latest prediction."""
    trained_at = _get_latest_timestamp(trees, "trained_at")
    last_used_at = _get_latest_timestamp(predictions, "created_at")
    if pd.isna(trained_at) or pd.isna(last_used_at):
        return [RuleResult("model_age", None, False)]
    return [
        RuleResult(
            "model_age",
            (last_used_at - trained_at) / pd.Timedelta(days=1),
            last_used_at > trained_at + MAX_AGE,
        )
    ]


def label_rules(contacts: DataFrame, training: DataFrame) -> list[RuleResult]:
    """Check the number of labelled leads that are not yet in the training set."""
    # Avoid an anti join: Spark would push it below the distinct and shuffle all duplicates of a lead to one task.
    joined = (
        labels.labelled(contacts)
        .select("lead_id")
        .distinct()
        .join(training, "lead_id", "left")
    )
    new_label_count = joined.where(F.col("engaged").isNull()).count()
    return [
        RuleResult("new_labels", new_label_count, new_label_count > MAX_UNUSED_LABELS)
    ]


def build_retrain_decision(
    spark: SparkSession, rules: Sequence[RuleResult]
) -> DataFrame:
    """Return one row per rule, with ``retrain`` set to true on every row if any rule fired."""
    should_retrain = any(rule.fired for rule in rules)
    schema = "rule string, measure double, fired boolean, retrain boolean"
    return create_local_dataframe(
        spark, [(*rule, should_retrain) for rule in rules], schema
    )


def _check_below_limit(name: str, value: float | None, limit: float) -> RuleResult:
    return RuleResult(name, value, value is not None and value < limit)


def _get_latest_timestamp(df: DataFrame, column: str) -> pd.Timestamp:
    return pd.Timestamp(df.agg(F.unix_micros(F.max(column))).first()[0], unit="us")
