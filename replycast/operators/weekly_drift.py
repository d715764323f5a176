"""Detect weekly score drift and assign a response level to each week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replycast.functions.numbers import first_match, coalesce_zero
from replycast.functions.times import utc_week
from replycast.operators.distances import distances, align_counts_by_period
from replycast.operators.drift import (
    ALERT_P_VALUE,
    DRIFT_P_VALUE,
    MAX_PERIODS,
    Comparison,
    summarize_drift,
)
from replycast.session import run_concurrently
from replycast.sources.storage import checkpointed
from replycast.sources.tables import collect_at_most

BASELINES = ("fixed", "sliding", "expanding")
SLIDING_DAYS = 28

# Minimum share of drifted features that flags a week for investigation.
INVESTIGATE_SHARE = 0.2


def compute_weekly_score_drift(
    predictions: DataFrame, baselines: Sequence[str] = BASELINES
) -> DataFrame:
    """Compare each week's scores with baselines: the first week, the previous four weeks or all previous weeks."""
    scores = predictions.select(
        utc_week("created_at").alias("period"), F.col("score").alias("number")
    )
    counts = checkpointed(
        scores.groupBy("period", "number").agg(F.count("*").alias("n"))
    )
    weeks = [
        week
        for (week,) in collect_at_most(
            counts.select("period").distinct(), MAX_PERIODS, "weeks"
        )
    ]
    # Aligned counts have a row for every score and week, so each baseline is a window aggregate over preceding rows.
    score_window = Window.partitionBy("number").orderBy(F.unix_date("period"))
    preceding_window = score_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_counts = {
        "fixed": F.first("p").over(preceding_window),
        "sliding": F.sum("p").over(score_window.rangeBetween(-SLIDING_DAYS, -1)),
        "expanding": F.sum("p").over(preceding_window),
    }
    paired_counts = (
        align_counts_by_period(counts, ["number"], weeks)
        .withColumns({name: coalesce_zero(baseline_counts[name]) for name in baselines})
        .unpivot(["period", "number", "p"], list(baselines), "baseline", "r")
    )
    return (
        distances(paired_counts, ["period", "baseline"])
        .filter(F.col("n_reference") > 0)
        .select(
            F.col("period").alias("week_start"),
            "baseline",
            F.col("n_reference").alias("n_baseline"),
            F.col("n_production").alias("n_week"),
            F.col("ks_statistic").alias("statistic"),
            "p_value",
            (F.col("p_value") < DRIFT_P_VALUE).alias("drift_detected"),
            (F.col("p_value") < ALERT_P_VALUE).alias("alert"),
        )
    )


def compute_response_levels(reference: DataFrame, predictions: DataFrame) -> DataFrame:
    """Assign each week a level: 1 (monitor), 2 (investigate), 3 (alert) or 4 (retrain, on consecutive alert weeks)."""
    inputs = predictions.select(
        utc_week("created_at").alias("week"), "input_features.*"
    )
    feature_drift, score_drift = run_concurrently(
        predictions.sparkSession,
        [
            lambda: checkpointed(
                summarize_drift(Comparison.of(reference, inputs, by="week").verdicts())
            ),
            lambda: checkpointed(
                compute_weekly_score_drift(predictions, ["fixed"]).select(
                    "week_start", "p_value", "alert"
                )
            ),
        ],
    )
    weeks = feature_drift.withColumnRenamed("period", "week_start").join(
        score_drift, "week_start", "left"
    )
    has_alert = F.col("drift_detected") | F.col("alert")
    prior_week_alerts = weeks.filter(has_alert).select(
        F.date_add("week_start", 7).alias("week_start"), has_alert.alias("again")
    )
    level_conditions = {
        4: has_alert & F.col("again"),
        3: has_alert,
        2: F.col("drift_share") >= INVESTIGATE_SHARE,
    }
    return weeks.join(prior_week_alerts, "week_start", "left").select(
        "week_start",
        "drifted_features",
        "drift_share",
        F.col("p_value").alias("score_p_value"),
        first_match(level_conditions, 1).alias("response_level"),
    )
