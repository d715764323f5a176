"""Health alerts for the scoring service. Late-arriving rows update their event-time window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import ENGAGED
from replycast.functions.times import utc_hour
from replycast.operators.health import (
    LATENCY_LIMITS,
    SKETCH_ACCURACY,
    is_successful_request,
)
from replycast.operators.ordered import describe_counts
from replycast.operators.retraining import MIN_ENGAGEMENT
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import stream_table_with_log_date, stream_table
from replycast.streaming import feeds

QUARTILES = {"score_p25": 0.25, "score_p50": 0.5, "score_p75": 0.75}

ERROR_SCHEMA = "window_start timestamp, n_requests bigint, n_errors bigint, error_rate double, alert boolean"
LATENCY_SCHEMA = (
    "window_start timestamp, n bigint, max_ms double, p95_ms double, alert boolean"
)
FAILURE_SCHEMA = "window_start timestamp, n_failures bigint, first_failure timestamp, last_failure timestamp"
HOURLY_SCHEMA = """
    window_start timestamp, n bigint, mean_score double, score_p25 double, score_p50 double, score_p75 double,
    engagement_rate double, low_engagement boolean
"""


def stream_error_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_error_percent: float = 5,
) -> DataFrame:
    """Alert on each ten-minute tumbling window whose request error rate exceeds ``max_error_percent``."""
    output = JobOutput(spark, output_dir)
    table = feeds.UpsertTable(output, "error_rate_alerts", ERROR_SCHEMA, "window_start")
    n_requests = F.col("n_requests")
    n_errors = F.col("n_errors")
    windows = _aggregate_by_window(
        stream_table(spark, data_dir, "api_requests"),
        F.window("created_at", "10 minutes"),
        n_requests=F.count("*"),
        n_errors=F.count_if(~is_successful_request()),
    ).withColumns(
        {
            "error_rate": n_errors / n_requests,
            "alert": 100 * n_errors > max_error_percent * n_requests,
        }
    )
    feeds.upsert_aggregates(windows, table, output, "error_rate_alerts")
    return table.read().filter("alert").drop("alert")


def stream_slow_inference_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_p95_ms: float = LATENCY_LIMITS["p95_ms"],
) -> DataFrame:
    """Track inference latency per five-minute window, and alert when its approximate p95 exceeds ``max_p95_ms``."""
    output = JobOutput(spark, output_dir)
    table = feeds.UpsertTable(
        output, "slow_inference_alerts", LATENCY_SCHEMA, "window_start"
    )
    windows = _aggregate_by_window(
        stream_table(spark, data_dir, "prediction_logs"),
        F.window("created_at", "5 minutes"),
        n=F.count("*"),
        max_ms=F.max("inference_ms"),
        p95_ms=F.percentile_approx("inference_ms", 0.95, SKETCH_ACCURACY),
    ).withColumn("alert", F.col("p95_ms") > max_p95_ms)
    feeds.upsert_aggregates(windows, table, output, "slow_inference_alerts")
    return table.read()


def stream_api_down_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_failures: int = 3,
) -> DataFrame:
    """Alert on each five-minute window, sliding by one minute, with at least ``min_failures`` failed health checks."""
    output = JobOutput(spark, output_dir)
    checks_table = output.incremental(
        "failed_checks", "request_id bigint, log_date date, created_at timestamp"
    )
    alerts_table = output.incremental(
        "api_down_alerts", FAILURE_SCHEMA, merge=_merge_failure_counts
    )
    is_failed_check = (F.col("endpoint") == "/health") & ~F.col(
        "status_code"
    ).eqNullSafe(200)
    failed_checks = (
        stream_table_with_log_date(spark, data_dir, "api_requests")
        .filter(is_failed_check)
        .select(*checks_table.columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_failures = checks_table.add(
            batch_id,
            feeds.deduplicate_across_batches(
                batch_df, checks_table, batch_id, "request_id"
            ),
        )
        failure_counts = _aggregate_by_window(
            new_failures,
            F.window("created_at", "5 minutes", "1 minute"),
            n_failures=F.count("*"),
            first_failure=F.min("created_at"),
            last_failure=F.max("created_at"),
        )
        alerts_table.add(batch_id, failure_counts)

    feeds.for_each_batch(failed_checks, process_batch, output, "api_down_alerts")
    return alerts_table.read().filter(F.col("n_failures") >= min_failures)


def stream_score_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact hourly score statistics, and flag hours with a low predicted engagement rate.

    Counts are stored per hour and score, and each batch recomputes only the affected days.
    """
    output = JobOutput(spark, output_dir)
    counts_table = feeds.DailyCountsTable(
        output,
        "hourly_score_counts",
        "window_start timestamp, value double, predicted boolean",
    )
    stats_table = feeds.UpsertTable(
        output, "hourly_score_stats", HOURLY_SCHEMA, "window_start"
    )
    scores = stream_table_with_log_date(spark, data_dir, "prediction_logs").select(
        "log_date",
        utc_hour("created_at").alias("window_start"),
        F.col("score").alias("value"),
        F.col("predicted_label").eqNullSafe(ENGAGED).alias("predicted"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = counts_table.add(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("n")), batch_id
        )
        rate = F.sum(F.col("n") * F.col("predicted").cast("int")) / F.sum("n")
        engagement_rates = updated_counts.groupBy("window_start").agg(
            rate.alias("engagement_rate"),
            (rate < MIN_ENGAGEMENT).alias("low_engagement"),
        )
        score_stats = describe_counts(
            updated_counts, ["window_start"], QUARTILES
        ).withColumnRenamed("mean", "mean_score")
        stats_table.upsert(
            score_stats.drop("min", "max").join(engagement_rates, "window_start"),
            batch_id,
        )

    feeds.for_each_batch(scores, process_batch, output, "hourly_score_stats")
    return stats_table.read()


def _aggregate_by_window(df: DataFrame, window: Column, **metrics: Column) -> DataFrame:
    aggregated_df = df.groupBy(window).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return aggregated_df.select(F.col("window.start").alias("window_start"), *metrics)


def _merge_failure_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("window_start").agg(
        F.sum("n_failures").alias("n_failures"),
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
    )
