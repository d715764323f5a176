"""Monitoring jobs that compute metrics for the service dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from replycast.operators import health, profiling
from replycast.session import run_concurrently
from replycast.sources import logs
from replycast.sources.outputs import JobOutput
from replycast.sources.raw_files import read_lines
from replycast.sources.storage import checkpointed
from replycast.sources.tables import read_table


def monitoring_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prediction_log_dir: str | None = None,
    request_log_dir: str | None = None,
) -> DataFrame:
    """Compute dashboard summary metrics from raw logs in the given directories, defaulting to the landing table."""
    predictions = logs.parse_predictions(
        read_lines(spark, data_dir, "predictions", prediction_log_dir)
    )
    requests = logs.parse_requests(
        read_lines(spark, data_dir, "requests", request_log_dir)
    )
    # Checkpoint the required columns so each line is parsed once; filtering the parsed lines directly would reparse it.
    projections = (
        predictions.select("rejected", "score", "inference_ms", "predicted_label"),
        requests.select("rejected", "status_code"),
    )
    checkpointed_dfs = run_concurrently(
        spark, [partial(checkpointed, df) for df in projections]
    )
    snapshot = health.snapshot(*[df.filter("NOT rejected") for df in checkpointed_dfs])
    return JobOutput(spark, output_dir).publish("snapshot", snapshot)


def daily_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uptime, score distribution and latency for each day, including days with no traffic."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    requests = read_table(spark, data_dir, "api_requests")
    return health.compute_daily_health(predictions, requests)


def endpoint_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's daily throughput, errors and response times."""
    return health.compute_endpoint_load(read_table(spark, data_dir, "api_requests"))


def latency_trend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly inference latency per model version, using sketches to avoid a sort."""
    return health.compute_latency_trend(read_table(spark, data_dir, "prediction_logs"))


def score_latency_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Bin all logged scores and inference times for the dashboard's histograms."""
    return profiling.histograms(
        read_table(spark, data_dir, "prediction_logs"), ["score", "inference_ms"], bins
    )


def recent_predictions(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    shown: int = 20,
    low: float = 0.4,
    high: float = 0.6,
) -> DataFrame:
    """Return the latest ``size`` predictions, flagging low-confidence ones among the latest ``shown`` for display."""
    return health.get_recent_predictions(
        read_table(spark, data_dir, "prediction_logs"), size, shown, (low, high)
    )


def model_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and exact score and latency statistics for each served model version."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    keys = ["model_version"]
    return health.compute_label_stats(predictions, keys).join(
        health.compute_prediction_stats(predictions, keys), keys
    )
