"""Uptime, latency and score metrics for the scoring service, and their health thresholds."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.fields import ENGAGED, NOT_ENGAGED
from replycast.functions.numbers import (
    bucketize_inclusive,
    finite,
    coalesce_zero,
    divide_or_zero,
)
from replycast.functions.times import SECOND_MICROS, utc_date, utc_hour
from replycast.operators.ordered import describe_counts
from replycast.sources.storage import checkpointed

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY within each group.
SKETCH_ACCURACY = 1000

UPTIME_THRESHOLDS = {"green": 0.99, "yellow": 0.95}
HEALTHY_RANGES = {
    "engagement_rate": (0.15, 0.40),
    "score_p50": (0.3, 0.7),
    "score_p95": (0.7, 1.0),
}
LATENCY_LIMITS = {"p95_ms": 50, "p99_ms": 100}


def is_successful_request() -> Column:
    """Return whether a request has a 2xx status code. A missing response counts as a failure."""
    return coalesce_zero("status_code").between(200, 299)


def compute_uptime_stats(requests: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute request counts and success and error rates. The success rate is 1 when there are no requests."""
    success_rate = F.coalesce(
        F.try_divide(F.count_if(is_successful_request()), F.count("*")), F.lit(1.0)
    )
    return requests.groupBy(*keys).agg(
        F.count("*").alias("n_requests"),
        success_rate.alias("success_rate"),
        (1 - success_rate).alias("error_rate"),
    )


def compute_label_stats(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count predictions by label and compute the engagement rate."""
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_predictions"),
        F.count_if(F.col("predicted_label") == ENGAGED).alias("n_engaged"),
        F.count_if(F.col("predicted_label") == NOT_ENGAGED).alias("n_not_engaged"),
    )
    return counts.withColumn(
        "engagement_rate", divide_or_zero("n_engaged", "n_predictions")
    )


def compute_prediction_stats(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute exact means and percentiles of scores and inference times, defaulting to 0 when there is no data."""
    unpivoted_df = predictions.unpivot(
        list(keys), ["score", "inference_ms"], "metric", "value"
    )
    counts = unpivoted_df.groupBy(*keys, "metric", "value").agg(F.count("*").alias("n"))

    def get_stat(metric: str, statistic: str) -> Column:
        return coalesce_zero(F.max(F.when(F.col("metric") == metric, F.col(statistic))))

    return (
        describe_counts(counts, [*keys, "metric"], PERCENTILES)
        .groupBy(*keys)
        .agg(
            get_stat("score", "mean").alias("mean_score"),
            *[
                get_stat("score", name).alias(f"score_{name}")
                for name in ("p25", "p50", "p75", "p95")
            ],
            *[
                get_stat("inference_ms", name).alias(f"{name}_ms")
                for name in ("mean", "p50", "p95", "p99", "min", "max")
            ],
        )
    )


def snapshot(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize the prediction and request logs as a single row of key metrics."""
    stats_dfs = [
        compute_label_stats(predictions),
        compute_prediction_stats(predictions).drop("score_p95"),
        compute_uptime_stats(requests),
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stats_dfs
    )
    summary_df = union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
    return summary_df.withColumnsRenamed(
        {"n_predictions": "total_predictions", "n_requests": "total_requests"}
    )


def compute_daily_health(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute daily health status over the combined date range of both logs, including days with no traffic."""
    keys = ["log_date"]
    predictions, requests = (
        df.withColumn("log_date", utc_date("created_at"))
        for df in (predictions, requests)
    )
    traffic_df = checkpointed(
        compute_uptime_stats(requests, keys).join(
            compute_label_stats(predictions, keys), keys, "full"
        )
    )
    date_range_df = traffic_df.agg(
        F.sequence(
            F.unix_date(F.min("log_date")), F.unix_date(F.max("log_date"))
        ).alias("days")
    )
    calendar_df = date_range_df.select(F.explode("days")).select(
        F.date_from_unix_date("col").alias("log_date")
    )
    daily_df = calendar_df.join(traffic_df, keys, "left").join(
        compute_prediction_stats(predictions, keys), keys, "left"
    )
    return (
        daily_df.fillna({"success_rate": 1.0})
        .fillna(0)
        .select(
            "log_date",
            "n_requests",
            "success_rate",
            bucketize_inclusive("success_rate", UPTIME_THRESHOLDS, "red").alias(
                "uptime_band"
            ),
            "n_predictions",
            *HEALTHY_RANGES,
            *LATENCY_LIMITS,
            (F.col("n_predictions") == 0).alias("no_traffic"),
            F.least(
                *[
                    F.col(name).between(*bounds)
                    for name, bounds in HEALTHY_RANGES.items()
                ]
            ).alias("scores_healthy"),
            F.greatest(
                *[F.col(name) > limit for name, limit in LATENCY_LIMITS.items()]
            ).alias("latency_alert"),
        )
    )


def compute_endpoint_load(requests: DataFrame) -> DataFrame:
    """Compute throughput, error counts and exact response-time percentiles per day and endpoint."""
    keys = ["log_date", "endpoint"]
    requests = requests.withColumn("log_date", utc_date("created_at"))
    elapsed_seconds = (
        F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))
    ) / SECOND_MICROS
    load_df = requests.groupBy(*keys).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~is_successful_request()).alias("n_errors"),
        F.try_divide(F.count("*"), elapsed_seconds).alias("requests_per_second"),
    )
    latency_counts = requests.groupBy(*keys, finite("response_ms").alias("value")).agg(
        F.count("*").alias("n")
    )
    stats_df = describe_counts(latency_counts, keys, LATENCY_PERCENTILES)
    return load_df.join(
        stats_df.select(*keys, F.col("mean").alias("mean_ms"), *LATENCY_PERCENTILES),
        keys,
        "left",
    )


def compute_latency_trend(predictions: DataFrame) -> DataFrame:
    """Compute hourly inference latency per model version, with percentiles from one mergeable sketch per group."""
    percentiles = F.percentile_approx(
        "inference_ms", list(LATENCY_PERCENTILES.values()), SKETCH_ACCURACY
    )
    return predictions.groupBy(
        utc_hour("created_at").alias("hour_start"), "model_version"
    ).agg(
        F.count("*").alias("n"),
        F.avg("inference_ms").alias("mean_ms"),
        F.max("inference_ms").alias("max_ms"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ],
    )


def get_recent_predictions(
    predictions: DataFrame,
    limit: int,
    display_limit: int,
    score_range: tuple[float, float],
) -> DataFrame:
    """Return the latest distinct predictions, flagging those of the first ``display_limit`` within ``score_range``."""
    detail_cols = ["score", "predicted_label", "inference_ms", "model_version"]
    df = predictions.select("created_at", "prediction_id", *detail_cols)
    newest_first = F.desc("created_at"), F.desc("prediction_id")
    # Deduplicating the whole log needs a full shuffle, so only do it if the latest rows contain too many duplicates.
    candidates_df = checkpointed(df.orderBy(*newest_first).limit(10 * limit).distinct())
    latest_df = (
        (candidates_df if candidates_df.count() >= limit else df.distinct())
        .orderBy(*newest_first)
        .limit(limit)
    )
    collected_df = latest_df.agg(
        F.sort_array(F.collect_list(F.struct("*")), asc=False).alias("rows")
    )
    ranked_df = collected_df.select(F.posexplode("rows")).select(
        "col.*", (F.col("pos") + 1).alias("place")
    )
    is_shown = (F.col("place") <= display_limit) & F.col("score").between(*score_range)
    return ranked_df.select(
        "prediction_id", "place", "created_at", *detail_cols, is_shown.alias("shown")
    )
