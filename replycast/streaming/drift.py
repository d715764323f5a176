"""Daily drift detection on streaming predictions. Value counts are stored per day; each batch retests affected days."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from replycast.functions.numbers import coalesce_zero
from replycast.functions.times import DAY_MICROS, utc_week
from replycast.operators import drift
from replycast.operators.counting import value_counts
from replycast.operators.ordered import with_row_number
from replycast.sources.outputs import JobOutput, VersionedTable
from replycast.sources.storage import checkpointed
from replycast.sources.tables import stream_table_with_log_date, read_table
from replycast.streaming import feeds

STREAK_SCHEMA = (
    "log_date date, n bigint, p_value double, streak_days int, sustained boolean"
)
VALUE_SCHEMA = "feature string, number double, category string"
FEATURE_DRIFT_SCHEMA = "log_date date, n bigint, drifted_features string, drift_share double, drift_detected boolean"


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each day's features for drift against a training set profile, which is saved on the first run."""
    output = JobOutput(spark, output_dir)
    fields = NUMERIC_FIELDS, CATEGORICAL_FIELDS
    profile = _load_or_compute(
        output.table("training_profile"),
        lambda: value_counts(read_table(spark, data_dir, "training_leads"), *fields),
    )
    counts_table = feeds.DailyCountsTable(output, "daily_input_counts", VALUE_SCHEMA)
    drift_table = feeds.UpsertTable(
        output, "daily_feature_drift", FEATURE_DRIFT_SCHEMA, "log_date"
    )
    monitored_cols = [f"input_features.{name}" for name in drift.MONITORED_FIELDS]
    features = stream_table_with_log_date(spark, data_dir, "prediction_logs").select(
        "log_date", *monitored_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = _rename_date_to_period(
            counts_table.add(value_counts(batch_df, *fields, ["log_date"]), batch_id)
        )
        sample_sizes = (
            updated_counts.filter(F.col("feature") == NUMERIC_FIELDS[0])
            .groupBy("period")
            .agg(F.sum("n").alias("n"))
        )
        drift_summary = drift.summarize_drift(
            drift.Comparison(profile, updated_counts, *fields).verdicts()
        )
        drift_table.upsert(
            sample_sizes.join(drift_summary, "period").withColumnRenamed(
                "period", "log_date"
            ),
            batch_id,
        )

    feeds.for_each_batch(features, process_batch, output, "daily_feature_drift")
    return drift_table.read()


def stream_sustained_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sustained_days: int = 2,
) -> DataFrame:
    """Test each day's scores against the log's first week, saved on the first run, and count consecutive alert days."""
    output = JobOutput(spark, output_dir)
    baseline = _load_or_compute(
        output.table("score_baseline"),
        lambda: _first_week_score_counts(
            read_table(spark, data_dir, "prediction_logs")
        ),
    )
    baseline_start = baseline.agg(F.min("week")).first()[0]
    counts_table = feeds.DailyCountsTable(output, "daily_score_counts", VALUE_SCHEMA)
    alerts_table = feeds.UpsertTable(
        output, "sustained_alerts", STREAK_SCHEMA, "log_date"
    )
    scores = stream_table_with_log_date(spark, data_dir, "prediction_logs").select(
        "log_date", "score"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        post_baseline_df = batch_df.filter(
            F.col("log_date") >= F.date_add(F.lit(baseline_start), 7)
        )
        updated_counts = _rename_date_to_period(
            counts_table.add(
                value_counts(post_baseline_df, ["score"], keys=["log_date"]), batch_id
            )
        )
        test_results = drift.Comparison(
            baseline.drop("week"), updated_counts, ["score"]
        ).numeric_tests()
        updated_days = checkpointed(
            test_results.select("period", "n_production", "p_value").toDF(
                "log_date", "n", "p_value"
            )
        )
        unchanged_days = (
            alerts_table.read()
            .select(*updated_days.columns)
            .join(updated_days, "log_date", "left_anti")
        )
        streaks = _with_streaks(updated_days.union(unchanged_days))
        alerts_table.upsert(
            streaks.withColumn("sustained", F.col("streak_days") >= sustained_days),
            batch_id,
        )

    if baseline_start:
        feeds.for_each_batch(scores, process_batch, output, "sustained_alerts")
    return alerts_table.read()


def _rename_date_to_period(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("log_date", "period")


def _load_or_compute(
    table: VersionedTable, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table saved by an earlier run, or compute and publish it if it is missing or empty."""
    return (
        table.read()
        if table.version() and not table.read().isEmpty()
        else table.publish(compute())
    )


def _first_week_score_counts(predictions: DataFrame) -> DataFrame:
    next_monday = F.unix_date(utc_week(F.min("created_at"))).cast("bigint") + 7
    week_end = predictions.agg(coalesce_zero(next_monday * DAY_MICROS)).first()[0]
    scores = predictions.filter(
        F.col("created_at") < F.timestamp_micros(F.lit(week_end))
    )
    return value_counts(
        scores.select(utc_week("created_at").alias("week"), "score"),
        ["score"],
        keys=["week"],
    )


def _with_streaks(daily_results: DataFrame) -> DataFrame:
    """Add ``streak_days`` using gaps and islands: date minus row number is constant across consecutive alert days."""
    numbered_df = with_row_number(
        daily_results.withColumn("alert", F.col("p_value") < drift.ALERT_P_VALUE),
        ["alert"],
        ["log_date"],
    )
    streak_window = Window.partitionBy(
        "alert", F.unix_date("log_date") - F.col("place")
    ).orderBy("log_date")
    streak = F.when(F.col("alert"), F.row_number().over(streak_window)).otherwise(0)
    return numbered_df.select(*daily_results.columns, streak.alias("streak_days"))
