"""Streaming jobs that score incoming leads and match replies to predictions."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import REPLY_STATES
from replycast.operators import validation
from replycast.operators.columns import add_missing_lead_fields
from replycast.operators.models import load_model
from replycast.operators.outcomes import match_replies
from replycast.policy import DEPLOYED_VERSION, OUTCOME_HORIZON_DAYS
from replycast.session import run_concurrently
from replycast.sources.outputs import IncrementalTable, JobOutput
from replycast.sources.tables import stream_table_with_log_date, stream_table
from replycast.streaming import feeds

CURRENT_SCHEMA = """
    lead_id bigint, submission_id bigint, received_at timestamp, score double, predicted_label string,
    confidence string, n_scored bigint
"""
PREDICTION_SCHEMA = "prediction_id bigint, lead_id bigint, log_date date, created_at timestamp, score double"
REPLY_SCHEMA = "event_id bigint, lead_id bigint, log_date date, occurred_at timestamp, activity string"
MATCH_SCHEMA = """
    prediction_id bigint, event_id bigint, lead_id bigint, score double, activity string, delay_seconds bigint
"""


def stream_score_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming submissions, log each prediction once, and maintain a table of the latest score per lead."""
    output = JobOutput(spark, output_dir)
    model = load_model(spark, data_dir, version, model_dir)
    quarantine = output.incremental("quarantined_submissions")
    prediction_log = output.incremental("scored_submissions")
    current_scores = output.incremental(
        "current_scores", CURRENT_SCHEMA, merge=_get_latest_score_per_lead
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.add(batch_id, validation.quarantined(batch_df))
        scored_df = prediction_log.add(
            batch_id, model.predict(validation.valid_leads(batch_df))
        )
        current_scores.add(
            batch_id,
            _get_latest_score_per_lead(scored_df.withColumn("n_scored", F.lit(1))),
        )

    submissions_df = add_missing_lead_fields(
        stream_table(spark, data_dir, "incoming_leads")
    )
    feeds.for_each_batch(submissions_df, score_batch, output, "current_scores")
    return current_scores.read()


def stream_outcome_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    """Join each reply to its lead's predictions from the preceding `horizon_days`, regardless of arrival order.

    A stream-stream join without a watermark would retain both streams in the state store indefinitely. Instead, they
    are persisted to tables, and each micro-batch reads only the dates that its rows can match.
    """
    output = JobOutput(spark, output_dir)
    predictions = output.incremental(
        "seen_predictions", PREDICTION_SCHEMA, order_by=["log_date", "prediction_id"]
    )
    replies = output.incremental(
        "seen_replies", REPLY_SCHEMA, order_by=["log_date", "event_id"]
    )
    matches = output.incremental("matches", MATCH_SCHEMA)
    events_df = stream_table_with_log_date(
        spark, data_dir, "outreach_events", "occurred_at"
    )
    is_reply = F.col("activity").isin(*REPLY_STATES)
    combined_df = (
        stream_table_with_log_date(spark, data_dir, "prediction_logs")
        .select(*predictions.columns)
        .unionByName(
            events_df.filter(is_reply).select(*replies.columns),
            allowMissingColumns=True,
        )
        .dropna(subset="lead_id")
    )
    day_offsets = [timedelta(days) for days in range(horizon_days + 1)]

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_new_rows(
            table: IncrementalTable, key: str
        ) -> tuple[DataFrame, list[date]]:
            df = batch_df.dropna(subset=key).select(*table.columns)
            new_df = table.add(
                batch_id,
                feeds.deduplicate_across_batches(
                    df, table, batch_id, key
                ).sortWithinPartitions("log_date"),
            )
            return new_df, feeds.collect_log_dates(new_df)

        (new_predictions_df, prediction_dates), (new_replies_df, reply_dates) = (
            run_concurrently(
                spark,
                [
                    partial(append_new_rows, predictions, "prediction_id"),
                    partial(append_new_rows, replies, "event_id"),
                ],
            )
        )
        lookahead_dates = [
            day + offset for day in prediction_dates for offset in day_offsets
        ]
        matched_df = match_replies(
            new_predictions_df,
            feeds.filter_by_log_dates(replies.read(), lookahead_dates),
            horizon_days,
        )
        if batch_id > 0:
            lookback_dates = [
                day - offset for day in reply_dates for offset in day_offsets
            ]
            prior_predictions_df = feeds.filter_by_log_dates(
                predictions.read(before=batch_id), lookback_dates
            )
            matched_df = matched_df.union(
                match_replies(prior_predictions_df, new_replies_df, horizon_days)
            )
        matches.add(batch_id, matched_df)

    feeds.for_each_batch(combined_df, match_batch, output, "matches")
    return matches.read()


def _get_latest_score_per_lead(scores: DataFrame) -> DataFrame:
    prediction = F.struct(
        "submission_id", "received_at", "score", "predicted_label", "confidence"
    )
    latest_prediction = F.max_by(
        prediction, F.struct("received_at", "submission_id")
    ).alias("newest")
    merged_df = scores.groupBy("lead_id").agg(
        latest_prediction, F.sum("n_scored").alias("n_scored")
    )
    return merged_df.select("lead_id", "newest.*", "n_scored")
