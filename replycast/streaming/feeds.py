"""Helpers for writing streams to tables, exactly once per micro-batch."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from replycast.operators.ordered import latest
from replycast.sources.outputs import IncrementalTable, JobOutput
from replycast.sources.storage import checkpointed
from replycast.sources.tables import collect_at_most

MAX_DAYS = 20_000

# Set this to an interval, such as "1 minute", to keep a job running instead of stopping once it has caught up.
TRIGGER_INTERVAL_CONF = "spark.replycast.triggerInterval"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Every state partition writes files in every micro-batch, and one state row per time window needs few partitions.
MAX_STATE_PARTITIONS = 64


def process_available_data(
    writer: DataStreamWriter,
    output: JobOutput,
    name: str,
    num_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last run of the named query."""
    conf = output.spark.conf
    interval = conf.get(TRIGGER_INTERVAL_CONF, None)
    original_partitions = conf.get(SHUFFLE_PARTITIONS_CONF)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's configuration when it starts.
    conf.set(SHUFFLE_PARTITIONS_CONF, num_partitions or original_partitions)
    # Without this, a Python source would stop after replaying an interrupted batch instead of processing the backlog.
    conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    try:
        query = triggered_writer.option(
            "checkpointLocation", output.path(f"checkpoints/{name}")
        ).start()
    finally:
        conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: JobOutput,
    name: str,
) -> None:
    """Run ``process_available_data``, calling ``process_batch`` with each micro-batch and its id.

    An interrupted batch is replayed with the same id, which the output tables use to keep writes idempotent.
    """
    process_available_data(stream.writeStream.foreachBatch(process_batch), output, name)


class UpsertTable:
    """A table that keeps the row from the latest batch for each key."""

    def __init__(self, output: JobOutput, name: str, schema: str, key: str):
        merge = partial(latest, keys=[key], order=["batch_id"])
        self._changes = output.incremental(
            name, f"{schema}, batch_id bigint", merge=merge
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.add(
            batch_id, df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        return self._changes.read().drop("batch_id")


def upsert_aggregates(
    aggregates: DataFrame, table: UpsertTable, output: JobOutput, name: str
) -> None:
    """Run ``process_available_data`` on a streaming aggregation, upserting the groups each micro-batch updates."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation: the state store advances only when the batch is computed, and the table skips replays.
        table.upsert(checkpointed(batch_df), batch_id)

    num_partitions = min(
        MAX_STATE_PARTITIONS, output.spark.sparkContext.defaultParallelism
    )
    process_available_data(
        aggregates.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        name,
        num_partitions,
    )


class DailyCountsTable:
    """A table of counts ``n`` per ``log_date`` and additional keys, summed across batches."""

    def __init__(self, output: JobOutput, name: str, key_schema: str):
        self._counts = output.incremental(
            name, f"log_date date, {key_schema}, n bigint", merge=self._add_up
        )

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's counts and return the updated totals for the dates in that batch."""
        log_dates = collect_log_dates(self._counts.add(batch_id, counts))
        return checkpointed(filter_by_log_dates(self._counts.read(), log_dates))

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))


def collect_log_dates(df: DataFrame) -> list[date]:
    """Collect the distinct values of ``log_date``."""
    return [
        log_date
        for (log_date,) in collect_at_most(
            df.select("log_date").distinct(), MAX_DAYS, "days in one batch"
        )
    ]


def filter_by_log_dates(df: DataFrame, log_dates: Iterable[date]) -> DataFrame:
    """Filter to the given dates. Parquet statistics let the scan skip files that contain only other dates."""
    return df.filter(F.col("log_date").isin(sorted(set(log_dates))))


def deduplicate_across_batches(
    df: DataFrame, table: IncrementalTable, batch_id: int, key: str
) -> DataFrame:
    """Return the distinct rows whose key was not written by an earlier batch.

    Rows with the same key are exact duplicates, so only the batch's own dates are scanned, however late it arrives.
    """
    if batch_id == 0:
        return df.distinct()
    distinct_df = checkpointed(df.distinct())
    return distinct_df.join(
        filter_by_log_dates(
            table.read(before=batch_id), collect_log_dates(distinct_df)
        ),
        key,
        "left_anti",
    )
