"""Ingestion of the scoring service's logs into typed tables.

Files in a ``log_dir`` are tailed as they grow. With ``finished_files``, each is read once and may be compressed.
"""

import posixpath
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.functions.numbers import flag, coalesce_zero, sum_columns
from replycast.functions.text import has_content
from replycast.functions.times import utc_date
from replycast.operators.ordered import with_row_number
from replycast.session import run_concurrently
from replycast.sources import logs, storage
from replycast.sources.growing_files import tail_lines
from replycast.sources.outputs import JobOutput
from replycast.sources.raw_files import stream_lines
from replycast.sources.tables import stream_table_with_log_date, create_local_dataframe
from replycast.streaming import feeds

LINE_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, kind string, line string"
)
STORE_SCHEMA = """
    prediction_id bigint, log_date date, created_at timestamp, input_json string, input_fields int,
    predicted_score double, inference_time_ms double, model_version string
"""


def prediction_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    finished_files: bool = False,
) -> DataFrame:
    """Append new prediction logs, from ``log_dir`` if given or else the landing table, to a date-partitioned table.

    The output table has all 19 input fields. Lines that are not JSON objects are quarantined and counted.
    """
    lines = stream_lines(spark, data_dir, "predictions", log_dir, finished_files)
    return _append_by_date(
        logs.parse_predictions(lines), JobOutput(spark, output_dir), "predictions"
    ).select(
        "file_id",
        "created_at",
        "score",
        "predicted_label",
        "inference_ms",
        "model_version",
        "jobtitle",
        "industry",
        "llm_quality",
        "input_fields",
    )


def request_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    finished_files: bool = False,
) -> DataFrame:
    """Append new request logs in either format to a date-partitioned API metrics table, with a UUID for each row."""
    lines = stream_lines(spark, data_dir, "requests", log_dir, finished_files)
    requests = logs.parse_requests(lines).withColumn("metric_id", F.uuid())
    api_metrics = _append_by_date(requests, JobOutput(spark, output_dir), "api_metrics")
    return api_metrics.select(
        "file_id", "created_at", "http_method", "endpoint", "status_code", "response_ms"
    )


def stream_appended_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prediction_log: str = "predictions",
    request_log: str = "requests",
) -> DataFrame:
    """Tail the prediction and request logs, ingesting each line once its line feed is written.

    Each log is a file or folder relative to ``data_dir``. Line numbers are per file and count blank lines. Valid lines
    are written to ``predictions`` and ``api_metrics`` with all their fields, and invalid ones to ``rejected_lines``.
    """
    output = JobOutput(spark, output_dir)
    paths = {"predictions": prediction_log, "requests": request_log}
    streams = [
        tail_lines(spark, posixpath.join(data_dir, path)).withColumn(
            "kind", F.lit(kind)
        )
        for kind, path in paths.items()
    ]
    counts = output.incremental(
        "line_counts", "file_id bigint, lines bigint", merge=_merge_line_counts
    )
    schemas = {
        name: df.schema.toDDL()
        for name, df in _parse_log_tables(
            create_local_dataframe(spark, [], LINE_SCHEMA)
        ).items()
    }
    tables = {
        name: output.incremental(name, schema) for name, schema in schemas.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = with_row_number(
            storage.checkpointed(batch_df), ["file_id"], ["line_end"]
        )
        with_offsets_df = ranked_df.join(
            counts.read(before=batch_id), "file_id", "left"
        )
        numbered_df = storage.checkpointed(
            with_offsets_df.withColumn(
                "line_no", F.col("place") + coalesce_zero("lines")
            )
        )
        parsed_dfs = _parse_log_tables(numbered_df.filter(has_content("line")))
        run_concurrently(
            spark,
            [
                partial(tables[name].add, batch_id, df)
                for name, df in parsed_dfs.items()
            ],
        )
        counts.add(
            batch_id,
            _merge_line_counts(numbered_df.withColumn("lines", F.col("line_no"))),
        )

    feeds.for_each_batch(
        streams[0].union(streams[1]), process_batch, output, "appended_logs"
    )
    stored_dfs = [table.read() for table in tables.values()]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stored_dfs
    )
    is_accepted = F.col("rejected_line").isNull().alias("accepted")
    return combined_df.select(
        "file_id",
        "line_no",
        "kind",
        is_accepted,
        "created_at",
        "score",
        "status_code",
        "file_name",
    )


def prediction_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one row per prediction, partitioned by date, from a stream with late and duplicate rows."""
    output = JobOutput(spark, output_dir)
    table_options = {
        "partition_by": ["log_date"],
        "order_by": ["log_date", "prediction_id"],
    }
    store = output.incremental("prediction_store", STORE_SCHEMA, **table_options)
    input_cols = [
        col.alias(name)
        for name, col in logs.json_safe_lead_fields("input_features.").items()
    ]
    predictions = stream_table_with_log_date(spark, data_dir, "prediction_logs").select(
        "prediction_id",
        "log_date",
        "created_at",
        F.to_json(F.struct(*input_cols), {"ignoreNullFields": "true"}).alias(
            "input_json"
        ),
        sum_columns(flag(col.isNotNull()) for col in input_cols).alias("input_fields"),
        F.col("score").alias("predicted_score"),
        F.col("inference_ms").alias("inference_time_ms"),
        "model_version",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_predictions = feeds.deduplicate_across_batches(
            batch_df, store, batch_id, "prediction_id"
        )
        store.add(batch_id, new_predictions.hint("rebalance", "log_date"))

    feeds.for_each_batch(predictions, process_batch, output, "prediction_store")
    return store.read()


def _parse_log_tables(lines: DataFrame) -> dict[str, DataFrame]:
    source_cols = ["file_id", "file_name", "line_no", "kind"]
    predictions = logs.parse_predictions(
        lines.filter(F.col("kind") == "predictions").select(*source_cols, "line")
    )
    requests = logs.parse_requests(
        lines.filter(F.col("kind") == "requests").select(*source_cols, "line")
    )
    rejected_dfs = [
        df.filter("rejected").select(*source_cols, "rejected_line")
        for df in (predictions, requests)
    ]
    return {
        "predictions": predictions.filter("NOT rejected").drop(
            "rejected", "rejected_line"
        ),
        "api_metrics": requests.filter("NOT rejected").drop(
            "rejected", "rejected_line"
        ),
        "rejected_lines": rejected_dfs[0].union(rejected_dfs[1]),
    }


def _merge_line_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_id").agg(F.max("lines").alias("lines"))


def _append_by_date(parsed_df: DataFrame, output: JobOutput, name: str) -> DataFrame:
    """Write parsed lines to Spark's exactly-once file sink, report the rejected count, and return the accepted rows."""
    spark, path = output.spark, output.path(name)
    dated_df = parsed_df.withColumn("log_date", utc_date("created_at"))
    writer = (
        dated_df.writeStream.format("parquet")
        .partitionBy("rejected", "log_date")
        .option("path", path)
    )
    feeds.process_available_data(writer, output, name)
    stored_df = spark.read.schema(dated_df.schema).parquet(
        *([path] if storage.exists(spark, path) else [])
    )
    output.record(name, {"n_rejected_lines": stored_df.filter("rejected").count()})
    return stored_df.filter("NOT rejected")
