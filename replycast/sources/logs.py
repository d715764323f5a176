"""Parsing and formatting for the scoring service's JSON Lines prediction and HTTP request logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import LEAD_TYPES
from replycast.functions.json_values import parse_json_document, record, cast_json_value
from replycast.functions.numbers import finite, flag, sum_columns
from replycast.functions.times import parse_iso_timestamp
from replycast.sources.raw_files import read_lines
from replycast.sources.storage import checkpointed
from replycast.sources.tables import read_table

PREDICTION_LINE_SCHEMA = {
    "timestamp": "string",
    "score": "double",
    "label": "string",
    "inference_ms": "double",
    "model_version": "string",
}

# Request logs have two schemas: one with endpoint and response_ms, the other with path and response_time_ms.
REQUEST_LINE_SCHEMA = {
    "timestamp": "string",
    "method": "string",
    "status_code": "int",
    "endpoint": "string",
    "response_ms": "double",
    "path": "string",
    "response_time_ms": "double",
}


def parse_predictions(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed row with its 19 input lead fields. ``rejected`` is set if it is not a JSON object."""
    parsed = _parse_json_lines(lines, PREDICTION_LINE_SCHEMA, "input").withColumn(
        "input", record(F.col("entry.input"), LEAD_TYPES)
    )
    return parsed.select(
        *lines.drop("line").columns,
        "rejected",
        "rejected_line",
        parse_iso_timestamp(F.col("timestamp")).alias("created_at"),
        "score",
        F.col("label").alias("predicted_label"),
        "inference_ms",
        "model_version",
        *_typed_struct_fields("input", LEAD_TYPES),
    ).withColumn(
        "input_fields",
        sum_columns(flag(F.col(name).isNotNull()) for name in LEAD_TYPES),
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each line, in either request schema, into a typed row. ``rejected`` is set if it is not a JSON object."""
    return _parse_json_lines(lines, REQUEST_LINE_SCHEMA).select(
        *lines.drop("line").columns,
        "rejected",
        "rejected_line",
        parse_iso_timestamp(F.col("timestamp")).alias("created_at"),
        F.col("method").alias("http_method"),
        F.coalesce("endpoint", "path").alias("endpoint"),
        "status_code",
        F.coalesce("response_ms", "response_time_ms").alias("response_ms"),
    )


def read_predictions(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Read the ``prediction_logs`` table, or map the JSON Lines log in ``log_dir`` to its schema, without lead IDs."""
    if not log_dir:
        return read_table(spark, data_dir, "prediction_logs")
    derived_columns = {
        "prediction_id": F.monotonically_increasing_id(),
        "input_features": F.struct(*LEAD_TYPES),
    }
    parsed = parse_predictions(read_lines(spark, data_dir, "predictions", log_dir))
    return checkpointed(parsed.withColumns(derived_columns).drop(*LEAD_TYPES)).filter(
        "NOT rejected"
    )


def json_safe_lead_fields(prefix: str = "") -> dict[str, Column]:
    """Return JSON-safe lead columns. NaN and infinite values become null, so they are omitted on write."""
    return {
        name: (finite if data_type == "double" else F.col)(prefix + name)
        for name, data_type in LEAD_TYPES.items()
    }


def to_prediction_log_entries(scored: DataFrame) -> DataFrame:
    """Convert scored leads to the prediction log schema for writing as JSON Lines."""
    return scored.select(
        F.current_timestamp().alias("timestamp"),
        F.struct(
            *[value.alias(name) for name, value in json_safe_lead_fields().items()]
        ).alias("input"),
        "score",
        F.col("predicted_label").alias("label"),
        "inference_ms",
        "model_version",
    )


def _parse_json_lines(
    lines: DataFrame, schema: dict[str, str], *nested_fields: str
) -> DataFrame:
    return (
        lines.withColumn(
            "entry",
            record(
                parse_json_document(lines.sparkSession, F.col("line")),
                [*schema, *nested_fields],
            ),
        )
        .withColumn("rejected", F.col("entry").isNull())
        .withColumn("rejected_line", F.when(F.col("rejected"), F.col("line")))
        .select("*", *_typed_struct_fields("entry", schema))
    )


def _typed_struct_fields(struct_column: str, schema: dict[str, str]) -> list[Column]:
    return [
        cast_json_value(F.col(f"{struct_column}.{key}"), data_type).alias(key)
        for key, data_type in schema.items()
    ]
