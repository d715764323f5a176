"""Readers for raw text files, which arrive either in a folder or as rows of the ``landing_files`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.functions.text import has_content
from replycast.sources import storage
from replycast.sources.growing_files import tail_lines
from replycast.sources.tables import read_table, stream_table


def read_landed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the id, name, arrival time and full ``body`` of the landed files of the given kind."""
    return _filter_landed_files(read_table(spark, data_dir, "landing_files"), kind)


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its file's id, name and arrival time, and its ``order`` in that file."""
    order = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("order")
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    return spark.read.text(folder, lineSep="\n").select(
        *_source_file_columns(), landed_at, order, F.col("value").alias("line")
    )


def read_lines(
    spark: SparkSession, data_dir: str, kind: str, folder: str | None = None
) -> DataFrame:
    """Read ``file_id``, ``file_name`` and each non-blank ``line`` from ``folder`` if given, or else the landing table.

    A missing folder yields an empty DataFrame.
    """
    if folder:
        return _select_nonblank_lines(
            spark.read.text([folder] if storage.exists(spark, folder) else [])
        )
    return _explode_body_lines(
        _filter_landed_files(
            read_table(spark, data_dir, "landing_files", spread_by="file_id"), kind
        )
    ).drop("line_no")


def stream_lines(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    folder: str | None = None,
    finished_files: bool = False,
) -> DataFrame:
    """Like ``read_lines``, but as a stream that tails files. With ``finished_files``, each file is read only once."""
    if folder and finished_files:
        return _select_nonblank_lines(spark.readStream.text(f"{folder}/*"))
    if folder:
        return (
            tail_lines(spark, folder, unended_objects=True)
            .filter(has_content("line"))
            .drop("line_end")
        )
    lines = _explode_body_lines(
        _filter_landed_files(stream_table(spark, data_dir, "landing_files"), kind)
    )
    # Range partitioning spreads the parsing of one huge file over many tasks and keeps lines of the same day together.
    return lines.repartitionByRange("file_id", "line_no").drop("line_no")


def _source_file_columns() -> list[Column]:
    return [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name"),
    ]


def _filter_landed_files(landing_files: DataFrame, kind: str) -> DataFrame:
    return landing_files.filter(F.col("kind") == kind).select(
        "file_id", "file_name", "landed_at", "body"
    )


def _select_nonblank_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(*_source_file_columns(), F.col("value").alias("line")).filter(
        has_content("line")
    )


def _explode_body_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "file_id",
        "file_name",
        F.posexplode(F.split("body", "\n")).alias("line_no", "line"),
    )
    return lines.filter(has_content("line"))
