"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replycast.functions.times import utc_date
from replycast.operators.columns import add_missing_lead_fields

# Split a large backlog into micro-batches of this size, so that an interruption loses only the current batch's work.
MAX_BATCH_BYTES = 256 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table. For costly per-row work, ``spread_by`` repartitions it if it has fewer partitions than cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, spread_by)
        if spread_by and df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_leads(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table of leads with ``read_table``, adding missing lead fields as null columns."""
    return add_missing_lead_fields(read_table(spark, data_dir, name, spread_by))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # A plain path would have to be a folder; a glob may match a single file as well.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_table_with_log_date(
    spark: SparkSession, data_dir: str, name: str, timestamp_col: str = "created_at"
) -> DataFrame:
    """Stream a table with ``stream_table``, adding the UTC ``log_date`` of each row."""
    return stream_table(spark, data_dir, name).withColumn(
        "log_date", utc_date(timestamp_col)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows. Spark can size it exactly and read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as fitted state, to the driver. Raise if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows
