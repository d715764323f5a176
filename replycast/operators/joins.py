"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero, sum_columns
from replycast.sources.storage import checkpointed

BROADCAST_BYTES = 64 * 2**20
MIN_PIECE_ROWS = 100_000
MIN_CELL_PAIRS = 1_000_000
MAX_PIECES = 10_000
# A shuffle partition is skewed when its row count exceeds this multiple of the mean.
CROWDING_FACTOR = 2


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Assumes string, binary and fixed-width columns only."""
    byte_lengths = [
        coalesce_zero(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum_columns(
        [F.lit(8 * (len(table.columns) + 2)).cast("long"), *byte_lengths]
    )
    return table.agg(coalesce_zero(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table and broadcast it if it fits. Otherwise hint a merge join so Spark splits skewed partitions."""
    table = checkpointed(table)
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def build_skewed_partition_filter(
    df: DataFrame, keys: Sequence[Column | str], partitions: int | None = None
) -> Column:
    """Count rows per partition for a shuffle on ``keys``, and return a predicate matching the skewed partitions."""
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = F.pmod(F.hash(*keys), partitions)
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = CROWDING_FACTOR * sum(partition_sizes.values()) / partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > skew_threshold]
    )


def find_skewed_keys(keys: DataFrame) -> DataFrame:
    """Return the keys with too many rows for one task, with their salt bucket count in ``_pieces``.

    The target bucket size is at least ``1 / MAX_PIECES`` of all rows, so there are at most ``MAX_PIECES`` skewed keys.
    """
    rows_per_bucket = max(MIN_PIECE_ROWS, keys.count() / MAX_PIECES)
    bucket_counts = keys.groupBy(*keys.columns).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_pieces")
    )
    return checkpointed(bucket_counts.filter(F.col("_pieces") > 1))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    skewed_keys: DataFrame,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a salted inner or left shuffle join on the key columns of ``skewed_keys``.

    Rows of ``df`` with a skewed key are assigned to salt buckets by a hash of ``spread_by``, and the matching rows
    in ``other`` are replicated to every bucket.
    """
    join_keys = skewed_keys.drop("_pieces").columns
    n_buckets = F.coalesce("_pieces", F.lit(1))
    left, right = (
        side.join(F.broadcast(skewed_keys), join_keys, "left") for side in (df, other)
    )
    left = left.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_buckets)).drop(
        "_pieces"
    )
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("_pieces")
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform an inner join that splits each skewed key's row pairs across a grid, handling skew on either side.

    A cell holds roughly ``1 / MAX_PIECES`` of all pairs or more, so there are at most ``MAX_PIECES`` skewed keys.
    """
    keys_df = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    count_exprs = [
        (F.count_if("is_left") + 1.0).alias("n"),
        (F.count_if(~F.col("is_left")) + 1.0).alias("m"),
    ]
    n_pairs = F.col("n") * F.col("m")
    skewed_keys = checkpointed(
        keys_df.groupBy(*keys).agg(*count_exprs).filter(n_pairs > MIN_CELL_PAIRS)
    )
    n_cells = F.ceil(
        n_pairs
        / max(
            MIN_CELL_PAIRS,
            skewed_keys.agg(coalesce_zero(F.sum(n_pairs))).first()[0] / MAX_PIECES,
        )
    )
    n_grid_rows = F.least(F.ceil(F.sqrt(n_cells * F.col("n") / F.col("m"))), n_cells)
    grid_sizes = skewed_keys.filter(n_cells > 1).select(
        *keys,
        n_grid_rows.alias("_rows"),
        F.ceil(n_cells / n_grid_rows).alias("_columns"),
    )
    # Use a fixed partition count, because AQE would coalesce partitions by input size rather than join output size.
    cell_keys = [*keys, "_row", "_column"]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_side(df: DataFrame, id_col: str, axis: str, other: str) -> DataFrame:
        axis_size, other_size = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (axis, other)
        )
        salted_df = df.join(F.broadcast(grid_sizes), list(keys), "left").withColumn(
            axis, F.pmod(F.xxhash64(id_col), axis_size)
        )
        replicated_df = salted_df.select(
            *df.columns,
            axis,
            F.explode(F.sequence(F.lit(0), other_size - 1)).alias(other),
        )
        return replicated_df.repartition(partitions, *cell_keys)

    joined_df = salt_side(left, left_id, "_row", "_column").join(
        salt_side(right, right_id, "_column", "_row").hint("merge"), cell_keys
    )
    return joined_df.drop("_row", "_column")
