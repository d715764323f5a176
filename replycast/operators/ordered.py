"""Skew-tolerant running totals, row numbers and exact percentiles.

A standard window sends each group to a single task. Here rows are range-partitioned into partitions of similar size,
so a large group spans many of them. Windows run within each partition and are combined with offsets aggregated from
the group's other partitions. Only the first and last group in a partition can cross its boundaries, so the broadcast
offset table has at most two rows per partition.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.sources.storage import checkpointed

SortOrder = Sequence[Column | str]


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` (cumulative sum including the current row) and ``total_<column>`` (group total).

    Rows that tie in ``order`` share a partition, so pre-aggregate ties or add an ID as a tiebreaker to avoid skew.
    """
    return _with_running_aggregates(
        rows,
        keys,
        order,
        columns,
        F.sum,
        lambda local_sum, offset: local_sum + coalesce_zero(offset),
    )


def with_running_minima(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    slice_if: Column | None = None,
) -> DataFrame:
    """Add ``running_<column>``, the smallest non-null value up to and including each row.

    The range-partitioned path takes several shuffles. If given, ``slice_if`` limits it to matching groups, and the
    rest use a standard window. It must be a predicate on the keys that never evaluates to null.
    """
    if slice_if is None:
        return _with_running_aggregates(
            rows, keys, order, columns, F.min, F.least
        ).drop(*[f"total_{name}" for name in columns])
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_skewed = rows.filter(~slice_if).withColumns(
        {f"running_{name}": F.min(name).over(window) for name in columns}
    )
    return non_skewed.unionByName(
        with_running_minima(rows.filter(slice_if), keys, order, columns)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    numbered = with_running_totals(
        rows.withColumn("_row", F.lit(1)), keys, order, ["_row"]
    )
    return numbered.select(*rows.columns, F.col("running__row").alias("place"))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, size: int
) -> DataFrame:
    """Return the first ``size`` rows of each group, with their row number in ``place``."""
    # Up to this threshold, Spark also applies the group limit before the shuffle, so tasks shuffle only their top rows.
    if size <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(rows, keys, order)
    return ranked.filter(F.col("place") <= size).withColumn(
        "place", F.col("place").cast("int")
    )


def latest(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``. Uses partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_rows = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return latest_rows.select(*keys, "_row.*").select(*rows.columns)


def describe_counts(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group summary statistics from a frequency table where ``n`` is the count of each ``value``.

    Returns ``n``, ``mean``, ``min``, ``max`` and the named percentiles, which are exact and linearly interpolated.
    Null values are ignored, and groups with only nulls are omitted.
    """
    value = F.col("value")
    cumulative = with_running_totals(
        counts.filter(value.isNotNull()).select(*keys, "value", "n"),
        keys,
        ["value"],
        ["n"],
    )

    def compute_percentile(quantile: float) -> Column:
        position = (F.col("total_n") - 1) * quantile
        lower = F.min(F.when(F.col("running_n") > F.floor(position), value))
        upper = F.min(F.when(F.col("running_n") > F.ceil(position), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum(value * F.col("n")) / F.sum("n")).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *[
            compute_percentile(quantile).alias(name)
            for name, quantile in percentiles.items()
        ],
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so that both passes below see the same partitions.
    partitioned = checkpointed(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running = {name: agg_func(name).over(running_window) for name in columns}
    totals = {name: agg_func(name).over(full_window) for name in columns}

    if partitioned.rdd.getNumPartitions() > 1:
        join_key = F.struct("_slice", *keys)
        partitioned = partitioned.join(
            F.broadcast(
                _compute_partition_offsets(partitioned, keys, columns, agg_func)
            ),
            join_key == F.col("_piece"),
            "left",
        )
        running = {
            name: merge_func(running[name], F.col(f"_earlier_{name}"))
            for name in columns
        }
        totals = {name: F.coalesce(f"_whole_{name}", totals[name]) for name in columns}

    return partitioned.select(
        *rows.columns,
        *[running[name].alias(f"running_{name}") for name in columns],
        *[totals[name].alias(f"total_{name}") for name in columns],
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """For each partition of a multi-partition group, aggregate over its preceding partitions and the whole group."""
    partial_aggs = partitioned.groupBy("_slice", *keys).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_aggs.select(
        F.struct("_slice", *keys).alias("_piece"),
        F.count("*").over(full_window).alias("_pieces"),
        *[
            agg_func(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in columns
        ],
        *[agg_func(name).over(full_window).alias(f"_whole_{name}") for name in columns],
    ).filter(F.col("_pieces") > 1)
