from collections import Counter

import pytest
from pyspark.sql import functions as F

from replycast.operators import joins
from replycast.plans import features, profiling
from replycast.sources.tables import create_local_dataframe
from tests.support import assert_matches_sql


@pytest.fixture
def nothing_is_small(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, nothing_is_small, how
):
    skewed_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 200, 0).when(F.col("id") < 290, F.col("id") % 40)
    )
    lookup_df = create_local_dataframe(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    joined_df = joins.salted_join(
        skewed_df,
        lookup_df,
        joins.find_skewed_keys(skewed_df.select("key")),
        ["id"],
        how,
    )
    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in joined_rows) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 4


@pytest.mark.parametrize("n_left, n_right", [(2, 600), (600, 2), (40, 40)])
def test_grid_join_splits_hot_key_when_either_side_is_skewed(
    spark, monkeypatch, n_left, n_right
):
    monkeypatch.setattr(joins, "MIN_CELL_PAIRS", 50)
    left_df, right_df = (
        spark.range(size + 5).select(
            F.greatest(F.col("id") - size, F.lit(0)).alias("key"),
            F.col("id").alias(name),
        )
        for name, size in (("a", n_left), ("b", n_right))
    )
    joined_rows = (
        joins.grid_join(left_df, right_df, ["key"], "a", "b")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in joined_rows) == Counter(
        left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


def test_fits_broadcast_measures_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(
        create_local_dataframe(spark, [["x"]] * 10, "text string")
    )
    assert not joins.fits_broadcast(
        create_local_dataframe(spark, [["x" * 2000]], "text string")
    )


@pytest.mark.parametrize(
    "job", [features.target_encode_leads, profiling.rank_correlation_pairs]
)
def test_jobs_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, tiny, nothing_is_small, job
):
    assert_matches_sql(job, job(spark, tiny), tiny)
