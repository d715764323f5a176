from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from replycast.sources import storage
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import collect_at_most, create_local_dataframe


@pytest.fixture
def output(spark, output_dir) -> JobOutput:
    return JobOutput(spark, output_dir)


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = output.table("numbers")
    table.publish(spark.range(3))
    with pytest.raises(PySparkException):
        table.publish(spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()))
    assert (table.version(), table.read().count()) == (1, 3)
    table.publish(spark.range(7))
    assert (
        table.version(),
        table.read().count(),
        spark.read.parquet(table.folder(1)).count(),
    ) == (2, 7, 3)


def test_reading_unpublished_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.table("absent").read()


def test_replays_and_compaction_do_not_change_an_incremental_table(spark, output):
    schema = "key string, n bigint"
    table = output.incremental(
        "counts",
        schema,
        merge=lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_every=2,
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.add(
            batch_id, create_local_dataframe(spark, [("all", 10**batch_id)], schema)
        )
    assert table.read().collect() == [("all", 11111)]
    assert table.read(before=3).collect() == [("all", 111)]
    assert len(table.read().inputFiles()) < len(table.read(before=3).inputFiles()) + 2


def test_log_is_read_from_compacted_segments(spark, output):
    log = output.incremental("log", "id bigint", order_by=["id"], compact_every=2)
    for batch_id in range(13):
        log.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert sorted(row.id for row in log.read().collect()) == list(range(13))
    assert sorted(row.id for row in log.read(before=7).collect()) == list(range(7))
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 3


def test_reads_latest_report(output):
    output.record("load", {"n_rows": 1})
    output.record("load", {"n_rows": 2})
    assert output.report("load")["n_rows"] == 2


def test_outputs_default_to_the_shared_folder(spark):
    assert JobOutput(spark, None).folder.startswith(storage.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(fake_spark)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")
