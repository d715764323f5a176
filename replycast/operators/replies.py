"""Parse LLM replies and join the answers back to their contacts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.json_values import (
    elements,
    get_json_field,
    members,
    parse_json_document,
    cast_json_value,
)
from replycast.functions.numbers import coalesce_zero
from replycast.operators.joins import build_skewed_partition_filter
from replycast.operators.ordered import latest
from replycast.operators.prompts import BATCH_SIZE, TASKS, EnrichmentTask

RECORD_KEY = ["export_id", "row_no"]
ITEM_ORDER = ["call_id", "place"]

# Replies and contacts are joined on row-number buckets, sized so that most batches fall within a single bucket.
BUCKET_KEY = ["export_id", "_section"]
ROWS_PER_BUCKET = 10 * BATCH_SIZE
# Target contact and call rows per partition. AQE would size partitions by the raw replies, which expand when parsed.
ROWS_PER_PARTITION = 50_000


def with_reply_items(calls: DataFrame) -> DataFrame:
    """Add ``is_json`` and ``items``, the array parsed from each reply (null if there is none).

    Use the top-level array, else the ``results`` field, else the first field. An empty object yields an empty array.
    """
    entries = F.col("entries")
    key = F.when(F.map_contains_key(entries, "results"), "results").otherwise(
        F.get(F.json_object_keys("reply"), 0)
    )
    items = (
        F.when(entries.isNull(), elements(F.col("document")))
        .when(F.size(entries) == 0, F.array().cast("array<variant>"))
        .otherwise(elements(F.try_element_at(entries, key)))
    )
    return (
        calls.withColumn(
            "document", parse_json_document(calls.sparkSession, F.col("reply"))
        )
        .withColumn("entries", members(F.col("document")))
        .select(
            *calls.columns,
            F.col("document").isNotNull().alias("is_json"),
            items.alias("items"),
        )
    )


def explode_reply_items(calls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per reply ``item`` with a valid batch index, adding ``row_no`` and array position ``place``."""
    indexed_items = F.transform(
        "items",
        lambda item, pos: F.struct(
            item.alias("item"), pos.alias("place"), _item_index(item).alias("index")
        ),
    )
    return (
        with_reply_items(calls)
        .select(
            "call_id",
            "export_id",
            "task",
            "batch_start",
            "batch_size",
            *extra_columns,
            F.inline(indexed_items),
        )
        .filter((F.col("index") >= 0) & (F.col("index") < F.col("batch_size")))
        .withColumn("row_no", F.try_add("batch_start", "index"))
    )


def enrich_contacts(
    contacts: DataFrame, calls: DataFrame, tasks: Mapping[str, EnrichmentTask] = TASKS
) -> DataFrame:
    """Add each task's answer as ``<task>`` and its source reply item as ``<task>_raw``.

    The latest item for each record and task is used, even if it contains no valid answer.
    """
    parallelism = contacts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        3 * parallelism, (contacts.count() + calls.count()) // ROWS_PER_PARTITION
    )
    latest_items = (
        _partition_reply_items(calls, num_partitions)
        .groupBy(*BUCKET_KEY, "row_no")
        .agg(
            *[
                F.max_by(
                    "item", F.when(F.col("task") == name, F.struct(*ITEM_ORDER))
                ).alias(name)
                for name in tasks
            ]
        )
    )
    answers = latest_items.select(
        *BUCKET_KEY,
        "row_no",
        *[
            cast_json_value(
                get_json_field(F.col(name), task.reply_key),
                task.data_type,
                quoted_numbers=True,
            ).alias(name)
            for name, task in tasks.items()
        ],
        *[F.to_json(name).alias(f"{name}_raw") for name in tasks],
    )
    records = _repartition_by_bucket(contacts, num_partitions)
    # Match row_no with a range predicate: a third equi-join key would make Spark reshuffle both sides.
    join_condition = [
        *[records[key] == answers[key] for key in BUCKET_KEY],
        records.row_no.between(answers.row_no, answers.row_no),
    ]
    answer_columns = answers.drop(*BUCKET_KEY, "row_no").columns
    return _left_merge_join(records, answers, join_condition).select(
        *[records[name] for name in contacts.columns], *answer_columns
    )


def backlog(
    contacts: DataFrame, calls: DataFrame, tasks: Mapping[str, EnrichmentTask] = TASKS
) -> DataFrame:
    """Return one row per contact and unanswered ``task``, with ``n_attempts`` and a ``reason``."""
    sent_indices = F.when(
        F.col("batch_size") > 0, F.sequence(F.lit(0), F.col("batch_size") - 1)
    )
    attempts = (
        with_reply_items(calls)
        .withColumn("answered", F.transform("items", _item_index))
        .select(
            "export_id",
            "task",
            "batch_start",
            "answered",
            F.explode(sent_indices).alias("index"),
        )
        .withColumn("row_no", F.try_add("batch_start", "index"))
        .withColumn("is_answered", F.array_contains("answered", F.col("index")))
    )
    attempt_counts = attempts.groupBy(*RECORD_KEY).agg(
        *[
            F.count_if(F.col("task") == name).alias(f"{name}_attempts")
            for name in tasks
        ],
        *[
            F.count_if((F.col("task") == name) & F.col("is_answered")).alias(
                f"{name}_answers"
            )
            for name in tasks
        ],
    )
    task_structs = [
        F.struct(
            F.lit(name).alias("task"),
            coalesce_zero(f"{name}_attempts").alias("n_attempts"),
            coalesce_zero(f"{name}_answers").alias("n_answers"),
        )
        for name in tasks
    ]
    return (
        _left_merge_join(contacts, attempt_counts)
        .select(*contacts.columns, F.inline(F.array(*task_structs)))
        .filter(F.col("n_answers") == 0)
        .withColumn(
            "reason",
            F.when(F.col("n_attempts") == 0, "never_sent").otherwise("no_answer"),
        )
        .drop("n_answers")
    )


def _partition_reply_items(calls: DataFrame, num_partitions: int) -> DataFrame:
    """Return candidate reply items, co-partitioned with the contacts from ``_repartition_by_bucket``.

    Raw replies are much smaller than parsed items, so they are shuffled before parsing. Batches that span buckets
    or would skew a partition are instead parsed first and deduplicated to the latest item per record and task.
    """
    bucket = _section("batch_start")
    columns = [*RECORD_KEY, "task", *ITEM_ORDER, "item"]
    fits_in_bucket = F.col("batch_size") <= ROWS_PER_BUCKET - F.pmod(
        "batch_start", ROWS_PER_BUCKET
    )
    shuffle_raw = fits_in_bucket & ~build_skewed_partition_filter(
        calls, ["export_id", bucket], num_partitions
    )

    raw_replies = (
        calls.filter(shuffle_raw)
        .repartition(num_partitions, "export_id", bucket)
        .withColumn("_section", bucket)
    )
    parsed_items = latest(
        explode_reply_items(calls.filter(~shuffle_raw)).select(*columns),
        [*RECORD_KEY, "task"],
        ITEM_ORDER,
    )
    return (
        explode_reply_items(raw_replies, "_section")
        .select(*columns, "_section")
        .unionByName(_repartition_by_bucket(parsed_items, num_partitions))
    )


def _repartition_by_bucket(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.withColumn("_section", _section("row_no")).repartition(
        num_partitions, *BUCKET_KEY
    )


def _section(row_no_column: str) -> Column:
    return F.floor(F.col(row_no_column) / ROWS_PER_BUCKET)


def _left_merge_join(
    contacts: DataFrame,
    reply_data: DataFrame,
    on: list[str] | list[Column] = RECORD_KEY,
) -> DataFrame:
    # Force a sort-merge join: Spark estimates exploded replies from their compressed size and may broadcast too much.
    return contacts.join(reply_data.hint("merge"), on, "left")


def _item_index(item: Column) -> Column:
    """Return the index, within its batch, of the record that a reply item refers to."""
    return cast_json_value(get_json_field(item, "index"), "int")
