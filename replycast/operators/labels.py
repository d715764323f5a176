"""Derive training labels for exported contacts and maintain the training set of labelled leads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.fields import DONE_STATUS, LEAD_FIELDS, REPLY_STATES
from replycast.functions.numbers import first_match, divide_or_zero
from replycast.operators.columns import replace_nan_with_null
from replycast.operators.ordered import latest


def engagement_label() -> Column:
    """Return 1 if the contact replied, 0 if their sequence ended without a reply, or null if the outcome is pending."""
    return F.when(F.col("laststate").isin(*REPLY_STATES), 1).when(
        F.col("status") == DONE_STATUS, 0
    )


def labelled(contacts: DataFrame) -> DataFrame:
    """Add the ``engaged`` label and keep only contacts with a known outcome."""
    return contacts.withColumn("engaged", engagement_label()).filter(
        F.col("engaged").isNotNull()
    )


def summarize_labels(contacts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count positive, negative and unlabelled contacts, and compute class balance metrics."""
    return contacts.groupBy(*keys).agg(
        *[metric.alias(name) for name, metric in label_metrics().items()]
    )


def label_metrics() -> dict[str, Column]:
    label = engagement_label()
    n_positive = F.count_if(label == 1)
    n_negative = F.count_if(label == 0)
    return {
        "n_records": F.count("*"),
        "n_positive": n_positive,
        "n_negative": n_negative,
        "n_filtered": F.count_if(label.isNull()),
        "positive_rate": F.try_divide(n_positive, n_positive + n_negative),
        "imbalance_ratio": divide_or_zero(n_positive, n_negative),
    }


def to_training_set(leads: DataFrame) -> DataFrame:
    """Add null lineage columns to labelled leads to match the schema used by ``upsert_labelled_contacts``."""
    lineage_cols = {
        "exported_at": F.lit(None).cast("timestamp"),
        "record_id": F.lit(None).cast("bigint"),
    }
    return leads.withColumns(lineage_cols)


def upsert_labelled_contacts(training_set: DataFrame, contacts: DataFrame) -> DataFrame:
    """Upsert labelled contacts into the training set by ``lead_id``, recording each lead's ``merge_action``.

    Each row stores its source export time and record ID, and is only replaced by a later record. Merging exports
    is therefore idempotent and order-independent.
    """
    record = F.struct(*LEAD_FIELDS, "engaged", "exported_at", "record_id")
    existing_df = training_set.select("lead_id", record.alias("old"))
    updates_df = latest(
        contacts.select("lead_id", record.alias("new")),
        ["lead_id"],
        ["new.exported_at", "new.record_id"],
    )
    is_up_to_date = F.struct("old.exported_at", "old.record_id") >= F.struct(
        "new.exported_at", "new.record_id"
    )
    action = first_match(
        {"inserted": F.col("old").isNull(), "kept": F.col("new").isNull()}, "updated"
    )
    merged_df = existing_df.join(updates_df, "lead_id", "full").select(
        "lead_id",
        F.when(is_up_to_date, F.col("old")).otherwise(F.col("new")).alias("row"),
        action.alias("merge_action"),
    )
    return replace_nan_with_null(merged_df.select("lead_id", "row.*", "merge_action"))
