"""Data preparation jobs that build a clean, labelled training set from campaign exports.

When given ``enrichment_dir``, a job reads the enrichment call log from that directory instead of ``enrichment_calls``.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import LEAD_FIELDS, COLUMN_ALIASES
from replycast.operators import columns, labels, outcomes, privacy, profiling, replies
from replycast.operators.enricher import read_call_log
from replycast.operators.prompts import TASKS
from replycast.policy import OUTCOME_HORIZON_DAYS
from replycast.session import bloom_filtered_joins, run_concurrently
from replycast.sources.exports import (
    CONTACT_SCHEMA,
    EXPORT_SCHEMA,
    quarantine_malformed,
    read_exports,
)
from replycast.sources.outputs import JobOutput
from replycast.sources.storage import exists
from replycast.sources.tables import read_table, create_local_dataframe

MERGE_ACTIONS = ("inserted", "updated", "kept")


def campaign_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load CSV exports into one typed contact table, regardless of column order, case or which columns are present.

    Files are read from ``export_dir`` if given, otherwise from the landing table. Records that do not match their
    header are quarantined with a reference to their source file.
    """
    output = JobOutput(spark, output_dir)
    records, quarantine_counts = quarantine_malformed(
        read_exports(spark, data_dir, export_dir), output
    )
    valid_records = records.select("file_id", *EXPORT_SCHEMA)
    contacts, load_counts = output.publish_measured(
        "contacts", valid_records, n_rows=F.count("*")
    )
    output.record(
        "load", {**load_counts, **quarantine_counts, "n_columns": len(contacts.columns)}
    )
    return contacts


def campaign_contacts_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Build the ``campaign_contacts`` table, the input to enrichment and labelling, from raw CSV exports.

    Record ids are a hash of the file id plus the record number, so they stay stable as files are added. Lead and
    campaign ids hash their natural keys and are consistent across files. Malformed records are quarantined and counted.
    """
    output = JobOutput(spark, output_dir)
    parsed = read_exports(spark, data_dir, export_dir, CONTACT_SCHEMA, COLUMN_ALIASES)
    records, quarantine_counts = quarantine_malformed(parsed, output)
    output.record("load", quarantine_counts)
    fallback_lead_id = F.xxhash64("file_id", "record_no")
    return records.select(
        (F.shiftrightunsigned(F.xxhash64("file_id"), 2) + F.col("record_no")).alias(
            "record_id"
        ),
        F.col("file_id").alias("export_id"),
        F.col("record_no").alias("row_no"),
        F.col("landed_at").alias("exported_at"),
        F.nvl2("contact_ref", F.xxhash64("contact_ref"), fallback_lead_id).alias(
            "lead_id"
        ),
        F.nvl2("campaign_name", F.xxhash64("campaign_name"), F.lit(None)).alias(
            "campaign_id"
        ),
        *CONTACT_SCHEMA,
    ).drop("contact_ref", "campaign_name")


def engagement_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's positive, negative and unlabelled contacts to show how much training data it adds."""
    return labels.summarize_labels(
        read_table(spark, data_dir, "campaign_contacts"), ["export_id"]
    )


def campaign_state_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by campaign state, status and label, including nulls, to help spot misspelt states."""
    contacts = read_table(spark, data_dir, "campaign_contacts").withColumn(
        "engaged", labels.engagement_label()
    )
    return contacts.groupBy("laststate", "status", "engaged").agg(
        F.count("*").alias("n_records")
    )


def labelled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled contacts with PII and tracking columns dropped, for use without enrichment."""
    contacts = columns.standardize_column_names(
        read_table(spark, data_dir, "campaign_contacts")
    )
    return columns.replace_nan_with_null(
        columns.drop_identifying_columns(labels.labelled(contacts))
    )


def prepare_training_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enrichment_dir: str | None = None,
) -> DataFrame:
    """Enrich and label the exported contacts, and save the lead fields without PII.

    Enrichment is expensive to recompute, so all enriched records are also backed up, and the backup is verified.
    """
    output = JobOutput(spark, output_dir)
    contacts = read_table(spark, data_dir, "campaign_contacts")
    enriched = replies.enrich_contacts(
        contacts, read_call_log(spark, data_dir, enrichment_dir)
    )

    def save_clean_table() -> tuple[DataFrame, dict]:
        backup, label_counts = _write_verified_backup(enriched, output)
        clean = labels.labelled(backup).select(
            "record_id", "lead_id", *LEAD_FIELDS, "engaged"
        )
        return (
            output.publish("clean_leads", columns.replace_nan_with_null(clean)),
            label_counts,
        )

    (clean_leads, label_counts), _ = run_concurrently(
        spark,
        [
            save_clean_table,
            lambda: output.publish(
                "column_quality", profiling.quality_profile(contacts)
            ),
        ],
    )
    dropped = columns.dropped_columns(enriched, clean_leads)
    output.record("preparation", {**label_counts, "dropped_columns": dropped})
    return clean_leads


def training_set_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enrichment_dir: str | None = None,
) -> DataFrame:
    """Upsert newly labelled contacts into the stored training set, initially seeded from ``training_leads`` if present."""
    output = JobOutput(spark, output_dir)
    if output.table("training_set").version():
        current = output.table("training_set").read()
    else:
        current = labels.to_training_set(_load_existing_training_leads(spark, data_dir))
    contacts = labels.labelled(read_table(spark, data_dir, "campaign_contacts"))
    merged, counts = output.publish_measured(
        "training_set",
        labels.upsert_labelled_contacts(
            current,
            replies.enrich_contacts(
                contacts, read_call_log(spark, data_dir, enrichment_dir)
            ),
        ),
        **{
            f"n_{action}": F.count_if(F.col("merge_action") == action)
            for action in MERGE_ACTIONS
        },
    )
    output.record("merge", counts)
    return merged.drop("exported_at", "record_id")


def feedback_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = OUTCOME_HORIZON_DAYS,
    combined: bool = False,
) -> DataFrame:
    """Build labelled training rows from production logs, using each lead's earliest input with a known outcome.

    If ``combined`` is set, also include leads from ``training_leads`` that have no production outcome.
    """
    output = JobOutput(spark, output_dir)
    load_table = partial(read_table, spark, data_dir)
    rows, counts = outcomes.build_feedback_rows(
        load_table("prediction_logs"), load_table("outreach_events"), horizon_days
    )
    if combined:
        existing_leads = _load_existing_training_leads(spark, data_dir).select(
            "lead_id", *LEAD_FIELDS, "engaged"
        )
        rows = rows.unionByName(
            existing_leads.join(rows, "lead_id", "left_anti"), allowMissingColumns=True
        )
    with bloom_filtered_joins(spark, counts["n_positive"] + counts["n_negative"]):
        feedback_leads = output.publish(
            "feedback_leads", columns.replace_nan_with_null(rows)
        )
    output.record("feedback", counts)
    return feedback_leads


def pseudonymize_contacts(
    spark: SparkSession, data_dir: str, secret: str, output_dir: str | None = None
) -> DataFrame:
    """Save contacts for long-term retention, replacing names and profile URLs with keyed hashes."""
    output = JobOutput(spark, output_dir)
    contacts = read_table(spark, data_dir, "campaign_contacts")
    pseudonymized = output.publish(
        "pseudonymized_contacts", privacy.pseudonymize(contacts, secret)
    )
    output.record(
        "pseudonymization",
        {"removed_columns": columns.dropped_columns(contacts, pseudonymized)},
    )
    return pseudonymized.select(
        "record_id",
        "lead_id",
        "profile_token",
        "name_token",
        "companyname",
        "jobtitle",
        "laststate",
        "status",
    )


def _load_existing_training_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``training_leads``, or return an empty DataFrame if it does not exist yet (before the first campaign)."""
    if exists(spark, f"{data_dir}/training_leads.parquet"):
        return columns.add_missing_lead_fields(
            read_table(spark, data_dir, "training_leads")
        )
    return columns.add_missing_lead_fields(
        create_local_dataframe(spark, [], "lead_id bigint, engaged int")
    )


def _write_verified_backup(
    enriched: DataFrame, output: JobOutput
) -> tuple[DataFrame, dict]:
    """Write a timestamped backup, verify its non-null count per enrichment task, and return it with its label counts."""
    name = f"backups/enriched_{datetime.now(UTC):%Y%m%d_%H%M%S}"
    count_exprs = {task: F.count(task) for task in TASKS}
    _, metrics = output.publish_measured(
        name, enriched, **count_exprs, **labels.label_metrics()
    )
    expected_counts = {task: metrics.pop(task) for task in TASKS}
    backup = output.table(name).read()
    actual_counts = (
        backup.agg(*[expr.alias(task) for task, expr in count_exprs.items()])
        .first()
        .asDict()
    )
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"The backup holds {actual_counts} answers instead of {expected_counts}."
        )
    return backup, metrics
