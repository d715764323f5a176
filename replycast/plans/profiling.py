"""Data profiling jobs for exploratory analysis before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from replycast.operators import correlation, profiling
from replycast.operators.columns import columns_per_type
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table

KEY_COLUMNS = (
    "industry",
    "jobtitle",
    "companysize",
    "companylocation",
    "laststate",
    "status",
)
LIST_COLUMNS = ("skills", "languages", "companyspecialties")
HIGH_CORRELATION = 0.8


def column_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile export columns to find those too sparse or too close to constant to use as features."""
    output = JobOutput(spark, output_dir)
    contacts = read_table(spark, data_dir, "campaign_contacts")
    profile = output.publish("column_quality", profiling.quality_profile(contacts))
    summary = profiling.quality_summary(profile).first().asDict()
    output.record(
        "column_quality", {**summary, "columns_per_type": columns_per_type(contacts)}
    )
    return profile.drop("n_rows")


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of each logged input feature in one pass, shuffling only fixed-size sketches."""
    return profiling.sketch_profile(
        read_table(spark, data_dir, "prediction_logs").select("input_features.*")
    )


def value_frequencies(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Rank the values of categorical export columns by frequency."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    return profiling.frequencies(contacts, columns).withColumnRenamed(
        "value", "category"
    )


def list_value_frequencies(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = LIST_COLUMNS,
    separator: str = ",",
) -> DataFrame:
    """Rank the individual entries of list-valued export columns, such as skills, by frequency."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    return profiling.frequencies(contacts, columns, separator).withColumnRenamed(
        "value", "entry"
    )


def engagement_rate_by_category(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*CATEGORICAL_FIELDS, "jobtitle"),
) -> DataFrame:
    """Compute the reply rate per category in the training set to show which lead segments respond."""
    return profiling.rates_by_category(
        read_table(spark, data_dir, "training_leads"), columns
    )


def correlated_feature_pruning(
    spark: SparkSession,
    data_dir: str,
    threshold: float = HIGH_CORRELATION,
    protected: Sequence[str] = (),
    method: str = "pearson",
) -> DataFrame:
    """Suggest which numeric field to drop from each highly correlated pair, always keeping ``protected`` fields."""
    leads = read_table(spark, data_dir, "training_leads")
    return correlation.prune_correlated(
        leads, NUMERIC_FIELDS, threshold, protected, method
    )


def rank_correlation_pairs(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Compute the Spearman correlation, which is robust to outliers, for each pair of numeric fields."""
    pairs = correlation.spearman_pairs(
        read_table(spark, data_dir, "training_leads"), NUMERIC_FIELDS
    )
    is_high = F.coalesce(F.abs("rank_corr") >= threshold, F.lit(False))
    return pairs.withColumnRenamed("correlation", "rank_corr").withColumn(
        "is_high", is_high
    )


def feature_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each candidate feature column is dropped, kept as numeric, one-hot encoded or target encoded."""
    contacts = read_table(spark, data_dir, "campaign_contacts")
    candidate_columns = [
        name
        for name, dtype in contacts.dtypes
        if dtype == "string" or name in NUMERIC_FIELDS
    ]
    return profiling.cleanup_plan(contacts.select(*candidate_columns))


def training_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the training set is ready for training, and compute balanced class weights."""
    return profiling.readiness(
        read_table(spark, data_dir, "training_leads"),
        NUMERIC_FIELDS,
        CATEGORICAL_FIELDS,
    )
