"""Feature engineering jobs, one for each step from raw leads to model inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    ONE_HOT_FIELDS,
    TARGET_ENCODED_FIELDS,
)
from replycast.functions import lead_features
from replycast.operators import encoding, validation
from replycast.operators.counting import value_counts
from replycast.operators.feature_space import FeatureSpace
from replycast.policy import DEPLOYED_VERSION
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_leads, read_table


def lead_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate submissions against the service's limits, writing valid and quarantined rows to separate tables."""
    output = JobOutput(spark, output_dir)
    leads = read_leads(spark, data_dir, "incoming_leads")
    valid = output.publish("valid_leads", validation.valid_leads(leads))
    quarantine = output.publish("quarantine", validation.quarantined(leads))
    passed = valid.select(
        "submission_id", F.lit(True).alias("is_valid"), F.lit("").alias("violations")
    )
    return passed.union(quarantine.select("submission_id", F.lit(False), "violations"))


def text_role_features(
    spark: SparkSession, data_dir: str, whole_words: bool = False
) -> DataFrame:
    """Extract profile text features and job title role flags for each submission."""
    leads = read_leads(spark, data_dir, "incoming_leads")
    return _derive_features(
        leads, "submission_id", lead_features.text_features(whole_words)
    )


def company_features(
    spark: SparkSession, data_dir: str, year: int = lead_features.AGE_REFERENCE_YEAR
) -> DataFrame:
    """Derive company size, age, location and industry group features for each training lead."""
    return _derive_features(
        read_leads(spark, data_dir, "training_leads"),
        "lead_id",
        lead_features.company_features(year),
    )


def profile_interaction_features(
    spark: SparkSession, data_dir: str, year: int = lead_features.AGE_REFERENCE_YEAR
) -> DataFrame:
    """Derive profile completeness and role/company interaction features for each training lead."""
    return _derive_features(
        read_leads(spark, data_dir, "training_leads"),
        "lead_id",
        lead_features.interaction_features(year),
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in submissions with training medians (numeric) or 'UNKNOWN' (categorical)."""
    training = read_leads(spark, data_dir, "training_leads")
    medians = encoding.fit_medians(
        value_counts(training, NUMERIC_FIELDS), NUMERIC_FIELDS
    )
    JobOutput(spark, output_dir).record("imputation", {"medians": medians})
    leads = read_leads(spark, data_dir, "incoming_leads").select(
        "submission_id", *NUMERIC_FIELDS, *CATEGORICAL_FIELDS
    )
    return encoding.impute(leads, medians, CATEGORICAL_FIELDS)


def one_hot_encode_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the low-cardinality fields of submissions using the categories seen in training."""
    counts = value_counts(
        read_leads(spark, data_dir, "training_leads"), categorical=ONE_HOT_FIELDS
    )
    categories = encoding.fit_categories(counts, ONE_HOT_FIELDS)
    indicator_names = list(encoding.build_indicator_mapping(categories))
    JobOutput(spark, output_dir).record(
        "one_hot", {"indicators": indicator_names, "categories": categories}
    )
    leads = read_leads(spark, data_dir, "incoming_leads")
    return encoding.one_hot(leads, categories).select(
        "submission_id", "indicators", "n_unseen"
    )


def target_encoding_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a smoothed reply rate for each category of the high-cardinality fields."""
    rates, _ = _fit_and_publish_target_rates(
        spark, data_dir, JobOutput(spark, output_dir)
    )
    return rates


def target_encode_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target encode the high-cardinality fields of submissions using reply rates from the training set."""
    rates, prior = _fit_and_publish_target_rates(
        spark, data_dir, JobOutput(spark, output_dir)
    )
    leads = read_leads(spark, data_dir, "incoming_leads").select(
        "submission_id", *TARGET_ENCODED_FIELDS
    )
    return encoding.TargetRates.of(rates).encode(leads, TARGET_ENCODED_FIELDS, prior)


def standard_scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric fields of submissions using the training mean and standard deviation."""
    training = read_leads(spark, data_dir, "training_leads")
    medians = encoding.fit_medians(
        value_counts(training, NUMERIC_FIELDS), NUMERIC_FIELDS
    )
    scaling = encoding.fit_scaling(
        encoding.impute(training, medians, infinities=True), NUMERIC_FIELDS
    )
    JobOutput(spark, output_dir).record(
        "scaling", {"medians": medians, "scaling": scaling}
    )
    leads = read_leads(spark, data_dir, "incoming_leads").select(
        "submission_id", *NUMERIC_FIELDS
    )
    return encoding.scale(encoding.impute(leads, medians, infinities=True), scaling)


def inference_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEPLOYED_VERSION,
) -> DataFrame:
    """Build each submission's feature vector for a stored model, and save the matrix with its feature names."""
    output = JobOutput(spark, output_dir)
    feature_space = FeatureSpace.from_table(
        read_table(spark, data_dir, "model_features"), version
    )
    matrix = feature_space.transform(
        read_leads(spark, data_dir, "incoming_leads")
    ).select("submission_id", "features")
    output.record(
        "feature_matrix", {"model_version": version, "features": feature_space.names}
    )
    return output.publish(
        "feature_matrix",
        matrix.withMetadata("features", {"names": feature_space.names}),
    )


def _derive_features(
    leads: DataFrame, id_column: str, features: dict[str, Column]
) -> DataFrame:
    return leads.withColumns(features).select(id_column, *features)


def _fit_and_publish_target_rates(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> tuple[DataFrame, float | None]:
    training = read_leads(spark, data_dir, "training_leads")
    prior = training.agg(F.avg("engaged")).first()[0]
    counts = value_counts(
        training, categorical=TARGET_ENCODED_FIELDS, positives=F.sum("engaged")
    )
    output.record("target_encoding", {"prior": prior})
    return (
        output.publish("target_rates", encoding.fit_target_encoding(counts, prior)),
        prior,
    )
