"""Jobs that detect drift between training and production data and evaluate retraining triggers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import CATEGORICAL_FIELDS, LEAD_FIELDS, NUMERIC_FIELDS
from replycast.functions.numbers import flag
from replycast.functions.times import utc_week
from replycast.operators import drift, retraining, weekly_drift
from replycast.operators.domain_classifier import score_with_domain_classifier
from replycast.operators.metrics import compute_classification_metrics
from replycast.operators.models import load_model
from replycast.policy import DEPLOYED_VERSION, SEED
from replycast.session import run_concurrently
from replycast.sources.logs import read_predictions
from replycast.sources.outputs import JobOutput
from replycast.sources.registry import SavedModel
from replycast.sources.storage import checkpointed
from replycast.sources.tables import read_table, create_local_dataframe


def data_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Report per-feature and overall drift between the full prediction log and the training set.

    If ``model_dir`` is set, that model's training set is the reference. ``log_dir`` points to a JSON Lines log.
    """
    reference = _load_reference(spark, data_dir, model_dir)
    production = read_predictions(spark, data_dir, log_dir).select("input_features.*")
    if not model_dir and reference.isEmpty():
        raise ValueError(
            "The training set is empty, so there is nothing to compare with."
        )
    if len(drift.get_common_fields(reference, production)) < 2:
        raise ValueError(
            "A drift report needs at least two fields that both sides have."
        )
    feature_drift = checkpointed(drift.Comparison.of(reference, production).verdicts())
    report = feature_drift.join(drift.summarize_drift(feature_drift), "period").drop(
        "period", "drifted_features"
    )
    return JobOutput(spark, output_dir).publish("drift_report", report)


def model_input_drift(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Test the model's engineered features for drift, including shifts in job titles, text and unseen categories.

    Both datasets are transformed with the same feature space so that their encoded values are comparable.
    """
    feature_space = load_model(spark, data_dir, version, model_dir).space
    return (
        drift.Comparison.of_inputs(
            feature_space, *_load_reference_and_production(spark, data_dir)
        )
        .verdicts()
        .drop("period")
    )


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift metrics for each numeric feature against the training set."""
    test_results = drift.Comparison.of(
        *_load_reference_and_production(spark, data_dir),
        NUMERIC_FIELDS,
        by="week_start"
    ).numeric_tests()
    return _select_weekly_metrics(
        test_results,
        "n_reference",
        "n_production",
        "ks_statistic",
        "p_value",
        "wasserstein",
    )


def categorical_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift metrics for each categorical feature against the training set."""
    test_results = drift.Comparison.of(
        *_load_reference_and_production(spark, data_dir),
        CATEGORICAL_FIELDS,
        by="week_start"
    ).categorical_tests()
    return _select_weekly_metrics(
        test_results, "n_categories", "chi2", "p_value", "cramers_v", "jensen_shannon"
    )


def population_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weekly population stability index and classify it as stable, moderate or significant."""
    return _select_weekly_metrics(
        drift.Comparison.of(
            *_load_reference_and_production(spark, data_dir), by="week_start"
        ).stability(),
        "psi",
        "band",
    )


def drift_distribution_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feature's training and production distributions side by side for plotting."""
    distributions = drift.Comparison.of(
        *_load_reference_and_production(spark, data_dir)
    ).distributions()
    return (
        JobOutput(spark, output_dir)
        .publish("drift_distributions", distributions)
        .drop("lower_edge", "upper_edge")
    )


def missing_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's weekly missing rate with the training set to detect a broken upstream source."""
    return drift.compare_missing_rates(
        *_load_reference_and_production(spark, data_dir), LEAD_FIELDS, "week_start"
    )


def prediction_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week's scores against a fixed, a sliding and an expanding baseline of earlier scores."""
    return weekly_drift.compute_weekly_score_drift(
        read_table(spark, data_dir, "prediction_logs")
    )


def drift_response_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each week's feature and score drift to a response level: monitor, investigate, alert or retrain."""
    load_table = partial(read_table, spark, data_dir)
    return weekly_drift.compute_response_levels(
        load_table("training_leads"), load_table("prediction_logs")
    )


def domain_classifier_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train a production-vs-training classifier; a held-out ROC-AUC above 0.5 indicates multivariate drift."""
    output = JobOutput(spark, output_dir)
    load_table = partial(read_table, spark, data_dir)
    scores = output.publish(
        "origin_scores",
        score_with_domain_classifier(
            load_table("training_leads"), load_table("prediction_logs"), seed
        ),
    )
    test_scores = scores.filter(F.col("side") == "test").withColumns(
        {
            "score": F.col("production_score"),
            "engaged": flag(F.col("origin") == "production"),
        }
    )
    roc_auc = dict(
        compute_classification_metrics(test_scores, ["side"])
        .select("side", "roc_auc")
        .collect()
    )
    output.record("domain_classifier", {"held_out_roc_auc": roc_auc.get("test")})
    return scores


def retrain_triggers(
    spark: SparkSession,
    data_dir: str,
    version: str = DEPLOYED_VERSION,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate retraining triggers: data drift, score drift, low engagement, low precision, model age and new labels.

    If ``model_dir`` is set, model age and data drift are computed for that registered model.
    """
    load_table = partial(read_table, spark, data_dir)
    predictions = load_table("prediction_logs")
    if model_dir:
        trained_at = datetime.fromisoformat(
            SavedModel.find(spark, model_dir).card["trained_at"]
        )
        model_metadata = create_local_dataframe(
            spark, [[trained_at]], "trained_at timestamp"
        )
    else:
        model_metadata = load_table("model_trees").filter(
            F.col("model_version") == version
        )
    checks = [
        partial(
            retraining.drift_rules,
            _load_reference(spark, data_dir, model_dir),
            predictions,
        ),
        partial(retraining.outcome_rules, predictions, load_table("outreach_events")),
        partial(retraining.age_rules, model_metadata, predictions),
        partial(
            retraining.label_rules,
            load_table("campaign_contacts"),
            load_table("training_leads"),
        ),
    ]
    return retraining.build_retrain_decision(
        spark, [rule for rules in run_concurrently(spark, checks) for rule in rules]
    )


def _load_reference(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> drift.Reference:
    if model_dir:
        return drift.ReferenceProfile(
            SavedModel.find(spark, model_dir).reference_counts()
        )
    return read_table(spark, data_dir, "training_leads")


def _load_reference_and_production(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training leads and the logged features with ``week_start``. Log rows are not deduplicated."""
    predictions = read_table(spark, data_dir, "prediction_logs")
    production = predictions.select(
        utc_week("created_at").alias("week_start"), "input_features.*"
    )
    return read_table(spark, data_dir, "training_leads"), production


def _select_weekly_metrics(df: DataFrame, *metric_columns: str) -> DataFrame:
    return df.select(F.col("period").alias("week_start"), "feature", *metric_columns)
