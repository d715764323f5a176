"""Multivariate drift detection with a domain classifier, to catch drift that univariate tests can miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.fields import CATEGORICAL_FIELDS
from replycast.functions.draws import chance
from replycast.functions.numbers import flag
from replycast.operators.drift import MONITORED_FIELDS
from replycast.operators.feature_space import fit_feature_space
from replycast.operators.learners import Learner, Logistic, TrainingSet, with_score
from replycast.sources.storage import checkpointed

ROW_KEYS = ("origin", "row_id")


def score_with_domain_classifier(
    reference: DataFrame,
    predictions: DataFrame,
    seed: int,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Union both datasets and assign each row a ``production_score`` from a classifier fitted on the train split.

    20% of leads are held out along with all their predictions, to prevent lead-level leakage between the splits.
    """
    input_cols = [f"input_features.{name}" for name in MONITORED_FIELDS]
    production = predictions.select(
        F.lit("production"), "prediction_id", "lead_id", *input_cols
    ).distinct()
    is_test = chance(F.coalesce("lead_id", "row_id"), "origin", seed) < 0.2
    combined = checkpointed(
        reference.select(
            F.lit("reference"),
            F.col("lead_id").alias("row_id"),
            "lead_id",
            *MONITORED_FIELDS,
        )
        .union(production)
        .toDF(*ROW_KEYS, "lead_id", *MONITORED_FIELDS)
        .withColumn("side", F.when(is_test, "test").otherwise("train"))
        .withColumn("is_production", flag(F.col("origin") == "production"))
    )

    is_train = F.col("side") == "train"
    feature_space = fit_feature_space(
        combined.filter(is_train),
        derived=(),
        one_hot=(),
        encoded=CATEGORICAL_FIELDS,
        label="is_production",
    )
    encoded = checkpointed(
        feature_space.transform(combined).select(
            *ROW_KEYS, "side", "is_production", "features"
        )
    )
    model = learner.fit(
        TrainingSet.of(
            encoded.filter(is_train), feature_space.names, ROW_KEYS, "is_production"
        )
    )
    return with_score(model, encoded).select(
        *ROW_KEYS, "side", F.col("score").alias("production_score")
    )
