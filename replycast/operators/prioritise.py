"""Build prioritised outreach lists from lead scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.draws import chance, draw
from replycast.functions.numbers import bucketize_exclusive, first_match, coalesce_zero
from replycast.operators.models import SCORE_DECIMALS, Model, with_prediction_columns
from replycast.operators.ordered import (
    latest,
    with_running_totals,
    top_n_per_group,
    with_row_number,
)
from replycast.operators.splits import among_first
from replycast.operators.validation import is_valid, valid_leads, validate_leads
from replycast.policy import DECISION_THRESHOLD, OUTREACH_THRESHOLD, SEED
from replycast.sources.storage import checkpointed

PRIORITY_THRESHOLDS = {"Critical": 0.85, "High": 0.75, "Medium": 0.6}
LOWEST_PRIORITY = "Low"
TARGET_COVERAGE = (0.1, 0.2)


def priority(
    score: Column | str,
    thresholds: Mapping[str, float] = PRIORITY_THRESHOLDS,
    default_tier: str = LOWEST_PRIORITY,
) -> Column:
    """Map a score to its priority tier. A score equal to a threshold falls in the lower tier."""
    return bucketize_exclusive(score, thresholds, default_tier)


def assign_priority_tiers(leads: DataFrame, model: Model) -> DataFrame:
    """Add ``violations`` to every lead, and populate the prediction columns and ``priority`` for valid leads."""
    scored = with_prediction_columns(
        model.apply(validate_leads(leads), only=F.col("is_valid")), model.version
    )
    return scored.withColumn("priority", priority("score")).drop(
        "is_valid", "probability", "inference_ms"
    )


def current_scores(
    submissions: DataFrame, model: Model, *passthrough_cols: str
) -> DataFrame:
    """Score each lead's latest valid submission. Scoring precedes deduplication, so only narrow rows are shuffled."""
    scored = model.predict(valid_leads(submissions)).select(
        "lead_id", "received_at", "submission_id", *passthrough_cols, "score"
    )
    return latest(scored, ["lead_id"], ["received_at", "submission_id"]).drop(
        "received_at"
    )


def outreach_list(
    leads: DataFrame, threshold: float = OUTREACH_THRESHOLD, top_k: int | None = None
) -> DataFrame:
    """Return leads scoring at least ``threshold``, or the ``top_k`` leads if set, with ``priority`` and ``place``."""
    if top_k is not None:
        leads = checkpointed(leads)
        cumulative = with_running_totals(
            leads.groupBy("score").count(), [], [F.desc("score")], ["count"]
        )
        threshold = (
            cumulative.filter(F.col("running_count") >= top_k)
            .agg(coalesce_zero(F.max("score")))
            .first()[0]
        )
    selected = leads.filter(F.col("score") >= threshold).withColumn(
        "priority", priority("score")
    )
    ranked = with_row_number(selected, [], [F.desc("score"), "lead_id"])
    return ranked if top_k is None else ranked.filter(F.col("place") <= top_k)


def get_latest_campaign_scores(
    predictions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the latest logged prediction for each campaign and lead."""
    keys = ["campaign_id", "lead_id"]
    keyed_rows = predictions.select(
        *keys, "created_at", "prediction_id", "score", *passthrough_cols
    ).dropna(subset=keys)
    return latest(keyed_rows, keys, ["created_at", "prediction_id"]).drop("created_at")


def select_top_leads(
    leads: DataFrame, max_leads: int, first_wave_size: int
) -> DataFrame:
    """Select the top ``max_leads`` leads per campaign and flag the first ``first_wave_size`` as ``first_wave``."""
    top_leads = top_n_per_group(
        leads, ["campaign_id"], [F.desc("score"), "lead_id"], max_leads
    )
    return top_leads.withColumn("first_wave", F.col("place") <= first_wave_size)


def compute_tier_coverage(
    leads: DataFrame, threshold: float = OUTREACH_THRESHOLD
) -> DataFrame:
    """Count each campaign's leads by tier and check coverage against ``TARGET_COVERAGE``. Zero scores have no tier."""
    tier = F.when(F.col("score") > 0, priority("score"))
    tiers = [LOWEST_PRIORITY, *reversed(PRIORITY_THRESHOLDS)]
    coverage, (low, high) = F.col("n_selected") / F.col("n_leads"), TARGET_COVERAGE
    band = first_match(
        {"too_low": coverage < low, "too_high": coverage > high}, "on_target"
    )
    return (
        leads.groupBy("campaign_id")
        .agg(
            F.count("*").alias("n_leads"),
            *[F.count_if(tier == name).alias(f"n_{name.lower()}") for name in tiers],
            F.count_if(F.col("score") >= threshold).alias("n_selected"),
        )
        .withColumns({"coverage": coverage, "coverage_band": band})
    )


def assign_ab_test(
    leads: DataFrame,
    model_fraction: float = 0.7,
    threshold: float = OUTREACH_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Add ``arm`` and ``contact``, selecting by score in the model arm and an equal-sized sample in the random arm."""
    in_model_arm = chance("lead_id", "arm", seed) < model_fraction
    selected_by_model = in_model_arm & (F.col("score") >= threshold)
    leads = checkpointed(leads)
    sample_size = leads.filter(selected_by_model).count()
    (is_sampled,) = among_first(
        leads,
        draw("lead_id", "control", seed),
        in_model_arm,
        [lambda _: F.lit(sample_size)],
    )
    return leads.withColumns(
        {
            "arm": F.when(in_model_arm, "model").otherwise("random"),
            "contact": selected_by_model | (~in_model_arm & is_sampled),
        }
    )


def summarise_requests(submissions: DataFrame, model: Model) -> DataFrame:
    """Compute valid, rejected and high-engagement lead counts and the mean valid score for each scoring request."""
    probability = F.when(F.col("is_valid"), F.col("probability"))
    return (
        model.apply(submissions.withColumn("is_valid", is_valid()))
        .groupBy("batch_id")
        .agg(
            F.count_if("is_valid").alias("total_count"),
            F.count_if(~F.col("is_valid")).alias("n_rejected"),
            F.bround(F.avg(probability), SCORE_DECIMALS).alias("avg_score"),
            F.count_if(probability >= DECISION_THRESHOLD).alias(
                "high_engagement_count"
            ),
        )
    )


def count_tier_transitions(
    leads: DataFrame, deployed: Model, candidate: Model
) -> DataFrame:
    """Count leads and predicted label changes for each pair of deployed and candidate priority tiers."""
    old_score, new_score = F.col("old"), F.col("new")
    return (
        candidate.apply(deployed.apply(leads, "old"), "new")
        .groupBy(
            priority(old_score).alias("old_priority"),
            priority(new_score).alias("new_priority"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(old_score).alias("old_mean"),
            F.avg(new_score).alias("new_mean"),
            F.count_if(
                (old_score >= DECISION_THRESHOLD) != (new_score >= DECISION_THRESHOLD)
            ).alias("n_label_changes"),
        )
    )
