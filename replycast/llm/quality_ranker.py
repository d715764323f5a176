"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's raw score (``merit``) is a weighted sum of its features, and it is preferred to another with probability
``sigmoid(raw score difference)``. Preferences do not determine an intercept, so documents are rejected below a quantile
of the raw scores of the whole corpus. The raw score depends only on the text.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.llm.ragged import RaggedArray
from replycast.llm.text_features import FEATURES, extract_text_features
from replycast.llm.texts import map_batches, coalesce_empty, select_texts
from replycast.operators.ordered import with_row_number
from replycast.sources.storage import checkpointed

ACCEPTANCE_THRESHOLD = 0.3
MAX_PAIRS = 100_000
RIDGE_PENALTY = 0.01
MAX_NEWTON_STEPS = 100
# Raw scores are binned at this width and clipped to these bounds, so their histogram has at most 10,001 rows.
SCORE_STEP = 0.01
MAX_SCORE = 50


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranker with feature ``weights``. Accepts documents whose raw score is at least ``cutoff``."""

    weights: tuple[float, ...]
    cutoff: float = 0.0

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        preferences_df: DataFrame,
        max_pairs: int = MAX_PAIRS,
    ) -> Self:
        """Minimise the logistic loss on the feature differences of (``winner_id``, ``loser_id``) pairs.

        Uses a hash-based sample of at most ``max_pairs`` pairs. Pairs with null, unknown or equal ids are ignored.
        If none remain, all texts get the same raw score.
        """
        deduplicated_df = features_df.groupBy("doc_id").agg(
            F.min("features").alias("features")
        )
        pairs_df = preferences_df.select("winner_id", "loser_id").filter(
            F.col("winner_id") != F.col("loser_id")
        )
        pair_hash = F.xxhash64("winner_id", "loser_id")
        pairs_df = pairs_df.filter(
            F.pmod(pair_hash, F.lit(max(pairs_df.count(), 1))) < max_pairs
        )
        for side in ("winner", "loser"):
            pairs_df = pairs_df.join(
                deduplicated_df.toDF(f"{side}_id", side), f"{side}_id"
            )
        sample_df = pairs_df.orderBy(pair_hash).limit(max_pairs)
        differences = sample_df.select(
            F.zip_with("winner", "loser", lambda a, b: a - b)
        ).toArrow()[0]
        matrix = (
            differences.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(tuple(_fit_bradley_terry(matrix).tolist()))

    def cut_at_quantile(self, features_df: DataFrame, reject_fraction: float) -> Self:
        """Return a ranker that rejects the bottom ``reject_fraction`` of documents, or fewer if they tie at that quantile."""
        cutoffs, rejected_counts = self._quantiles(
            features_df.withColumns({"good": F.lit(0), "bad": F.lit(0)})
        )
        within_limit = (
            rejected_counts["n"] <= reject_fraction * rejected_counts["n"][-1]
        )
        return replace(self, cutoff=float(cutoffs[within_limit][-1]))

    def cut_by_labels(self, features_df: DataFrame, labels_df: DataFrame) -> Self:
        """Return a ranker whose cutoff is the corpus quantile with the fewest misclassifications, the lowest on a tie."""
        one_hot_df = _get_majority_labels(labels_df).select(
            "doc_id",
            F.col("quality").alias("good"),
            (1 - F.col("quality")).alias("bad"),
        )
        cutoffs, rejected_counts = self._quantiles(
            features_df.join(checkpointed(one_hot_df), "doc_id", "left")
        )
        errors = (
            rejected_counts["good"]
            + rejected_counts["bad"][-1]
            - rejected_counts["bad"]
        )
        lower_index = int(np.argmin(errors))
        # All cutoffs between the last rejected bad document and the next good one have equal error; use the midpoint.
        upper_index = (
            int(
                np.searchsorted(
                    rejected_counts["good"],
                    rejected_counts["good"][lower_index],
                    "right",
                )
            )
            - 1
            if lower_index
            else 0
        )
        return replace(
            self, cutoff=float(cutoffs[lower_index] + cutoffs[upper_index]) / 2
        )

    def merit(self, features: Column | str) -> Column:
        products = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        raw_score = F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + product
        )
        return F.least(F.greatest(raw_score, F.lit(-MAX_SCORE)), F.lit(MAX_SCORE))

    def score(self, features: Column | str) -> Column:
        """Map the raw score to the range 0 to 1 with a sigmoid that puts the cutoff at ``ACCEPTANCE_THRESHOLD``."""
        return 1 / (
            1
            + (1 / ACCEPTANCE_THRESHOLD - 1) * F.exp(self.cutoff - self.merit(features))
        )

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and ``predicted`` label. Identical texts always get the same result."""
        scored_df = features_df.select("doc_id", self.score("features").alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def drop_rejected(self, documents_df: DataFrame) -> DataFrame:
        """Return the accepted rows with all columns. Features are recomputed, which is cheaper than shuffling the texts."""
        return documents_df.filter(
            self.score(_build_features_column(coalesce_empty("text")))
            >= ACCEPTANCE_THRESHOLD
        )

    def _quantiles(self, df: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the cutoffs between observed raw scores, and the total, ``good`` and ``bad`` counts below each."""
        bins = df.groupBy(F.floor(self.merit("features") / SCORE_STEP).alias("step"))
        label_sums = [
            coalesce_zero(F.sum(name)).alias(name) for name in ("good", "bad")
        ]
        histogram = (
            bins.agg(F.count("*").alias("n"), *label_sums).toArrow().sort_by("step")
        )
        centres = (histogram["step"].to_numpy() + 0.5) * SCORE_STEP
        cutoffs = np.concatenate(
            [
                [centres.min(initial=0) - 1],
                (centres[1:] + centres[:-1]) / 2,
                centres[-1:] + 1,
            ]
        )
        return cutoffs, {
            name: np.cumsum([0, *histogram[name].to_pylist()])
            for name in ("n", "good", "bad")
        }


def extract_document_features(documents_df: DataFrame) -> DataFrame:
    """Return checkpointed ``doc_id`` and ``features``, computed once per full text. A null text is treated as empty."""
    return checkpointed(
        select_texts(documents_df).select(
            "doc_id", _build_features_column(F.col("text")).alias("features")
        )
    )


def build_preference_pairs(labels_df: DataFrame) -> DataFrame:
    """Pair ``quality`` 1 winners with ``quality`` 0 losers round-robin, using each majority-class document once."""
    numbered_df = with_row_number(
        _get_majority_labels(labels_df), ["quality"], [F.xxhash64("doc_id"), "doc_id"]
    )
    class_sizes = dict(numbered_df.groupBy("quality").count().collect())
    keyed_df = numbered_df.select(
        "quality",
        "doc_id",
        (F.col("place") % min(class_sizes.values(), default=1)).alias("turn"),
    )
    positive_df, negative_df = (
        keyed_df.filter(F.col("quality") == quality).drop("quality")
        for quality in (1, 0)
    )
    return (
        positive_df.toDF("winner_id", "turn")
        .join(negative_df.toDF("loser_id", "turn"), "turn")
        .drop("turn")
    )


def fit_ranker_from_labels(
    features_df: DataFrame, labels_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit the weights and cutoff from ``quality`` labels keyed by ``doc_id``. With no negatives, all rows are accepted.

    Labels other than 0 and 1 are ignored. Multiple labels for a document are resolved by majority vote; ties go to 1.
    """
    matched_labels_df = labels_df.select("doc_id", "quality").join(
        features_df.select("doc_id"), "doc_id", "left_semi"
    )
    return QualityRanker.fit(
        features_df, build_preference_pairs(matched_labels_df), max_pairs
    ).cut_by_labels(features_df, labels_df)


def _get_majority_labels(labels_df: DataFrame) -> DataFrame:
    valid_df = (
        labels_df.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .dropna()
    )
    return valid_df.groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("int").alias("quality")
    )


def _build_features_column(text: Column) -> Column:
    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return RaggedArray.from_lengths(
            extract_text_features(texts).ravel(), [len(FEATURES)] * len(texts)
        ).to_lists()

    return map_batches(text, "array<double>", extract_batch_features)


def _fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Minimise the ridge-penalised loss with Newton's method, halving each step while it would increase the loss."""
    penalty = RIDGE_PENALTY * math.sqrt(len(differences) + 1)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        misrank_probs = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (misrank_probs * (1 - misrank_probs))
        ) @ differences + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, misrank_probs @ differences - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError(
        f"The ranking weights did not converge in {MAX_NEWTON_STEPS} steps."
    )
