"""Classification metrics for ``score`` against the ``engaged`` label, computed per group without binning scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replycast.functions.numbers import (
    bucketize_exclusive,
    bucketize_inclusive,
    coalesce_zero,
    divide_or_zero,
)
from replycast.operators.ordered import with_running_totals, top_n_per_group
from replycast.policy import DECISION_THRESHOLD, TARGET_PRECISION

TOP_K_VALUES = (5, 10, 15, 20, 30, 40, 50, 75, 100, 150)
PRECISION_BANDS = {"target": TARGET_PRECISION, "close": 0.55}
OVERFIT_GAP_THRESHOLDS = {"high": 0.15, "moderate": 0.08}


def filter_valid_scores(scores: DataFrame, *sides: str) -> DataFrame:
    """Return the logged scores whose ``side`` is in ``sides`` and whose value is in [0, 1]."""
    return scores.filter(F.col("side").isin(*sides) & F.col("score").between(0, 1))


def compute_confusion_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, accuracy, precision, recall and F1 for each group."""
    counts = _confusion_counts(F.col("score"), F.col("engaged"), 1 - F.col("engaged"))
    return _with_derived_metrics(scores.groupBy(*keys).agg(*counts))


def compute_roc_pr_curves(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a ``threshold``."""
    label_counts = scores.groupBy(*keys, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("engaged") == 1).alias("positives"),
        F.count_if(F.col("engaged") == 0).alias("negatives"),
    )
    return (
        with_running_totals(
            label_counts, keys, [F.desc("threshold")], ["positives", "negatives"]
        )
        .withColumnsRenamed({"running_positives": "tp", "running_negatives": "fp"})
        .withColumns(
            {
                "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
                "recall": F.try_divide("tp", "total_positives"),
                "false_positive_rate": F.try_divide("fp", "total_negatives"),
            }
        )
    )


def compute_classification_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix metrics, ``roc_auc`` (ties count as half) and ``average_precision``."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = F.sum(negatives * (F.col("tp") - positives / 2))
    ranking_metrics = {
        "roc_auc": F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ),
        "average_precision": F.try_divide(
            F.sum(positives * F.col("precision")), F.sum(positives)
        ),
    }
    counts = _confusion_counts(F.col("threshold"), positives, negatives)
    metrics = (
        compute_roc_pr_curves(scores, keys)
        .groupBy(*keys)
        .agg(*counts, *[value.alias(name) for name, value in ranking_metrics.items()])
    )
    return _with_derived_metrics(metrics).select(
        *keys,
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision",
        "recall",
        "f1",
        *ranking_metrics,
    )


def build_classification_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and support-weighted averages."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    n_neg, n_pos = tn + fp, tp + fn
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics
    }
    weighted_avg = {
        name: (neg_metrics[name] * n_neg + pos_metrics[name] * n_pos) / (n_neg + n_pos)
        for name in pos_metrics
    }

    def build_entry(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return F.struct(
            F.lit(label).alias("entry"), *metric_cols, support.alias("support")
        )

    entries = F.array(
        build_entry("0", neg_metrics, n_neg),
        build_entry("1", pos_metrics, n_pos),
        build_entry("macro", macro_avg, n_neg + n_pos),
        build_entry("weighted", weighted_avg, n_neg + n_pos),
    )
    return compute_confusion_metrics(scores, keys).select(*keys, F.inline(entries))


def precision_at_k(
    scores: DataFrame, key: str, tiebreaker: str, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute precision (reply rate) and lift over the top ``k`` scores of each group with at least ``k`` rows."""
    top_k = top_n_per_group(
        scores, [key], [F.desc("score"), tiebreaker], max(k_values)
    ).withColumnRenamed("place", "k")
    cumulative_hits = top_k.withColumn(
        "hits", F.sum("engaged").over(Window.partitionBy(key).orderBy("k"))
    )
    group_stats = scores.groupBy(key).agg(
        F.count("*").alias("n"), F.avg("engaged").alias("base_rate")
    )
    precision = F.col("hits") / F.col("k")
    return (
        cumulative_hits.filter(F.col("k").isin(*k_values))
        .join(group_stats, key)
        .select(
            key,
            "k",
            "hits",
            precision.alias("precision"),
            (100.0 * F.col("k") / F.col("n")).alias("k_percent"),
            F.try_divide(precision, "base_rate").alias("lift"),
            bucketize_inclusive(precision, PRECISION_BANDS, "below").alias("band"),
        )
    )


def find_threshold_for_precision(
    scores: DataFrame, keys: Sequence[str], target: float = TARGET_PRECISION
) -> DataFrame:
    """Find the lowest threshold (highest recall) that meets the target precision, or else the most precise one."""
    n_selected = F.col("tp") + F.col("fp")
    operating_point = F.struct(
        (F.col("precision") >= target).alias("reached"),
        "threshold",
        n_selected.alias("n_selected"),
        F.col("tp").alias("n_hits"),
        "precision",
        "recall",
        (n_selected / (F.col("total_positives") + F.col("total_negatives"))).alias(
            "coverage"
        ),
    )
    sort_key = F.struct(F.least("precision", F.lit(target)), -F.col("threshold"))
    return (
        compute_roc_pr_curves(scores, keys)
        .groupBy(*keys)
        .agg(F.max_by(operating_point, sort_key).alias("best"))
        .select(*keys, "best.*")
    )


def summarise_folds(
    fold_metrics: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Compute a per-fold metric's mean and population stddev for each ``side``, and the ``gap`` between the means."""
    metric_by_side = {
        side: F.when(F.col("side") == side, F.col(metric)) for side in ("train", "test")
    }
    agg_exprs = [
        agg_func(value).alias(f"{side}_{name}")
        for side, value in metric_by_side.items()
        for name, agg_func in (("mean", F.avg), ("std", F.stddev_pop))
    ]
    summary = fold_metrics.groupBy(*keys).agg(
        F.count(metric_by_side["test"]).cast("int").alias("n_folds"), *agg_exprs
    )
    return summary.withColumn("gap", F.col("train_mean") - F.col("test_mean"))


def summarise_overfitting(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify overfitting severity by the gap between mean train and test F1 across folds."""
    summary = summarise_folds(
        compute_confusion_metrics(scores, [*keys, "fold", "side"]), keys, "f1"
    ).filter(F.col("n_folds") > 0)
    renames = {
        f"{side}_{name}": f"{side}_f1_{name}"
        for side in ("train", "test")
        for name in ("mean", "std")
    }
    severity = bucketize_exclusive(
        F.round("gap", 9), OVERFIT_GAP_THRESHOLDS, "acceptable"
    )
    return summary.withColumnsRenamed(renames).withColumn("overfit", severity)


def _confusion_counts(
    score: Column, positives: Column, negatives: Column
) -> list[Column]:
    predicted_positive = score >= DECISION_THRESHOLD
    cells = {
        "tp": F.when(predicted_positive, positives),
        "fp": F.when(predicted_positive, negatives),
        "fn": F.when(~predicted_positive, positives),
        "tn": F.when(~predicted_positive, negatives),
    }
    return [coalesce_zero(F.sum(cell)).alias(name) for name, cell in cells.items()]


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _with_derived_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
            **_precision_recall_f1(tp, fp, fn),
        }
    )
