"""Compare tracked training runs and record the best ones in the model registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import (
    bucketize_exclusive,
    finite,
    first_match,
    nan_to_null,
    coalesce_zero,
)
from replycast.operators.ordered import latest
from replycast.sources.outputs import IncrementalTable

TEST_METRICS = ("test_f1", "test_precision", "test_recall", "test_roc_auc")

# Matches the names of runs that trained a model, excluding data preparation and comparison runs.
MODEL_RUN_PATTERN = "tree_|baseline_|tuned_"

# F1 must change by more than this percentage to count as an improvement or regression.
NOTABLE_CHANGE_PERCENT = 5

REGISTRY_SCHEMA = """
    experiment_id bigint, n_candidates bigint, run_id bigint, run_name string, feature_set string,
    test_f1 double, test_precision double, test_recall double, test_roc_auc double,
    version int, registered_at timestamp, revision int
"""


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Aggregate the test metrics of evaluated runs and find the best run per experiment and feature set."""
    best_run = _best_run_struct("run_id", "model_type", "n_features")
    return (
        _filter_evaluated_runs(runs)
        .filter(F.col("feature_set").isNotNull())
        .groupBy("experiment_id", "feature_set")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("test_f1").alias("f1_mean"),
            F.max("test_f1").alias("f1_max"),
            F.stddev_samp("test_f1").alias("f1_std"),
            *[
                F.avg(finite(f"test_{name}")).alias(f"{name}_mean")
                for name in ("precision", "recall", "roc_auc")
            ],
            best_run["run_id"].alias("best_run_id"),
            best_run["model_type"].alias("best_model"),
            best_run["n_features"].try_cast("int").alias("n_features"),
        )
    )


def compare_feature_sets(runs: DataFrame) -> DataFrame:
    """Compare LLM and classical features by mean F1, and measure the effect of L1 selection, per experiment."""
    classical_f1, llm_f1, lasso_f1 = (
        F.when(F.col("feature_set") == name, F.col("test_f1"))
        for name in ("classical_only", "llm_only", "lasso_selected")
    )
    margin = F.round(F.avg(classical_f1) - F.avg(llm_f1), 9)
    change_percent = F.round(
        F.try_divide(
            100 * (F.max(lasso_f1) - F.max(classical_f1)), F.max(classical_f1)
        ),
        6,
    )
    effect_conditions = {
        "improved": change_percent > NOTABLE_CHANGE_PERCENT,
        "hurt": change_percent < -NOTABLE_CHANGE_PERCENT,
        "minimal": change_percent.isNotNull(),
    }
    return (
        _filter_evaluated_runs(runs)
        .groupBy("experiment_id")
        .agg(
            F.avg(classical_f1).alias("classical_f1"),
            F.avg(llm_f1).alias("llm_f1"),
            margin.alias("f1_margin"),
            bucketize_exclusive(margin, {"classical": 0}, "llm").alias("winner"),
            change_percent.alias("lasso_change_percent"),
            first_match(effect_conditions).alias("lasso_effect"),
        )
        .filter(F.col("classical_f1").isNotNull())
    )


def select_best_model_runs(runs: DataFrame) -> DataFrame:
    """Return the model run with the highest test F1 in each experiment."""
    best_run = _best_run_struct(
        "run_id",
        "run_name",
        "feature_set",
        *[nan_to_null(name).alias(name) for name in TEST_METRICS],
    )
    return (
        _filter_evaluated_runs(runs)
        .filter(F.col("run_name").rlike(MODEL_RUN_PATTERN))
        .groupBy("experiment_id")
        .agg(F.count("*").alias("n_candidates"), best_run.alias("best"))
        .select("experiment_id", "n_candidates", "best.*")
    )


def register(best_runs: DataFrame, registry: IncrementalTable) -> DataFrame:
    """Append new or changed best runs to the registry's revision log and return the latest entry per experiment.

    ``version`` is incremented only when the run ID changes. Updates to the same run increment only ``revision``.
    """

    def read_latest_entries() -> DataFrame:
        return latest(registry.read(), ["experiment_id"], ["revision"])

    run_details = F.struct(*best_runs.columns)
    entries = read_latest_entries().select(
        "experiment_id",
        run_details.alias("entry"),
        "version",
        "registered_at",
        "revision",
    )
    is_same_run = F.col("run_id") == F.col("entry.run_id")
    changed = best_runs.join(entries, "experiment_id", "left").filter(
        ~run_details.eqNullSafe(F.col("entry"))
    )
    registry.append(
        changed.select(
            *best_runs.columns,
            F.when(is_same_run, F.col("version"))
            .otherwise(coalesce_zero("version") + 1)
            .alias("version"),
            F.when(is_same_run, F.col("registered_at"))
            .otherwise(F.current_timestamp())
            .alias("registered_at"),
            (coalesce_zero("revision") + 1).alias("revision"),
        )
    )
    return read_latest_entries()


def _filter_evaluated_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(finite("test_f1").isNotNull())


def _best_run_struct(*columns: Column | str) -> Column:
    return F.max_by(F.struct(*columns), F.struct("test_f1", "started_at", "run_id"))
