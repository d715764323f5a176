from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from replycast.operators import ordered, retraining
from replycast.operators.drift import Comparison
from replycast.plans import drift
from replycast.sources.outputs import JobOutput
from replycast.sources.storage import checkpointed
from replycast.sources.tables import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    collect_by_key,
    collect_column,
    prediction,
    roc_auc,
)


def sample(spark, size: int, seed: int, shift: float):
    rng = np.random.default_rng(seed)
    rows = zip(
        rng.normal(0, 1, size).tolist(),
        rng.normal(shift, 1, size).tolist(),
        rng.choice(["a", "b", "c"], size).tolist(),
        rng.choice(["a", "b", "new" if shift else "c"], size).tolist(),
        strict=True,
    )
    return create_local_dataframe(
        spark, rows, "steady double, moving double, same_mix string, new_mix string"
    )


@pytest.mark.parametrize(
    "size, tests", [(999, {"ks", "chi2"}), (3000, {"wasserstein", "jensen_shannon"})]
)
def test_each_drift_test_flags_only_shifted_features(spark, size, tests):
    reference_df = sample(spark, size, 1, 0)
    production_df = sample(spark, size // 4 if size < 1000 else size, 2, 1)
    results = collect_by_key(
        Comparison.of(reference_df, production_df, reference_df.columns).verdicts(),
        "feature",
    )
    assert {name for name, row in results.items() if row["drifted"]} == {
        "moving",
        "new_mix",
    }
    assert {row["test"] for row in results.values()} == tests


@pytest.mark.parametrize("decimals", [0, 12])
def test_per_period_distances_match_numpy_without_replicating_reference(
    spark, monkeypatch, decimals
):
    rng = np.random.default_rng(3)
    days = [timestamp_at(days=n).date() for n in range(30)]
    reference_values = np.sort(rng.normal(2000, 3, 2000).round(decimals))
    values_by_day = {
        day: np.sort(rng.normal(1990 + n, 2, 1 + n).round(decimals))
        for n, day in enumerate(days)
    }
    reference_df = create_local_dataframe(
        spark, zip(reference_values.tolist(), strict=True), "x double"
    )
    production_df = create_local_dataframe(
        spark,
        [(day, x) for day in days for x in values_by_day[day].tolist()],
        "day date, x double",
    )
    checkpointed_dfs = []
    monkeypatch.setattr(
        ordered,
        "checkpointed",
        lambda df: checkpointed_dfs.append(checkpointed(df)) or checkpointed_dfs[-1],
    )

    for day, row in collect_by_key(
        Comparison.of(reference_df, production_df, ["x"], by="day").numeric_tests()
    ).items():
        grid = np.union1d(reference_values, values_by_day[day])
        cdfs = [
            np.searchsorted(values, grid, "right") / len(values)
            for values in (reference_values, values_by_day[day])
        ]
        cdf_diffs = np.abs(cdfs[0] - cdfs[1])
        assert row["ks_statistic"] == pytest.approx(cdf_diffs.max())
        assert row["wasserstein"] == pytest.approx(
            cdf_diffs[:-1] @ np.diff(grid) / reference_values.std()
        )
    assert (
        max(df.count() for df in checkpointed_dfs)
        <= reference_df.count() + 2 * production_df.count()
    )


def test_drift_report_uses_p_values_for_small_reference(spark, tiny):
    assert_matches_sql(
        drift.data_drift_report, drift.data_drift_report(spark, tiny), tiny
    )


def test_comparison_rejects_mismatched_feature_types(spark):
    reference_df = sample(spark, 5, 1, 0)
    with pytest.raises(ValueError, match="numeric on one side"):
        Comparison.of(
            reference_df,
            reference_df.withColumn("new_mix", F.lit(0.4)),
            reference_df.columns,
        )


def test_drift_report_rejects_empty_reference_but_allows_empty_production(
    spark, tables
):
    tables.add("training_leads", []).add("prediction_logs", [])
    with pytest.raises(ValueError, match="empty"):
        drift.data_drift_report(spark, tables.dir)
    report = drift.data_drift_report(spark, tables.copy("training_leads").dir).collect()
    assert len(report) == 16 and {
        (row.measure, row.drifted, row.drift_share) for row in report
    } == {(None, False, 0)}


def test_drift_report_requires_two_shared_fields(spark, tables):
    tables.add(
        "training_leads",
        tables.given("training_leads").select(["lead_id", "industry", "engaged"]),
    )
    with pytest.raises(ValueError, match="two fields"):
        drift.data_drift_report(spark, tables.copy("prediction_logs").dir)


def test_retraining_requires_alerts_in_two_consecutive_calendar_weeks(spark, tables):
    score_by_week = {0: 0.2, 1: 0.9, 3: 0.9, 4: 0.9, 5: 0.2}
    predictions = [
        prediction(timestamp_at(weeks=week), score=score)
        for week, score in score_by_week.items()
        for _ in range(20)
    ]
    levels_df = drift.drift_response_levels(
        spark, tables.add("prediction_logs", predictions).copy("training_leads").dir
    )
    assert collect_column(levels_df, "response_level") == [1, 3, 3, 4, 1]


@pytest.mark.parametrize("second, fired", [(0, False), (1, True)])
def test_model_age_rule_uses_calendar_months(spark, second, fired):
    trees_df = create_local_dataframe(
        spark, [[datetime(2025, 11, 30, 12, tzinfo=UTC)]], "trained_at timestamp"
    )
    predictions_df = create_local_dataframe(
        spark,
        [[datetime(2026, 2, 28, 12, 0, second, tzinfo=UTC)]],
        "created_at timestamp",
    )
    assert retraining.age_rules(trees_df, predictions_df) == [
        ("model_age", pytest.approx(90, abs=0.001), fired)
    ]


def test_domain_classifier_distinguishes_drifted_production_from_training(
    spark, small, output_dir
):
    scored_rows = (
        drift.domain_classifier_drift(spark, small, output_dir).toArrow().to_pandas()
    )
    test_rows = scored_rows[scored_rows.side == "test"]
    reported_auc = JobOutput(spark, output_dir).report("domain_classifier")[
        "held_out_roc_auc"
    ]
    assert (
        reported_auc
        == pytest.approx(
            roc_auc(test_rows.origin == "production", test_rows.production_score)
        )
        and reported_auc > 0.55
    )
    assert len(test_rows) / len(scored_rows) == pytest.approx(0.2, abs=0.03)
    predictions = pd.read_parquet(
        f"{small}/prediction_logs.parquet", columns=["prediction_id", "lead_id"]
    ).drop_duplicates()
    splits = predictions.merge(
        scored_rows[scored_rows.origin == "production"],
        left_on="prediction_id",
        right_on="row_id",
        validate="1:1",
    )
    assert (
        len(splits) == len(predictions)
        and splits.groupby("lead_id").side.nunique().max() == 1
    )
