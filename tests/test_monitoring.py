import math

import pandas as pd
import pytest

from replycast.plans import monitoring
from tests.support import timestamp_at, collect_by_key, collect_column, prediction


def test_snapshot_returns_defaults_when_logs_are_missing(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    snapshot_df = monitoring.monitoring_snapshot(
        spark, "", None, str(tmp_path / "absent"), str(tmp_path / "empty")
    )
    (row,) = snapshot_df.collect()
    assert row.asDict() == dict.fromkeys(snapshot_df.columns, 0) | {"success_rate": 1}


def test_health_checks_include_days_without_traffic(spark, tables):
    tables.add("prediction_logs", [prediction(timestamp_at(days=2), inference_ms=50.1)])
    tables.add(
        "api_requests",
        [
            {"created_at": timestamp_at(), "status_code": code}
            for code in [204] * 19 + [None]
        ],
    )
    health_df = monitoring.daily_health_checks(spark, tables.dir)
    assert collect_column(health_df, "uptime_band") == ["yellow", "green", "green"]
    assert collect_column(health_df, "no_traffic") == [True, True, False]
    assert collect_column(health_df, "latency_alert") == [False, False, True]


def test_histogram_bins_are_closed_on_the_right(spark, tables):
    tables.add(
        "prediction_logs", [prediction(score=score) for score in (0.0, 0.25, 0.26, 1.0)]
    )
    bins = collect_by_key(
        monitoring.score_latency_histograms(spark, tables.dir, bins=4), "metric", "bin"
    )
    assert [bins["score", bin_number]["n"] for bin_number in range(1, 5)] == [
        2,
        1,
        0,
        1,
    ]
    assert [bins["inference_ms", bin_number]["n"] for bin_number in range(1, 5)] == [
        4,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("copies", [1, 100])
def test_duplicates_do_not_count_towards_recent_predictions_limit(
    spark, tables, copies
):
    rows = [
        prediction(
            timestamp_at(minutes=n), prediction_id=n, score=0.9 if n == 5 else 0.5
        )
        for n in range(6)
    ]
    tables.add("prediction_logs", rows + [rows[-1]] * copies)
    recent_df = monitoring.recent_predictions(spark, tables.dir, size=3, shown=2)
    actual = sorted(recent_df.select("place", "prediction_id", "shown").collect())
    assert actual == [(1, 5, False), (2, 4, True), (3, 3, False)]


def test_approximate_latency_percentiles_stay_within_rank_error(spark, tables):
    rows = [
        prediction(timestamp_at(seconds=n), inference_ms=float(n * 7919 % 10_007))
        for n in range(7203)
    ]
    tables.add("prediction_logs", rows[::2]).add("prediction_logs", rows[1::2])
    trend = collect_by_key(monitoring.latency_trend_approx(spark, tables.dir))
    latencies_by_hour = (
        pd.DataFrame(rows).groupby(pd.Grouper(key="created_at", freq="h")).inference_ms
    )
    assert len(trend) == 3
    for hour, latencies in latencies_by_hour:
        actual, sorted_latencies, n = trend[hour], sorted(latencies), len(latencies)
        assert (actual["n"], actual["mean_ms"], actual["max_ms"]) == (
            n,
            pytest.approx(latencies.mean()),
            sorted_latencies[-1],
        )
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.01) * n))
            max_rank = min(n, math.ceil((quantile + 0.01) * n))
            assert (
                sorted_latencies[min_rank - 1]
                <= actual[name]
                <= sorted_latencies[max_rank - 1]
            )
