"""Tests for the streaming jobs. All log lines are synthetic, and some are deliberately malformed."""

import json
import math
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from replycast.sources.outputs import IncrementalTable, JobOutput
from replycast.streaming import alerts, drift, feeds, ingest, scoring
from tests.support import (
    MODEL_TABLES,
    Tables,
    assert_matches_sql,
    timestamp_at,
    collect_by_key,
    collect_column,
    prediction,
)

SOURCE_TABLES_BY_JOB = {
    scoring.stream_score_leads: ["incoming_leads"],
    scoring.stream_outcome_matching: ["prediction_logs", "outreach_events"],
    alerts.stream_error_rate_alerts: ["api_requests"],
    alerts.stream_api_down_alerts: ["api_requests"],
    alerts.stream_score_stats: ["prediction_logs"],
    drift.stream_feature_drift: ["prediction_logs"],
}


@pytest.fixture
def rough_ride(spark, tables: Tables, output_dir, monkeypatch):
    """Run a job on two batches of out-of-order rows, crash it right after a write in the second batch, then restart it."""

    def run_with_crash_recovery(job: Callable, source_tables: list[str]):
        tables.copy("training_leads", *MODEL_TABLES)
        rows_by_table = {name: tables.given(name).to_pylist() for name in source_tables}
        for name, rows in rows_by_table.items():
            random.Random(name).shuffle(rows)
            tables.add(name, rows[::2])
        job(spark, tables.dir, output_dir)
        for name, rows in rows_by_table.items():
            tables.add(
                name, rows[1::2] + ([] if name == "incoming_leads" else rows[::4])
            )

        original_add = IncrementalTable.add

        def add_and_crash(*args):
            original_add(*args)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(IncrementalTable, "add", add_and_crash)
            job(spark, tables.dir, output_dir)
        return job(spark, tables.dir, output_dir)

    return run_with_crash_recovery


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_late_data_duplicates_and_crashes(
    rough_ride, tables, job
):
    result_df = rough_ride(job, SOURCE_TABLES_BY_JOB[job])
    assert not result_df.isEmpty()
    assert_matches_sql(job, result_df, tables.dir)


def test_upsert_stores_each_prediction_exactly_once(rough_ride, tables, output_dir):
    stored_by_id = collect_by_key(
        rough_ride(ingest.prediction_store_upsert, ["prediction_logs"])
    )
    logged_by_id = {
        row["prediction_id"]: row for row in tables.given("prediction_logs").to_pylist()
    }
    assert stored_by_id.keys() == logged_by_id.keys()
    for key, row in stored_by_id.items():
        inputs = {
            name: value
            for name, value in logged_by_id[key]["input_features"].items()
            if value is not None
        }
        inputs = {
            name: value
            for name, value in inputs.items()
            if isinstance(value, str) or math.isfinite(value)
        }
        assert (json.loads(row["input_json"]), row["input_fields"]) == (
            inputs,
            len(inputs),
        )
        assert (row["log_date"], row["predicted_score"]) == (
            logged_by_id[key]["created_at"].date(),
            logged_by_id[key]["score"],
        )
    assert list(Path(output_dir).glob("prediction_store/batches/*/log_date=*"))


def test_latency_sketches_survive_restarts(rough_ride, tables):
    windows = collect_by_key(
        rough_ride(alerts.stream_slow_inference_alerts, ["prediction_logs"])
    )
    logs_pdf = pd.read_parquet(f"{tables.dir}/prediction_logs.parquet")
    expected = logs_pdf.groupby(logs_pdf.created_at.dt.floor("5min")).inference_ms
    assert len(windows) == expected.ngroups
    for window_start, latencies in expected:
        stats = windows[window_start]
        values = sorted(latencies)
        n = len(latencies)
        assert (stats["n"], stats["max_ms"], stats["alert"]) == (
            n,
            values[-1],
            stats["p95_ms"] > 50,
        )
        assert (
            values[max(1, math.floor(0.94 * n)) - 1]
            <= stats["p95_ms"]
            <= values[math.ceil(0.96 * n) - 1]
        )


def test_late_successful_request_retracts_error_rate_alert(spark, tables, output_dir):
    tables.add(
        "api_requests",
        [
            {"created_at": timestamp_at(), "status_code": code}
            for code in [500] + [200] * 18
        ],
    )
    assert collect_column(
        alerts.stream_error_rate_alerts(spark, tables.dir, output_dir), "n_requests"
    ) == [19]
    tables.add(
        "api_requests",
        [{"request_id": 20, "created_at": timestamp_at(minutes=9), "status_code": 200}],
    )
    assert alerts.stream_error_rate_alerts(spark, tables.dir, output_dir).isEmpty()


def test_late_data_merges_and_splits_alert_streaks(spark, tables, output_dir):
    def append_and_get_streaks(*daily_batches: tuple[int, float, int]) -> list[int]:
        rows = [
            prediction(timestamp_at(days=day), score=score)
            for day, score, n_rows in daily_batches
            for _ in range(n_rows)
        ]
        tables.add("prediction_logs", rows)
        return collect_column(
            drift.stream_sustained_alerts(spark, tables.dir, output_dir), "streak_days"
        )

    assert append_and_get_streaks(
        (6, 0.2, 20), (7, 0.9, 20), (9, 0.9, 20), (10, 0.9, 20)
    ) == [1, 1, 2]
    assert append_and_get_streaks((8, 0.9, 20)) == [1, 2, 3, 4]
    assert append_and_get_streaks((9, 0.2, 500)) == [1, 2, 0, 1]


def test_log_ingest_handles_initially_missing_directory(spark, tmp_path, output_dir):
    log_dir = tmp_path / "logs"
    assert ingest.prediction_log_ingest(spark, "", output_dir, str(log_dir)).isEmpty()

    log_dir.mkdir()
    valid_entry = {
        "timestamp": "2026-01-05T01:00:00+01:00",
        "score": 1,
        "input": {"jobtitle": " é ", "skills": "", "x": 1},
    }
    mistyped_entry = {
        "timestamp": 5,
        "score": "0.5",
        "label": 1,
        "inference_ms": 2.5,
        "input": {"llm_quality": "50"},
    }
    lines = [
        json.dumps(valid_entry),
        "",
        " \t",
        "42",
        "[{}]",
        '{"score": 0.',
        '{"score": 0.5} x',
        json.dumps(mistyped_entry),
    ]
    (log_dir / "first.jsonl").write_text("\r\n".join(lines))
    ingest.prediction_log_ingest(spark, "", output_dir, str(log_dir))
    (log_dir / "second.jsonl").write_text(
        json.dumps(valid_entry) + '\n{"input": "none"}'
    )

    rows = (
        ingest.prediction_log_ingest(spark, "", output_dir, str(log_dir))
        .drop("file_id")
        .toArrow()
        .to_pylist()
    )
    non_null_fields = sorted(
        (
            {name: value for name, value in row.items() if value is not None}
            for row in rows
        ),
        key=len,
    )
    expected_row = {
        "created_at": timestamp_at(),
        "score": 1.0,
        "jobtitle": " é ",
        "input_fields": 2,
    }
    assert non_null_fields == [
        {"input_fields": 0},
        {"inference_ms": 2.5, "input_fields": 0},
        expected_row,
        expected_row,
    ]
    assert JobOutput(spark, output_dir).report("predictions")["n_rejected_lines"] == 4


def test_ingests_lines_appended_to_already_processed_file(spark, tmp_path, output_dir):
    for score in (0.1, 0.2):
        with (tmp_path / "log.jsonl").open("a") as log_file:
            log_file.write(json.dumps({"score": score}) + "\n")
        stored_df = ingest.prediction_log_ingest(
            spark, "", output_dir, str(tmp_path / "log.jsonl")
        )
    assert sorted(row.score for row in stored_df.collect()) == [0.1, 0.2]


def test_tails_prediction_and_request_logs_across_appends_and_crash(
    spark, tmp_path, output_dir, monkeypatch
):
    def append_and_ingest(**content_by_file: bytes) -> list[tuple]:
        for name, content in content_by_file.items():
            with (tmp_path / name).open("ab") as log_file:
                log_file.write(content)
        lines_df = ingest.stream_appended_logs(spark, str(tmp_path), output_dir)
        return sorted(
            lines_df.select(
                "kind", "line_no", "accepted", "score", "status_code"
            ).collect()
        )

    initial_rows = [("predictions", 1, True, 0.2, None)]
    assert (
        append_and_ingest(
            predictions=b'{"score": 0.1, "score": 0.2}\n \n{"input": {"jobtitle": "\xc3'
        )
        == initial_rows
    )
    original_add = IncrementalTable.add

    def add_and_crash(*args):
        original_add(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(IncrementalTable, "add", add_and_crash)
        append_and_ingest(predictions=b'\xa9"}}\n[]\n{"score": 1}')
    appended_rows = [
        ("predictions", 3, True, None, None),
        ("predictions", 4, False, None, None),
    ]
    assert append_and_ingest(requests=b'{"status_code": 200}\n') == [
        *initial_rows,
        *appended_rows,
        ("requests", 1, True, None, 200),
    ]
    stored_df = JobOutput(spark, output_dir).incremental("predictions").read()
    assert {row.jobtitle for row in stored_df.collect()} == {None, "é"}


def test_request_rows_get_unique_ids_across_restarts(spark, tables, output_dir):
    for _ in range(2):
        result_df = ingest.request_log_ingest(
            spark, tables.copy("landing_files").dir, output_dir
        )
    assert_matches_sql(ingest.request_log_ingest, result_df, tables.dir)
    assert (
        len(
            collect_by_key(spark.read.parquet(f"{output_dir}/api_metrics"), "metric_id")
        )
        >= result_df.count()
    )


def test_stored_input_json_omits_non_finite_values(spark, tables):
    inputs = dict(
        llm_quality=0,
        llm_engagement=math.nan,
        companyfoundedon=-math.inf,
        summary='"\n',
        skills="",
    )
    tables.add("prediction_logs", [prediction(input_features=inputs), prediction()])
    stored_inputs = collect_column(
        ingest.prediction_store_upsert(spark, tables.dir), "input_json"
    )
    assert list(map(json.loads, stored_inputs)) == [
        {"llm_quality": 0, "summary": '"\n', "skills": ""},
        {},
    ]


def test_each_submission_is_logged_or_quarantined_exactly_once(
    spark, rough_ride, tables, output_dir
):
    rough_ride(scoring.stream_score_leads, ["incoming_leads"])
    output = JobOutput(spark, output_dir)
    scored, quarantined = (
        collect_by_key(output.incremental(f"{name}_submissions").read())
        for name in ("scored", "quarantined")
    )
    assert sorted([*scored, *quarantined]) == sorted(
        tables.given("incoming_leads")["submission_id"].to_pylist()
    )


def test_job_keeps_running_when_trigger_interval_is_set(spark, tables, output_dir):
    table = feeds.UpsertTable(
        JobOutput(spark, output_dir),
        "error_rate_alerts",
        alerts.ERROR_SCHEMA,
        "window_start",
    )
    tables.add("api_requests", [])
    spark.conf.set(feeds.TRIGGER_INTERVAL_CONF, "1 second")
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            alerts.stream_error_rate_alerts, spark, tables.dir, output_dir
        )
        try:
            for hour in range(2):
                tables.add(
                    "api_requests",
                    [{"created_at": timestamp_at(hours=hour), "status_code": 500}],
                )
                deadline = time.monotonic() + 120
                while table.read().count() <= hour:
                    assert not job_future.done() and time.monotonic() < deadline
        finally:
            spark.conf.unset(feeds.TRIGGER_INTERVAL_CONF)
            for query in spark.streams.active:
                query.stop()
