"""Test jobs against hand-computed results on small synthetic datasets, covering boundary values, ties and nulls."""

import math
from collections.abc import Sequence

import pytest

from replycast.plans import (
    campaigns,
    drift,
    enrichment,
    evaluation,
    features,
    monitoring,
    preparation,
    profiling,
    scoring,
)
from replycast.streaming import alerts
from replycast.streaming.drift import stream_feature_drift
from replycast.streaming.scoring import stream_outcome_matching
from tests.support import timestamp_at, contact, prediction, make_submission

WEEK_START = timestamp_at().date()


def assert_rows(df, expected: Sequence[tuple]) -> None:
    """Assert that ``df``, sorted by all columns, matches ``expected``. Floats are compared approximately."""
    actual = [
        tuple(row.values()) for row in df.orderBy(*df.columns).toArrow().to_pylist()
    ]
    assert actual == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def make_outreach_event(lead_id: int, activity: str, **overrides) -> dict:
    return {
        "occurred_at": timestamp_at(days=1),
        "campaign_id": 1,
        "lead_id": lead_id,
        "activity": activity,
        **overrides,
    }


def make_validation_row(score: float | None, engaged: int, **overrides) -> dict:
    return {
        "run_id": 1,
        "lead_id": 1,
        "fold": 1,
        "side": "test",
        "score": score,
        "engaged": engaged,
        **overrides,
    }


@pytest.fixture
def with_models(tables):
    """Add two models that predict 0.2 and 0.55 when ``llm_quality`` is below 50, and 0.8 and 0.9 otherwise."""
    model_features, trees = [], []
    for version, probabilities in {"0.3.0": (0.2, 0.8), "0.4.0": (0.55, 0.9)}.items():
        model_features.append(
            {
                "model_version": version,
                "slot": 0,
                "feature": "llm_quality",
                "fill_value": 50.0,
            }
        )
        root = {
            "feature": "llm_quality",
            "threshold": 50.0,
            "yes_node": 1,
            "no_node": 2,
            "cover": 2.0,
        }
        leaves = [{"leaf": math.log(p / (1 - p)), "cover": 1.0} for p in probabilities]
        trees.append(
            {
                "model_version": version,
                "trained_at": timestamp_at(days=-10),
                "nodes": [root, *leaves],
            }
        )
    return tables.add("model_features", model_features).add("model_trees", trees)


@pytest.fixture
def drifted(tables):
    """Write training data (quality 1-4; industry a, a, b, b) and drifted logs (quality 3, 5; industry a, a, a)."""
    training = [
        {"llm_quality": n, "industry": name, "engaged": 0}
        for n, name in enumerate("aabb", start=1)
    ]
    inputs = [
        {"llm_quality": quality, "industry": "a", "llm_engagement": math.nan}
        for quality in (3, 5, None)
    ]
    logs = [prediction(input_features=values) for values in inputs]
    return (
        tables.add("training_leads", [*training, {"engaged": 1}])
        .add("prediction_logs", logs)
        .dir
    )


def test_derives_engagement_labels_from_contact_exports(spark, tables):
    states = [
        ("networkReplied", "paused"),
        ("networkInterested", "done"),
        (None, "done"),
        ("networkreplied", "Done"),
    ]
    rows = [
        contact(n, laststate=state, status=status)
        for n, (state, status) in enumerate(states)
    ]
    tables.add(
        "campaign_contacts", [*rows, contact(0, export_id=2), contact(1, export_id=2)]
    )
    summary_df = preparation.engagement_label_summary(spark, tables.dir)
    assert_rows(summary_df, [(1, 4, 2, 1, 1, 2 / 3, 2.0), (2, 2, 0, 0, 2, None, 0.0)])
    state_counts_df = preparation.campaign_state_tallies(spark, tables.dir).filter(
        "laststate IS NULL"
    )
    assert_rows(state_counts_df, [(None, None, None, 2), (None, "done", 0, 1)])
    labelled_df = preparation.labelled_contacts(spark, tables.dir)
    assert_rows(labelled_df.select("record_id", "engaged"), [(1, 1), (2, 1), (3, 0)])
    assert {"email", "phone", "status"}.isdisjoint(labelled_df.columns)


def test_frequencies_break_ties_by_code_point(spark, tables):
    values = [
        ("a", "x, y,,x"),
        ("B", "\N{NO-BREAK SPACE}Y "),
        ("", None),
        ("", " "),
        (None, None),
    ]
    tables.add(
        "campaign_contacts",
        [
            contact(n, industry=name, skills=text)
            for n, (name, text) in enumerate(values)
        ],
    )
    frequencies_df = profiling.value_frequencies(spark, tables.dir).drop("column_name")
    assert_rows(
        frequencies_df, [("", 2, 50.0, 1), ("B", 1, 25.0, 2), ("a", 1, 25.0, 3)]
    )
    list_frequencies_df = profiling.list_value_frequencies(spark, tables.dir).drop(
        "column_name"
    )
    assert_rows(
        list_frequencies_df, [("Y", 1, 25.0, 2), ("x", 2, 50.0, 1), ("y", 1, 25.0, 3)]
    )


def test_rank_correlation_uses_average_rank_for_ties(spark, tables):
    pairs = [(1, 0.1), (2, 0.2), (2, 0.3), (90, 0.4), (0, math.inf)]
    rows = [
        {"llm_quality": x, "llm_engagement": y, "llm_company_fit": 1, "engaged": 0}
        for x, y in pairs
    ]
    corr_df = profiling.rank_correlation_pairs(
        spark, tables.add("training_leads", rows).dir
    )
    corr_df = corr_df.filter("feature_a = 'llm_quality' AND n > 0").drop("feature_a")
    assert_rows(
        corr_df,
        [
            ("llm_company_fit", 5, None, False),
            ("llm_engagement", 4, math.sqrt(0.9), True),
        ],
    )


def test_tokens_are_estimated_per_batch(spark, tables):
    # An entry such as '0. Title: CEO' has 13 characters, so the two batches have 139 and 13 characters.
    tables.add("campaign_contacts", [contact(n, jobtitle="CEO") for n in range(11)])
    estimate_df = enrichment.enrichment_cost_estimate(
        spark, tables.dir, budget_usd=0.009195
    )
    assert_rows(
        estimate_df.filter("llm_model != 'gpt-4o-mini'"),
        [
            (1, "gpt-4-turbo", 2, 39, 600, 0.01839, False),
            (1, "gpt-4o", 2, 39, 600, 0.009195, True),
        ],
    )


def test_interaction_features_at_boundary_values(spark, tables):
    base_row = {
        "industry": "Internet",
        "companylocation": "Paris, FR",
        "jobtitle": "CEO",
        "engaged": 0,
    }
    in_range = {
        "companysize": "501-1000",
        "companyfoundedon": 2021.0,
        "languages": ",",
        "summary": "",
    }
    out_of_range = {"companysize": "1001-5000", "companyfoundedon": 2020.0}
    tables.add(
        "training_leads", [base_row | in_range, base_row | out_of_range, base_row]
    )
    assert_rows(
        features.profile_interaction_features(spark, tables.dir),
        [
            (1, 1, 2, 0.75, 1, 1, 0, 1),
            (2, 0, 0, 0.25, 1, 0, 1, 0),
            (3, 0, 0, 0.25, 0, 0, 0, 0),
        ],
    )


def test_classification_report_and_roc_pr_curves_for_single_run(spark, tables):
    scores = [(0.9, 1), (0.5, 1), (0.5, 0), (0.2, 1), (math.nan, 0), (None, 0)]
    tables.add(
        "validation_scores",
        [
            *[make_validation_row(*row) for row in scores],
            make_validation_row(0.7, 0, side="train"),
        ],
    )
    assert_rows(
        evaluation.classification_report(spark, tables.dir).drop("run_id"),
        [
            ("0", 0, 0, 0, 1),
            ("1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("macro", *[1 / 3] * 3, 4),
            ("weighted", 0.5, 0.5, 0.5, 4),
        ],
    )
    assert_rows(
        evaluation.roc_pr_curves(spark, tables.dir).drop("run_id"),
        [
            (0.2, 3, 1, 0.75, 1.0, 1.0),
            (0.5, 2, 1, 2 / 3, 2 / 3, 1.0),
            (0.9, 1, 0, 1.0, 1 / 3, 0.0),
        ],
    )


def test_overfit_gap_compares_train_and_test_fold_means(spark, tables):
    rows = [
        make_validation_row(0.9, 1),
        make_validation_row(0.1, 1, fold=2),
        make_validation_row(0.9, 1, side="train"),
        make_validation_row(0.9, 1, run_id=2),
    ]
    assert_rows(
        evaluation.fold_overfit_summary(
            spark, tables.add("validation_scores", rows).dir
        ),
        [
            (1, 2, 1.0, 0.0, 0.5, 0.5, 0.5, "high"),
            (2, 1, None, None, 1.0, 0.0, None, None),
        ],
    )


def test_feature_set_leaderboard_and_comparison_for_single_experiment(spark, tables):
    scores = [
        ("classical_only", 0.6),
        ("classical_only", 0.6),
        ("classical_only", 0.3),
        ("classical_only", math.nan),
    ]
    base_run = {
        "experiment_id": 1,
        "started_at": timestamp_at(),
        "n_features": "7",
        "test_recall": 0.4,
    }
    runs = [
        base_run | {"feature_set": name, "test_f1": f1}
        for name, f1 in [*scores, ("lasso_selected", 0.63)]
    ]
    tables.add(
        "experiment_runs",
        [
            *runs,
            base_run | {"feature_set": "llm_only", "test_f1": 0.5, "n_features": "all"},
        ],
    )
    assert_rows(
        evaluation.feature_set_leaderboard(spark, tables.dir).drop(
            "experiment_id", "best_model"
        ),
        [
            ("classical_only", 3, 0.5, 0.6, math.sqrt(0.03), None, 0.4, None, 2, 7),
            ("lasso_selected", 1, 0.63, 0.63, None, None, 0.4, None, 5, 7),
            ("llm_only", 1, 0.5, 0.5, None, None, 0.4, None, 6, None),
        ],
    )
    assert_rows(
        evaluation.feature_set_comparison(spark, tables.dir),
        [(1, 0.5, 0.5, 0.0, "llm", 5.0, "minimal")],
    )


def test_batch_request_summary_and_shadow_model_comparison(spark, with_models):
    leads = [make_submission(llm_quality=quality) for quality in (49, 50, None, 101)]
    data_dir = with_models.add(
        "incoming_leads", [*leads, make_submission(batch_id=2, llm_quality=-1)]
    ).dir
    assert_rows(
        scoring.batch_request_summary(spark, data_dir),
        [(1, 3, 1, 0.6, 2), (2, 0, 1, None, 0)],
    )
    expected_transitions = [
        ("High", "Critical", 2, 0.8, 0.9, 0),
        ("Low", "Low", 1, 0.2, 0.55, 1),
    ]
    assert_rows(scoring.shadow_model_comparison(spark, data_dir), expected_transitions)


def test_campaigns_count_each_contacted_lead_once(spark, tables):
    sent = [
        make_outreach_event(n, "networkSent", arm="model" if n < 2 else "random")
        for n in (0, 0, 1, 2, 3, 4)
    ]
    replies = [
        make_outreach_event(n, "networkReplied", arm="model" if n < 2 else "random")
        for n in (0, 1, 1, 2, 9)
    ]
    tables.add(
        "outreach_events",
        [
            *sent,
            *replies,
            make_outreach_event(3, "emailsReplied"),
            make_outreach_event(0, "networkSent", campaign_id=2),
        ],
    )
    assert_rows(
        campaigns.ab_test_results(spark, tables.dir), [(1, 2, 2, 1.0, 3, 1, 1 / 3, 3.0)]
    )
    assert_rows(
        campaigns.campaign_performance(spark, tables.dir),
        [(1, 5, 3, 0.6, 0.6 / 0.65, 1.5, "continue"), (2, 1, 0, 0.0, 0.0, 0.0, "stop")],
    )


def test_threshold_recalibration_and_concept_drift_use_outcomes(spark, tables):
    labels = {
        0.9: "engaged",
        0.769: "engaged",
        0.6: "engaged",
        0.131: None,
        0.95: "engaged",
    }
    logs = [
        prediction(lead_id=n, campaign_id=1, score=x, predicted_label=labels[x])
        for n, x in enumerate(labels)
    ]
    events = [
        make_outreach_event(n, activity)
        for n, activity in enumerate(
            ["networkReplied", "done", "networkInterested", "done"]
        )
    ]
    tables.add("prediction_logs", logs).add("outreach_events", events)
    assert_rows(
        campaigns.threshold_recalibration(spark, tables.dir),
        [(1, 4, 0.5, 0.6, 3, 2 / 3)],
    )
    assert_rows(
        campaigns.concept_drift_weekly(spark, tables.dir),
        [(WEEK_START, 5, 4, 0.6, 0.75, 0.5, 0.1, 2 / 3)],
    )


def test_latency_and_score_percentiles_are_interpolated(spark, tables):
    calls = [(0, 200, 10.0), (0.25, 300, 20.0), (0.5, None, math.inf)]
    requests = [
        dict(
            created_at=timestamp_at(seconds=s),
            endpoint="/",
            status_code=c,
            response_ms=ms,
        )
        for s, c, ms in calls
    ]
    logs = [
        prediction(
            timestamp_at(minutes=6 * n),
            score=n / 10,
            predicted_label=None if n else "engaged",
        )
        for n in range(11)
    ]
    tables.add("api_requests", requests).add("prediction_logs", logs)
    assert_rows(
        monitoring.endpoint_load_summary(spark, tables.dir),
        [(WEEK_START, "/", 3, 2, 6.0, 15.0, 15.0, 19.5, 19.9)],
    )
    stats_df = monitoring.model_version_stats(spark, tables.dir)
    assert_rows(
        stats_df.select("n_predictions", "n_engaged", "score_p25", "score_p95"),
        [(11, 1, 0.25, 0.95)],
    )
    assert_rows(
        alerts.stream_score_stats(spark, tables.dir),
        [
            (timestamp_at(), 10, 0.45, 0.225, 0.45, 0.675, 0.1, False),
            (timestamp_at(hours=1), 1, 1.0, 1.0, 1.0, 1.0, 0.0, True),
        ],
    )


def test_numeric_and_categorical_drift(spark, drifted):
    # The empirical CDFs differ by 1/4, 1/2, 1/4 and 1/2 over four unit-width intervals.
    p_value = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k**2 / 3) for k in range(1, 20))
    numeric_df = drift.numeric_feature_drift(spark, drifted).filter(
        "feature IN ('llm_quality', 'llm_engagement')"
    )
    assert_rows(
        numeric_df.drop("week_start"),
        [
            ("llm_engagement", 0, 0, None, None, None),
            ("llm_quality", 4, 2, 0.5, p_value, 1.5 / math.sqrt(1.25)),
        ],
    )
    js_divergence = (math.log(4 / 3) + math.log(2 / 3) / 2 + math.log(2) / 2) / 2
    assert_rows(
        drift.categorical_feature_drift(spark, drifted).filter("n_categories > 0"),
        [
            (
                WEEK_START,
                "industry",
                2,
                3.0,
                math.erfc(math.sqrt(1.5)),
                math.sqrt(0.3),
                math.sqrt(js_divergence),
            )
        ],
    )


def test_bin_distribution_psi_and_missing_rates(spark, drifted):
    bins_df = drift.drift_distribution_table(spark, drifted).filter(
        "feature = 'llm_quality' AND bucket >= '2'"
    )
    assert_rows(
        bins_df.drop("feature"),
        [("2", 1, 1, 0.25, 0.5), ("3", 1, 0, 0.25, 0.0), ("4", 0, 1, 0.0, 0.5)],
    )
    quality_psi = (
        3 * 0.2499 * math.log(2500) + 0.25 * math.log(2) + 0.4999 * math.log(5000)
    )
    assert_rows(
        drift.population_stability_index(spark, drifted)
        .dropna()
        .drop("week_start", "band"),
        [
            ("industry", 0.5 * math.log(2) + 0.4999 * math.log(5000)),
            ("llm_quality", quality_psi),
        ],
    )
    missing_rates_df = drift.missing_rate_change(spark, drifted).filter(
        "feature IN ('llm_quality', 'llm_engagement')"
    )
    assert_rows(
        missing_rates_df.drop("week_start"),
        [
            ("llm_engagement", 3, 1.0, 1.0, 0.0, 1.0),
            ("llm_quality", 1, 0.2, 1 / 3, 2 / 15, 5 / 3),
        ],
    )


def test_prediction_drift_baselines_use_different_windows(spark, tables):
    tables.add(
        "prediction_logs",
        [
            prediction(timestamp_at(weeks=week), score=x)
            for week, x in [(0, 0.1), (1, 0.9), (5, 0.9)]
        ],
    )
    latest_week_df = drift.prediction_drift_weekly(spark, tables.dir).filter(
        "week_start > '2026-02-01'"
    )
    expected = [("expanding", 2, 0.5), ("fixed", 1, 1.0), ("sliding", 1, 0.0)]
    assert_rows(latest_week_df.select("baseline", "n_baseline", "statistic"), expected)


def test_feature_shift_is_reported_in_input_drift_streaming_drift_and_retrain_triggers(
    spark, with_models
):
    training = [{"lead_id": n, "llm_quality": 10, "engaged": 0} for n in range(20)]
    baseline = [
        prediction(lead_id=n, score=0.2, input_features={"llm_quality": 10})
        for n in range(20)
    ]
    shifted = [
        prediction(
            timestamp_at(weeks=1),
            lead_id=n,
            score=0.769,
            input_features={"llm_quality": 90},
        )
        for n in range(20, 40)
    ]
    events = [
        make_outreach_event(
            n, "networkReplied" if n >= 36 else "done", occurred_at=timestamp_at(days=8)
        )
        for n in range(40)
    ]
    contacts = [contact(n, lead_id=n, status="done") for n in range(520)]
    with_models.add("training_leads", training).add(
        "prediction_logs", baseline + shifted
    ).add("outreach_events", events)
    data_dir = with_models.add("campaign_contacts", contacts).dir

    assert_rows(
        drift.model_input_drift(spark, data_dir).drop("measure"),
        [("llm_quality", 20, 40, "ks", True)],
    )
    expected_daily = [
        (WEEK_START, 20, "", 0.0, False),
        (timestamp_at(weeks=1).date(), 20, "llm_quality", 1 / 16, False),
    ]
    assert_rows(stream_feature_drift(spark, data_dir), expected_daily)
    assert {
        row.rule: (row.measure, row.fired)
        for row in drift.retrain_triggers(spark, data_dir).collect()
    } == {
        "data_drift": (1 / 16, False),
        "score_drift": (pytest.approx(2 * math.exp(-20)), True),
        "low_engagement": (0.1, False),
        "low_precision": (0.2, True),
        "model_age": (17, False),
        "new_labels": (500, False),
    }


def test_replies_match_predictions_within_fourteen_days_inclusive(spark, tables):
    reply_times = [
        timestamp_at(seconds=-1),
        timestamp_at(),
        timestamp_at(seconds=1.9),
        timestamp_at(days=14),
        timestamp_at(days=14, microseconds=1),
    ]
    tables.add("prediction_logs", [prediction(lead_id=7), prediction()])
    tables.add(
        "outreach_events",
        [
            make_outreach_event(7, "networkReplied", occurred_at=ts)
            for ts in reply_times
        ],
    )
    matches_df = stream_outcome_matching(spark, tables.dir).select(
        "prediction_id", "event_id", "delay_seconds"
    )
    assert_rows(matches_df, [(1, 2, 0), (1, 3, 1), (1, 4, 14 * 86_400)])
