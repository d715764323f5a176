import math

import pytest

from replycast.operators.runs import REGISTRY_SCHEMA
from replycast.plans import evaluation
from replycast.sources.outputs import JobOutput
from tests.support import timestamp_at, collect_by_key


@pytest.fixture
def runs(tables) -> str:
    """Run 1 has ties and invalid scores, run 2 has no positives, and run 3 has 65% precision at its lowest score."""
    scores_by_run = {
        1: [
            (0.9, 0),
            (0.5, 1),
            (0.5, 0),
            (0.2, 1),
            (0.1, 0),
            (None, 1),
            (math.nan, 1),
            (1.5, 1),
        ],
        2: [(0.7, 0), (0.3, 0)],
        3: [(0.9, 1)] * 13 + [(0.4, 0)] * 7,
    }
    rows = [
        {
            "run_id": run_id,
            "fold": 1,
            "side": "test",
            "score": score,
            "engaged": engaged,
        }
        for run_id, labelled_scores in scores_by_run.items()
        for score, engaged in labelled_scores
    ]
    return tables.add("validation_scores", rows).dir


def test_metrics_match_hand_computed_values(spark, runs):
    metrics = collect_by_key(evaluation.run_test_metrics(spark, runs))
    assert list(metrics[1].values())[1:] == pytest.approx(
        [1, 2, 1, 1, 0.4, 1 / 3, 0.5, 0.4, 2.5 / 6, 5 / 12]
    )
    assert list(metrics[2].values())[1:] == [0, 1, 0, 1, 0.5, 0, 0, 0, None, None]


def test_thresholds_match_hand_computed_values(spark, runs):
    thresholds = collect_by_key(evaluation.threshold_for_target_precision(spark, runs))
    assert {
        run_id: (row["reached"], row["threshold"], row["n_selected"])
        for run_id, row in thresholds.items()
    } == {
        1: (False, 0.2, 4),
        2: (False, 0.3, 2),
        3: (True, 0.4, 20),
    }


def test_precision_at_k_skips_k_above_run_row_count(spark, runs):
    metrics = collect_by_key(evaluation.precision_at_k(spark, runs), "run_id", "k")
    assert {key: (row["hits"], row["band"]) for key, row in metrics.items()} == {
        (1, 5): (2, "below"),
        (3, 5): (5, "target"),
        (3, 10): (10, "target"),
        (3, 15): (13, "target"),
        (3, 20): (13, "target"),
    }


def test_registry_version_increments_only_when_best_run_changes(
    spark, tables, output_dir
):
    registry = JobOutput(spark, output_dir).incremental("run_registry", REGISTRY_SCHEMA)

    def register(*new_runs: tuple[int, float]) -> tuple:
        defaults = {
            "experiment_id": 1,
            "run_name": "tree_a",
            "started_at": timestamp_at(),
            "test_recall": math.nan,
        }
        tables.add(
            "experiment_runs",
            [defaults | {"run_id": run_id, "test_f1": f1} for run_id, f1 in new_runs],
        )
        (entry,) = evaluation.register_best_runs(
            spark, tables.dir, output_dir
        ).collect()
        return (
            entry.run_id,
            entry.n_candidates,
            sorted(row.version for row in registry.read().collect()),
        )

    assert register((1, 0.5)) == (1, 1, [1])
    assert register() == (1, 1, [1])
    assert register((2, 0.4)) == (1, 2, [1, 1])
    assert register((3, 0.5)) == (3, 3, [1, 1, 2])
