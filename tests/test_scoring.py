import json
import math
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from replycast.operators.external import OnnxClassifier
from replycast.operators.models import load_model
from replycast.plans import features, monitoring, scoring
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table
from tests.support import (
    MONDAY,
    collect_by_key,
    collect_column,
    prediction,
    roc_auc,
    make_submission,
)


def split(feature, threshold, yes_node, no_node, cover) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "yes_node": yes_node,
        "no_node": no_node,
        "cover": cover,
    }


def leaf(value, cover) -> dict:
    return {"leaf": value, "cover": cover}


# Edge cases: a feature used twice on one path, a feature missing from the model's feature list, and a single-leaf tree.
TREES = [
    [
        split("llm_quality", 50.0, 1, 2, 10),
        split("llm_engagement", 0.5, 3, 4, 4),
        split("llm_quality", 80.0, 5, 6, 6),
        leaf(-1.0, 1),
        leaf(-0.2, 3),
        leaf(0.3, 4),
        split("has_summary", 0.5, 7, 8, 2),
        leaf(0.6, 0.5),
        leaf(1.4, 1.5),
    ],
    [split("timezone", 0.5, 2, 1, 10), leaf(9.0, 1), leaf(-0.1, 9)],
    [leaf(0.05, 10)],
]
INPUTS = {
    "llm_quality": 50.0,
    "llm_engagement": 0.5,
    "has_summary": None,
    "companysize_2-10": None,
}


def expected_leaf_value(
    lead: dict, known_features: set, nodes: list, node_index: int = 0
) -> float:
    """Return a tree's expected leaf value, conditioned on a subset of the lead's features."""
    node = nodes[node_index]
    if "leaf" in node:
        return node["leaf"]
    children = node["yes_node"], node["no_node"]
    if node["feature"] in known_features:
        return expected_leaf_value(
            lead,
            known_features,
            nodes,
            children[lead[node["feature"]] >= node["threshold"]],
        )
    covers = [nodes[child]["cover"] for child in children]
    return np.average(
        [expected_leaf_value(lead, known_features, nodes, child) for child in children],
        weights=covers,
    )


def log_odds(lead: dict, known_features=None) -> float:
    return sum(
        expected_leaf_value(
            lead, set(lead if known_features is None else known_features), nodes
        )
        for nodes in TREES
    )


@pytest.fixture
def leads(tables) -> list[dict]:
    """Create leads covering every reachable tree path, including exact threshold values, and return their model inputs."""
    model = {"model_version": "0.3.0", "trained_at": MONDAY}
    tables.add("model_trees", [model | {"nodes": nodes} for nodes in TREES])
    slots = [
        {"slot": slot, "feature": name, "fill_value": INPUTS[name]}
        for slot, name in enumerate(INPUTS)
    ]
    tables.add("model_features", [model | slot for slot in slots])
    cases = list(product([49, None, 80], [0.1, 0.5], [None, ""]))
    rows = [
        make_submission(llm_quality=quality, llm_engagement=engagement, summary=summary)
        for quality, engagement, summary in cases
    ]
    tables.add("incoming_leads", [*rows, make_submission(llm_quality=101)])
    return [
        {
            "llm_quality": quality or 50,
            "llm_engagement": engagement,
            "has_summary": summary is not None,
            "timezone": 0,
        }
        for quality, engagement, summary in cases
    ]


def test_scores_match_tree_ensemble_and_are_logged_for_monitoring(
    spark, tables, leads, output_dir
):
    scores = collect_column(
        scoring.batch_score_leads(spark, tables.dir, output_dir), "score"
    )
    assert scores == [round(1 / (1 + math.exp(-log_odds(lead))), 4) for lead in leads]
    assert collect_column(
        JobOutput(spark, output_dir).table("quarantine").read(), "violations"
    ) == ["llm_quality"]

    log_dir = Path(output_dir, "prediction_log")
    entries = [
        json.loads(line)
        for path in log_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(entries[0]) == [
        "timestamp",
        "input",
        "score",
        "label",
        "inference_ms",
        "model_version",
    ]
    assert entries[0]["input"] == {"llm_quality": 49, "llm_engagement": 0.1}
    snapshot = monitoring.monitoring_snapshot(
        spark, "", None, str(log_dir), f"{output_dir}/absent"
    ).first()
    assert (snapshot.total_predictions, snapshot.score_p50) == (
        len(leads),
        pytest.approx(np.median(scores)),
    )


def test_log_write_failure_does_not_fail_scoring(
    spark, tables, leads, output_dir, caplog
):
    Path(output_dir).mkdir()
    Path(output_dir, "prediction_log").write_text("a file where the folder should be")
    assert scoring.batch_score_leads(spark, tables.dir, output_dir).count() == len(
        leads
    )
    assert "could not be written" in caplog.text


def test_missing_model_raises_lookup_error(spark, tiny):
    with pytest.raises(LookupError, match="9.9"):
        scoring.batch_score_leads(spark, tiny, version="9.9")


@pytest.mark.parametrize("tolerance, passed", [(0.0001, False), (0.01, True)])
def test_parity_passes_only_without_failures(
    spark, tables, leads, output_dir, tolerance, passed
):
    expected_score = round(1 / (1 + math.exp(-0.25)), 4)
    log_rows = [
        prediction(score=expected_score),
        prediction(score=expected_score + 0.001),
        prediction(model_version="0.3.0 "),
    ]
    result_df = scoring.score_parity_check(
        spark, tables.add("prediction_logs", log_rows).dir, output_dir, tolerance
    )
    assert collect_column(result_df, "verdict") == [
        "OK",
        "OK" if passed else "FAIL",
        "SKIP",
    ]
    assert JobOutput(spark, output_dir).report("score_parity")["passed"] is passed


def test_contributions_are_shapley_values(spark, tables, leads):
    attributions = collect_by_key(
        scoring.score_attributions(spark, tables.dir), "submission_id", "feature"
    )
    assert len(attributions) == 4 * len(leads)
    for (submission_id, feature), row in attributions.items():
        lead = leads[submission_id - 1]
        coalitions = [order[: order.index(feature)] for order in permutations(lead)]
        marginal_contributions = [
            log_odds(lead, [*coalition, feature]) - log_odds(lead, coalition)
            for coalition in coalitions
        ]
        assert row["contribution"] == pytest.approx(
            np.mean(marginal_contributions), abs=1e-12
        )
        assert row["base_value"] == pytest.approx(log_odds(lead, []))


def test_deployed_model_contributions_sum_to_predicted_log_odds(
    spark, tiny, output_dir
):
    attributions_pdf = (
        scoring.score_attributions(spark, tiny, output_dir).toArrow().to_pandas()
    )
    logits = (
        attributions_pdf.groupby("submission_id").contribution.sum()
        + attributions_pdf.base_value[0]
    )
    predictions = collect_by_key(
        load_model(spark, tiny, "0.3.0").apply(
            read_table(spark, tiny, "incoming_leads")
        )
    )
    assert (1 / (1 + np.exp(-logits))).tolist() == pytest.approx(
        [predictions[key]["probability"] for key in logits.index]
    )
    importances = JobOutput(spark, output_dir).report("attributions")[
        "mean_absolute_contribution"
    ]
    assert importances == pytest.approx(
        attributions_pdf.contribution.abs()
        .groupby(attributions_pdf.feature)
        .mean()
        .to_dict()
    )


def test_permutation_importance_approximates_global_permutation(spark, tables, leads):
    rng, n_rows = np.random.default_rng(3), 9000
    training_pdf = pd.DataFrame(
        {"llm_quality": np.sort(rng.integers(0, 101, n_rows)), "llm_engagement": 0.9}
    )
    training_pdf["engaged"] = (
        rng.random(n_rows) < training_pdf.llm_quality / 100
    ).astype(int)
    importances = collect_by_key(
        scoring.permutation_importance(
            spark, tables.add("training_leads", training_pdf.to_dict("records")).dir
        )
    )

    baseline_auc = roc_auc(
        training_pdf.engaged, np.digitize(training_pdf.llm_quality, [50, 80])
    )
    assert importances["llm_quality"]["baseline_auc"] == pytest.approx(baseline_auc)
    assert importances["llm_quality"]["shuffled_auc"] == pytest.approx(
        0.5, abs=2 / math.sqrt(n_rows)
    )
    assert [importances[name]["auc_drop"] for name in list(INPUTS)[1:]] == [0, 0, 0]


def test_external_model_uses_shared_features_and_custom_encoder(spark, tiny):
    class StubEncoder:
        def transform(self, categories):
            return categories.map(len)

    class StubClassifier:
        def predict_proba(self, inputs):
            positive_proba = (
                inputs["llm_engagement"]
                + inputs["is_founder"]
                + 1 / (1 + inputs["industry"])
            ) / 3
            return np.column_stack([1 - positive_proba, positive_proba])

    predictions = collect_by_key(
        scoring.external_model_scoring(spark, tiny, StubClassifier(), StubEncoder())
    )
    submissions = collect_by_key(read_table(spark, tiny, "incoming_leads"))
    role_features = collect_by_key(features.text_role_features(spark, tiny))
    assert (
        predictions.keys()
        == collect_by_key(
            features.lead_validation(spark, tiny).where("is_valid")
        ).keys()
    )
    fill_value = next(
        f.fill
        for f in load_model(spark, tiny, "0.3.0").space.features
        if f.name == "llm_engagement"
    )
    for key, row in predictions.items():
        engagement = submissions[key]["llm_engagement"]
        industry = submissions[key]["industry"]
        score_terms = fill_value if engagement is None else engagement, 1 / (
            1 + len("UNKNOWN" if industry is None else industry)
        )
        assert row["score"] == pytest.approx(
            (sum(score_terms) + role_features[key]["is_founder"]) / 3, abs=0.000051
        )


def test_onnx_classifier_returns_class_probabilities():
    datasets = pytest.importorskip("onnxruntime.datasets")
    classifier = OnnxClassifier(
        Path(datasets.get_example("logreg_iris.onnx")).read_bytes()
    )
    probabilities = classifier.predict_proba(
        pd.DataFrame([[5.0, 3.5], [6.0, 2.5], [7.5, 3.0]])
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities.argmax(axis=1)[0] == 0
