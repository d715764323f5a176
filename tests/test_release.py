"""Tests for the model lifecycle, from training to retraining, and for scoring leads with missing fields. Leads are synthetic."""

import json
from pathlib import Path

import pandas as pd
import pytest

from replycast.operators.learners import (
    GradientBoostingLearner,
    Logistic,
    MostFrequentBaseline,
)
from replycast.plans import drift, features, release, scoring, training
from replycast.sources.outputs import JobOutput
from tests.support import (
    MODEL_TABLES,
    Tables,
    collect_by_key,
    collect_column,
    make_submission,
)

FAST_BOOSTING_SETTINGS = GradientBoostingLearner(n_trees=2, max_depth=2)


def test_exported_model_is_promoted_served_monitored_and_replaced(
    spark, tiny, tables, tmp_path
):
    registry_dir = str(tmp_path / "registry")
    serving_dir = tmp_path / "served"
    n_train = (
        training.train_and_export_model(
            spark, tiny, registry_dir, FAST_BOOSTING_SETTINGS
        )
        .where("side = 'train'")
        .count()
    )
    with pytest.raises(LookupError, match="in production"):
        release.serve_production_model(spark, tiny, registry_dir)
    with pytest.raises(LookupError, match="'7'"):
        release.promote_model(spark, registry_dir, "7")
    release.promote_model(spark, registry_dir, "1")
    n_served = release.serve_production_model(
        spark, tiny, registry_dir, str(serving_dir)
    ).count()

    log_dir = serving_dir / "prediction_log"
    (log_dir / "faulty replica.json").write_text(
        json.dumps({"input": {}, "score": 0.0, "model_version": "1"})
    )
    parity_df = scoring.score_parity_check(
        spark, tables.dir, registry_dir=registry_dir, log_dir=str(log_dir)
    )
    assert dict(parity_df.groupBy("verdict").count().collect()) == {
        "OK": n_served,
        "FAIL": 1,
    }
    drift_df = drift.data_drift_report(
        spark, tables.dir, model_dir=registry_dir, log_dir=str(log_dir)
    )
    assert 0.9 * n_train < max(collect_column(drift_df, "n_reference")) <= n_train

    table_triggers, registry_triggers = (
        collect_by_key(drift.retrain_triggers(spark, tiny, model_dir=path))
        for path in (None, registry_dir)
    )
    assert (
        registry_triggers["model_age"]["measure"]
        < table_triggers["model_age"]["measure"]
    )
    training.retrain_and_compare(
        spark,
        tiny,
        registry_dir,
        settings=FAST_BOOSTING_SETTINGS,
        model_dir=registry_dir,
    )
    comparison_df = JobOutput(spark, registry_dir).table("comparison").read()
    assert comparison_df.select("old_score").distinct().count() <= 16
    assert collect_column(
        release.promote_model(spark, registry_dir, "2"), "in_production"
    ) == [False, True]


def test_best_candidate_model_is_released(spark, small, output_dir):
    learners = {"most_frequent": MostFrequentBaseline(), "logistic": Logistic()}
    served_pdf = release.release_and_serve_model(
        spark, small, output_dir, learners=learners
    ).toPandas()
    joined_pdf = served_pdf.merge(
        scoring.batch_score_leads(spark, small).toPandas(),
        on="submission_id",
        how="outer",
    )
    assert (
        not joined_pdf.isna().any(axis=None)
        and joined_pdf.score_x.corr(joined_pdf.score_y) > 0.4
    )
    assert set(
        served_pdf[["model", "feature_set", "model_version"]].itertuples(False)
    ) == {("logistic", "llm_only", "1")}
    output = JobOutput(spark, output_dir)
    assert (
        output.report("score_parity").items()
        >= {"n_ok": len(served_pdf), "n_skip": 0, "passed": True}.items()
    )
    assert output.table("drift_report").read().count() == 16


def test_missing_columns_are_scored_as_null(spark, tiny, tables, tmp_path):
    leads = [make_submission(1, jobtitle="Founder"), make_submission(2)]
    tables.copy(*MODEL_TABLES).add("incoming_leads", leads)
    full_df = spark.read.parquet(f"{tables.dir}/incoming_leads.parquet")
    sparse_tables = Tables(tmp_path / "sparse", like=tiny).copy(*MODEL_TABLES)
    sparse_tables.add(
        "incoming_leads",
        full_df.select("submission_id", "lead_id", "jobtitle").toArrow(),
    )
    for job in (scoring.batch_score_leads, features.text_role_features):
        assert collect_by_key(job(spark, sparse_tables.dir)) == collect_by_key(
            job(spark, tables.dir)
        )
    scored_df = scoring.score_lead_files(
        spark, sparse_tables.dir, table="incoming_leads"
    )
    assert collect_column(scored_df, "score") == collect_column(
        scoring.batch_score_leads(spark, tables.dir), "score"
    )


def test_file_scores_match_submission_scores_and_export_in_descending_order(
    spark, tables, output_dir
):
    body = "_id,LLM Engagement,jobTitle\na,0.1,Clerk\n\nshort\nb,0.9,Founder\nc,1.5,Founder\nd,NaN,"
    tables.copy(*MODEL_TABLES).add(
        "landing_files", [{"kind": "export", "file_name": "new.csv", "body": body}]
    )
    leads = [
        make_submission(llm_engagement=0.1, jobtitle="Clerk"),
        make_submission(llm_engagement=0.9, jobtitle="Founder"),
    ]
    tables.add("incoming_leads", [*leads, make_submission()])
    score_a, score_b, score_d = collect_column(
        scoring.batch_score_leads(spark, tables.dir), "score"
    )

    rows = collect_by_key(
        scoring.score_lead_files(spark, tables.dir, output_dir), "record_no"
    )
    assert {key: row["score"] for key, row in rows.items()} == {
        1: score_a,
        3: score_b,
        4: None,
        5: score_d,
    }
    assert list(rows[4].values())[2:] == ["c", "llm_engagement", None, None, None, None]
    assert rows[1]["priority"] == "Low" and rows[1]["violations"] == ""
    files = sorted(
        Path(JobOutput(spark, output_dir).table("scored_leads_csv").folder()).glob(
            "*.csv"
        )
    )
    exported_pdf = pd.concat(map(pd.read_csv, files))
    assert (
        exported_pdf.score.tolist()[:3]
        == sorted([score_a, score_b, score_d], reverse=True)
        and "email" in exported_pdf
    )


def test_unknown_model_version_raises_lookup_error(spark, tiny):
    for job in (features.inference_feature_matrix, scoring.score_lead_files):
        with pytest.raises(LookupError, match="9.9"):
            job(spark, tiny, version="9.9")
