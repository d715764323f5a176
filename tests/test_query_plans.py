"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from replycast.operators import models, outcomes, prompts, replies
from replycast.operators.models import load_model
from replycast.operators.privacy import pseudonymize
from replycast.operators.validation import valid_leads
from replycast.plans import campaigns, evaluation, monitoring, preparation
from replycast.sources.exports import read_exports
from replycast.sources.outputs import JobOutput
from replycast.sources.storage import checkpointed
from replycast.sources.tables import read_table
from tests.support import timestamp_at, collect_column, prediction


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture
def final_plan_of(capsys):
    """Return a function that executes a query and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_uses_one_broadcast_one_arrow_eval_and_no_shuffle(spark, tiny, plan_of):
    leads_df = valid_leads(read_table(spark, tiny, "incoming_leads"))
    operators = extract_operators(
        plan_of(load_model(spark, tiny, "0.3.0").predict(leads_df))
    )
    assert [
        operators.count(name)
        for name in ("Exchange", "BroadcastExchange", "ArrowEvalPython")
    ] == [0, 1, 1]


def test_all_logged_versions_are_rescored_in_one_scan(
    spark, tiny, plan_of, monkeypatch
):
    logs_df = read_table(spark, tiny, "prediction_logs").select(
        "prediction_id", "model_version", "input_features.*"
    )
    logged_models = models.load_logged_models(logs_df, tiny)
    rescored_df = models.rescore(logs_df, logged_models, ["prediction_id"])
    assert (
        len(logged_models) == 2
        and plan_of(rescored_df).count("prediction_logs.parquet") == 1
    )
    assert "Exchange" not in extract_operators(plan_of(rescored_df))
    monkeypatch.setattr(models, "MODELS_PER_SCAN", 1)
    assert set(
        models.rescore(logs_df, logged_models, ["prediction_id"]).collect()
    ) == set(rescored_df.collect())


def test_cost_estimation_does_not_shuffle_text_columns(spark, tiny, plan_of):
    plan = plan_of(
        prompts.compute_batch_lengths(read_table(spark, tiny, "campaign_contacts"))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "jobtitle#" in columns.replace("has_line_jobtitle", "")
        for columns in shuffle_inputs
    )


def test_exports_are_read_by_line_and_shuffled_once_before_parsing(
    spark, tmp_path, plan_of
):
    (tmp_path / "export.csv").write_text("_id\n1")
    operators = extract_operators(plan_of(read_exports(spark, "", str(tmp_path))))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Generate"),
    ) == (1, 2, 0)


def test_top_k_limit_is_applied_before_shuffle(spark, tiny, plan_of):
    plan = plan_of(evaluation.precision_at_k(spark, tiny))
    assert "row_number(), 150, Partial" in plan and "EqualTo(side,test)" in plan


def test_unskewed_leads_are_labelled_and_aggregated_in_two_shuffles(
    spark, final_plan_of
):
    df = spark.range(3000).withColumns(
        {"lead_id": F.col("id") % 1000, "activity": F.lit("done")}
    )
    predictions_df = df.withColumns(
        {"prediction_id": F.col("id"), "created_at": F.timestamp_seconds("id")}
    )
    labelled_df = outcomes.label_predictions(
        predictions_df, df.withColumn("occurred_at", F.timestamp_seconds("id")), []
    )
    plan = final_plan_of(labelled_df.groupBy("lead_id").agg(F.max("engaged")))
    assert plan.count("Exchange") == 2 and "ExistingRDD" not in plan


@pytest.mark.parametrize(
    ("max_bits", "is_filtered"), [(2**26, True), (128, True), (64, False)]
)
def test_feedback_inputs_are_bloom_filtered_before_shuffle(
    spark, tables, output_dir, plan_of, monkeypatch, max_bits, is_filtered
):
    days = (2, 0, 1)
    lead_ids = range(100)
    bloom_conf_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    log_rows = [
        prediction(
            timestamp_at(days=day), lead_id=n, input_features={"llm_quality": day}
        )
        for day in days
        for n in lead_ids
    ]
    tables.add("prediction_logs", log_rows)
    tables.add(
        "outreach_events",
        [
            {"lead_id": n, "occurred_at": timestamp_at(days=3), "activity": "done"}
            for n in lead_ids
        ],
    )
    plans = []
    original_publish = JobOutput.publish
    original_num_bits = spark.conf.get(f"{bloom_conf_prefix}.numBits")

    def explain_and_publish(output, name, df):
        plans.append(plan_of(df))
        return original_publish(output, name, df)

    monkeypatch.setattr(JobOutput, "publish", explain_and_publish)
    spark.conf.set(f"{bloom_conf_prefix}.maxNumBits", max_bits)
    try:
        assert (
            collect_column(
                preparation.feedback_training_set(spark, tables.dir, output_dir),
                "llm_quality",
            )
            == [0] * 100
        )
    finally:
        spark.conf.unset(f"{bloom_conf_prefix}.maxNumBits")
    before_shuffle, _ = re.split(r"\) Exchange\nInput .*first#", plans[0])
    assert ("might_contain" in before_shuffle) == is_filtered
    assert spark.conf.get(f"{bloom_conf_prefix}.numBits") == original_num_bits


@pytest.mark.parametrize("repeats", [0, 1000])
def test_replies_are_shuffled_as_text_unless_batches_are_skewed(
    spark, final_plan_of, repeats
):
    n_batches = 500 * spark.sparkContext.defaultParallelism
    contacts_df = spark.range(n_batches * 10).select(
        F.lit(1).alias("export_id"), F.col("id").alias("row_no")
    )
    calls_df = spark.range(n_batches + repeats).select(
        F.col("id").alias("call_id"),
        F.lit(1).alias("export_id"),
        F.lit("llm_quality").alias("task"),
        F.when(F.col("id") < n_batches, F.col("id") * 10)
        .otherwise(0)
        .alias("batch_start"),
        F.lit(10).alias("batch_size"),
        # Synthetic LLM reply.
        F.lit('[{"index": 0, "quality_score": 80}]').alias("reply"),
    )
    plan = final_plan_of(
        replies.enrich_contacts(
            checkpointed(contacts_df), checkpointed(calls_df)
        ).select("row_no", "llm_quality")
    )
    row_shuffle_children = re.findall(
        r"Exchange hashpartitioning\(export_id#\w+, row_no.*\n(.*)", plan
    )
    assert plan.count("Exchange") == (4 if repeats else 2)
    assert ["partial_max_by" in child for child in row_shuffle_children] == (
        [True] if repeats else []
    )


def test_scans_prune_columns_and_push_down_filters(spark, tiny, plan_of):
    assert "input_features" not in plan_of(monitoring.latency_trend_approx(spark, tiny))
    plan = plan_of(campaigns.campaign_performance(spark, tiny))
    assert "In(activity" in plan and "occurred_at" not in plan


def test_pseudonymization_plan_is_independent_of_secret(spark, tiny, plan_of):
    contacts_df = read_table(spark, tiny, "campaign_contacts")
    # Both secrets are dummy values.
    first_plan, second_plan = (
        re.sub(r"[#=]\d+", "", plan_of(pseudonymize(contacts_df, secret)))
        for secret in ("one", "other")
    )
    assert first_plan == second_plan
