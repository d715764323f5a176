import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from replycast.operators import outcomes, prioritise
from replycast.plans import campaigns
from replycast.sources.outputs import JobOutput
from tests.support import timestamp_at, collect_by_key, collect_column, prediction


def read_csv_folder(folder: str | Path) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_exported_list_is_sorted_by_rank(spark, tiny, many_partitions, output_dir):
    leads_by_rank = collect_by_key(
        campaigns.outreach_list_export(spark, tiny, output_dir, top_k=40), "place"
    )
    report = JobOutput(spark, output_dir).report("outreach_list")
    exported = read_csv_folder(report["csv_folder"])
    assert [int(row["place"]) for row in exported] == list(range(1, 41))
    assert [row["jobtitle"] for row in exported] == [
        leads_by_rank[rank]["jobtitle"] or "" for rank in range(1, 41)
    ]
    assert (sum(report["leads_per_priority"].values()), report["expected_replies"]) == (
        40,
        26,
    )


def test_campaign_budget_is_not_exceeded_on_tied_scores(spark, tables, output_dir):
    predictions = [
        prediction(campaign_id=1, lead_id=lead, score=0.9) for lead in (4, 3, 2, 1)
    ]
    tables.add(
        "prediction_logs",
        [
            *predictions,
            prediction(timestamp_at(days=1), campaign_id=1, lead_id=1, score=0.1),
        ],
    )
    top_leads_df = campaigns.top_leads_per_campaign(
        spark, tables.dir, output_dir, budget=2, first_wave=1
    )
    assert sorted(top_leads_df.select("place", "lead_id", "first_wave").collect()) == [
        (1, 2, True),
        (2, 3, False),
    ]
    folder = JobOutput(spark, output_dir).table("campaign_lists_csv").folder()
    assert [row["lead_id"] for row in read_csv_folder(f"{folder}/campaign_id=1")] == [
        "2",
        "3",
    ]


def test_tier_upper_bounds_are_inclusive(spark, tables):
    scores = [0.0, 0.6, 0.6001, 0.75, 0.7689, 0.769, 0.85, 0.8501]
    predictions = [
        prediction(campaign_id=1, lead_id=lead, score=score)
        for lead, score in enumerate(scores)
    ]
    tiers_df = campaigns.priority_tier_coverage(
        spark, tables.add("prediction_logs", predictions).dir
    )
    assert tiers_df.collect() == [(1, 8, 1, 2, 3, 1, 3, 3 / 8, "too_high")]


@pytest.mark.parametrize("threshold", [0.8, 0.1, 2.0])
def test_control_contact_count_matches_model_arm_up_to_control_size(spark, threshold):
    leads_df = spark.range(4000).select(
        F.col("id").alias("lead_id"), (F.col("id") / 4000).alias("score")
    )
    assignments = (
        prioritise.assign_ab_test(leads_df, threshold=threshold).toArrow().to_pandas()
    )
    model_arm = assignments[assignments.arm == "model"]
    control_arm = assignments[assignments.arm == "random"]
    assert len(model_arm) / 4000 == pytest.approx(0.7, abs=2 / math.sqrt(4000))
    assert model_arm.contact.equals(model_arm.score >= threshold)
    assert control_arm.contact.sum() == min(model_arm.contact.sum(), len(control_arm))
    assert not control_arm.contact.any() or control_arm.score[
        control_arm.contact
    ].mean() == pytest.approx(0.5, abs=0.05)


def test_contact_lists_are_written_for_both_arms(spark, tiny, output_dir):
    assignments = (
        campaigns.ab_test_assignment(spark, tiny, output_dir).where("contact").collect()
    )
    folder = JobOutput(spark, output_dir).table("contact_lists").folder()
    for arm in outcomes.ARMS:
        written_ids = {
            int(row["lead_id"]) for row in read_csv_folder(f"{folder}/arm={arm}")
        }
        assert written_ids and written_ids == {
            row.lead_id for row in assignments if row.arm == arm
        }


def test_label_window_is_inclusive_and_late_events_update_labels(
    spark, tables, output_dir
):
    def make_event(lead_id, activity, **offset) -> dict:
        return {
            "lead_id": lead_id,
            "activity": activity,
            "occurred_at": timestamp_at(**offset),
        }

    tables.add(
        "prediction_logs", [prediction(lead_id=lead) for lead in (1, 2, 3, 4, None)]
    )
    events = [
        make_event(1, "networkReplied"),
        make_event(2, "networkInterested", days=14),
        make_event(3, "networkReplied", days=14, microseconds=1),
        make_event(3, "done", days=3),
        make_event(4, "networkReplied", microseconds=-1),
        make_event(None, "networkReplied"),
    ]
    labelled_df = campaigns.delayed_outcome_labels(
        spark, tables.add("outreach_events", events).dir, output_dir
    )
    assert collect_column(labelled_df, "engaged") == [1, 1, 0, None, None]

    tables.add(
        "outreach_events", [make_event(3, "networkReplied", days=5) | {"event_id": 9}]
    )
    campaigns.delayed_outcome_labels(spark, tables.dir, output_dir)
    stored_df = JobOutput(spark, output_dir).table("labelled_predictions").read()
    assert collect_column(stored_df, "replied_at") == [
        timestamp_at(),
        timestamp_at(days=14),
        timestamp_at(days=5),
        None,
        None,
    ]


def test_labelling_hot_key_avoids_join_explosion(spark, many_partitions):
    base_df = spark.range(200_000).withColumns(
        {"lead_id": F.lit(1), "activity": F.lit("networkReplied")}
    )
    predictions_df = base_df.withColumns(
        {"prediction_id": F.col("id"), "created_at": F.timestamp_seconds("id")}
    )
    replies_df = base_df.withColumn("occurred_at", F.timestamp_seconds(F.col("id") * 2))
    labelled_df = outcomes.label_predictions(predictions_df, replies_df, [])
    is_next_even_second = (
        F.unix_seconds("replied_at")
        == F.col("prediction_id") + F.col("prediction_id") % 2
    )
    assert labelled_df.where(is_next_even_second).count() == 200_000


@pytest.mark.parametrize("frequent", [7, None])
def test_skewed_lead_id_is_spread_across_partitions(spark, many_partitions, frequent):
    lead_id = F.when(F.col("id") % 5 == 0, F.lit(frequent)).otherwise(F.col("id") + 10)
    base_df = spark.range(5000).withColumns(
        {"lead_id": lead_id, "activity": F.lit("done")}
    )
    predictions_df = base_df.withColumns(
        {"prediction_id": F.col("id"), "created_at": F.timestamp_seconds("id")}
    )
    events_df = base_df.withColumn("occurred_at", F.timestamp_seconds("id")).where(
        "id >= 4990"
    )
    labelled_df = outcomes.label_predictions(
        predictions_df.union(predictions_df), events_df, []
    )
    results = collect_by_key(labelled_df.withColumn("task", F.spark_partition_id()))
    assert (
        len({row["task"] for row in results.values() if row["lead_id"] == frequent}) > 1
    )
    ended_flags = [
        frequent is not None if n % 5 == 0 else n >= 4990 for n in range(5000)
    ]
    assert [results[n]["engaged"] for n in range(5000)] == [
        0 if has_ended else None for has_ended in ended_flags
    ]


def test_csv_partitioning_by_campaign_can_be_disabled(spark, tables, output_dir):
    tables.add(
        "prediction_logs", [prediction(campaign_id=n % 3, lead_id=n) for n in range(6)]
    )
    campaigns.top_leads_per_campaign(
        spark, tables.dir, output_dir, folder_per_campaign=False
    )
    rows = read_csv_folder(
        JobOutput(spark, output_dir).table("campaign_lists_csv").folder()
    )
    assert [row["campaign_id"] + row["place"] for row in rows] == [
        "01",
        "02",
        "11",
        "12",
        "21",
        "22",
    ]


def test_csv_export_is_partitioned_by_campaign_at_high_cardinality(
    spark, tables, output_dir
):
    tables.add(
        "prediction_logs", [prediction(campaign_id=n, lead_id=n) for n in range(510)]
    )
    campaigns.top_leads_per_campaign(spark, tables.dir, output_dir)
    assert (
        len(list(Path(output_dir).glob("campaign_lists_csv/*/campaign_id=*/*.csv")))
        == 510
    )


def test_csv_export_writes_one_file_per_campaign_and_later_tables_keep_checksums(
    spark, tables, output_dir
):
    tables.add(
        "prediction_logs", [prediction(campaign_id=n % 3, lead_id=n) for n in range(6)]
    )
    top_leads_df = campaigns.top_leads_per_campaign(spark, tables.dir, output_dir)
    output = JobOutput(spark, output_dir)
    partition_dirs = Path(output.table("campaign_lists_csv").folder()).glob(
        "campaign_id=*"
    )
    assert [
        [path.suffix for path in partition_dir.iterdir()]
        for partition_dir in partition_dirs
    ] == [[".csv"]] * 3
    output.publish("later", top_leads_df)
    assert list(Path(output.table("later").folder()).glob(".part-*.crc"))


def test_campaign_lists_skip_null_ids_and_deduplicate_predictions(
    spark, tables, output_dir
):
    def export_and_read() -> dict[str, list[str]]:
        campaigns.top_leads_per_campaign(spark, tables.dir, output_dir)
        folder = Path(JobOutput(spark, output_dir).table("campaign_lists_csv").folder())
        return {
            path.parent.name: path.read_text().splitlines()
            for path in folder.glob("*/*.csv")
        }

    tables.add(
        "prediction_logs",
        [
            prediction(prediction_id=8, campaign_id=1),
            prediction(prediction_id=9, lead_id=1),
        ],
    )
    assert export_and_read() == {}

    predictions = [
        prediction(campaign_id=1, lead_id=5, score=0.9),
        prediction(campaign_id=1, lead_id=5, score=0.2),
        prediction(campaign_id=1, lead_id=4, score=None),
        prediction(campaign_id=2, lead_id=5, score=0.7),
        prediction(None, campaign_id=2, lead_id=5, score=0.1),
    ]
    tables.add("prediction_logs", predictions).add("prediction_logs", predictions)
    header = "lead_id,prediction_id,score,place,first_wave"
    assert export_and_read() == {
        "campaign_id=1": [header, "5,2,0.2,1,true", "4,3,,2,true"],
        "campaign_id=2": [header, "5,4,0.7,1,true"],
    }
