"""All names, addresses and secrets in this module are synthetic test data."""

import csv
import hmac
import io
import math
from itertools import permutations
from pathlib import Path

import pytest

from replycast.fields import LEAD_FIELDS
from replycast.plans import preparation
from replycast.sources.outputs import JobOutput
from tests.support import (
    Tables,
    timestamp_at,
    collect_by_key,
    collect_column,
    contact,
    prediction,
)

EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "back\\slash\\",
    '"',
    ",",
    "é \N{ROCKET}",
]


def as_csv(rows: list[list[str]], line_terminator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def test_csv_text_round_trips_through_directory_ingest(spark, tmp_path, output_dir):
    texts = [*EDGE_CASE_TEXTS, 'long "text", ' * 20_000]
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    plain_rows = [
        ["_id", "summary"],
        *[[f"a{n}", text] for n, text in enumerate(texts)],
    ]
    reordered_column_rows = [
        [" SUMMARY ", "Owner", " _ID"],
        *[[text, "x", f"b{n}"] for n, text in enumerate(texts)],
    ]
    (exports_dir / "plain.csv").write_bytes(
        as_csv(plain_rows, "\n").encode("utf-8-sig")
    )
    (exports_dir / "shuffled.csv").write_bytes(
        as_csv(reordered_column_rows, "\r\n").encode()
    )

    contacts = collect_by_key(
        preparation.campaign_export_ingest(spark, "", output_dir, str(exports_dir)),
        "contact_ref",
    )
    assert {ref: row["summary"] for ref, row in contacts.items()} == {
        f"{prefix}{n}": text for prefix in "ab" for n, text in enumerate(texts)
    }
    assert {row["email"] for row in contacts.values()} == {None}


def test_malformed_records_are_quarantined_with_source_file_name(
    spark, tables, output_dir
):
    body = '_id,Campaign Name,companyFoundedOn\na,"",1999.0\n\n  \nshort\nb,x,NaN\nc,x,1,extra\nd,5" disk,unknown'
    bodies = [body, "", "_id,email\n"]
    tables.add(
        "landing_files",
        [{"kind": "export", "file_name": "wave.csv", "body": body} for body in bodies],
    )

    contacts = collect_by_key(
        preparation.campaign_export_ingest(spark, tables.dir, output_dir), "contact_ref"
    )
    assert {
        ref: (row["campaign_name"], row["companyfoundedon"])
        for ref, row in contacts.items()
    } == {
        "a": (None, 1999.0),
        "b": ("x", None),
        "d": ('5" disk', None),
    }
    output = JobOutput(spark, output_dir)
    quarantine_df = (
        output.table("quarantined_records")
        .read()
        .select("file_name", "malformed_record")
    )
    assert sorted(quarantine_df.collect()) == [
        ("wave.csv", "c,x,1,extra"),
        ("wave.csv", "short"),
    ]
    assert (
        output.report("load").items()
        >= {"n_rows": 3, "n_quarantined": 2, "n_columns": 15}.items()
    )


def test_clean_table_contains_only_labelled_contacts(spark, tables, output_dir):
    states = [
        ("networkReplied", "paused"),
        ("networkInterested", None),
        (None, "done"),
        ("networkreplied", "done"),
        ("networkSent", "inProgress"),
        ("emailsReplied", "done "),
    ]
    rows = [
        contact(n, laststate=last_state, status=status, email="a@b.example")
        for n, (last_state, status) in enumerate(states)
    ]
    tables.add("campaign_contacts", rows).add("enrichment_calls", [])

    clean_df = preparation.prepare_training_dataset(spark, tables.dir, output_dir)
    assert collect_column(clean_df, "engaged") == [1, 1, 0, 0]
    output = JobOutput(spark, output_dir)
    assert output.table("clean_leads").read().columns == [
        "record_id",
        "lead_id",
        *LEAD_FIELDS,
        "engaged",
    ]
    report = output.report("preparation")
    assert report["n_filtered"] == 2 and "email" in report["dropped_columns"]
    (backup,) = Path(output_dir, "backups").iterdir()
    assert output.table(f"backups/{backup.name}").read().count() == len(states)


def test_exports_can_be_merged_in_any_order(spark, tiny, tmp_path):
    def write_export(name: str, rows: list[dict]) -> str:
        training_rows = [
            {"lead_id": lead_id, "jobtitle": "stored", "engaged": 0}
            for lead_id in (1, 2)
        ]
        tables = (
            Tables(tmp_path / name, like=tiny)
            .add("training_leads", training_rows)
            .add("enrichment_calls", [])
        )
        return tables.add("campaign_contacts", rows).dir

    older_dir = write_export(
        "older",
        [contact(n, lead_id=n, jobtitle="older", status="done") for n in (1, 3)],
    )
    newer_dir = write_export(
        "newer",
        [
            contact(
                0,
                lead_id=1,
                exported_at=timestamp_at(days=1),
                laststate="networkReplied",
            ),
            contact(
                1, lead_id=2, exported_at=timestamp_at(days=1), jobtitle="undecided"
            ),
        ],
    )
    for index, merge_order in enumerate(permutations([older_dir, newer_dir])):
        output_dir = str(tmp_path / f"output {index}")
        for data_dir in merge_order:
            merged_df = preparation.training_set_merge(spark, data_dir, output_dir)
        rows = sorted(merged_df.select("lead_id", "jobtitle", "engaged").collect())
        assert rows == [(1, None, 1), (2, "stored", 0), (3, "older", 0)]
    report = JobOutput(spark, output_dir).report("merge")
    assert (report["n_inserted"], report["n_updated"], report["n_kept"]) == (1, 1, 1)


@pytest.mark.parametrize("secret", ["open sesame", "longer than one block " * 5])
def test_pseudonyms_are_hmacs_and_no_pii_is_stored(spark, tables, output_dir, secret):
    people = [
        ("Ann", "Lee Ray", "site.example/ann"),
        ("Ann Lee", "Ray", " "),
        ("Ann", None, None),
        (None, "Ann", ""),
    ]
    people += [(None, None, "site.example/ann"), ("Ann", "Lee Ray", "site.example/Ann")]
    rows = [
        contact(n, firstname=first, lastname=last, profileurl=url)
        for n, (first, last, url) in enumerate(people)
    ]
    pseudonymized_df = preparation.pseudonymize_contacts(
        spark, tables.add("campaign_contacts", rows).dir, secret, output_dir
    )

    expected = [
        hmac.new(secret.encode(), url.encode(), "sha256").hexdigest()
        for url in (people[0][2], people[5][2])
    ]
    assert collect_column(pseudonymized_df, "profile_token") == [
        expected[0],
        None,
        None,
        None,
        *expected,
    ]
    name_tokens = collect_column(pseudonymized_df, "name_token")
    assert len(set(name_tokens[:4])) == 4 and name_tokens[4:] == [None, name_tokens[0]]
    stored_df = JobOutput(spark, output_dir).table("pseudonymized_contacts").read()
    assert not {
        "email",
        "firstname",
        "lastname",
        "phone",
        "profileurl",
        "icebreaker",
    } & set(stored_df.columns)
    assert not any(
        secret.encode() in path.read_bytes()
        for path in Path(output_dir).rglob("*")
        if path.is_file()
    )


def test_pseudonymization_requires_secret(spark, tiny):
    with pytest.raises(ValueError, match="secret"):
        preparation.pseudonymize_contacts(spark, tiny, "")


def test_record_ids_are_stable_after_late_arriving_file(spark, tables, output_dir):
    def add_file_and_load(file_id: int, day: int, body: str) -> dict:
        landing_file = {
            "file_id": file_id,
            "kind": "export",
            "file_name": "wave.csv",
            "landed_at": timestamp_at(days=day),
            "body": body,
        }
        return collect_by_key(
            preparation.campaign_contacts_load(
                spark, tables.add("landing_files", [landing_file]).dir, output_dir
            )
        )

    before = add_file_and_load(1, 5, "Title,industry\nBaker,Food\ncut off\nCook,")
    after = add_file_and_load(2, 0, "position,jobTitle\nDiver,")
    assert {key: after[key] for key in before} == before
    assert [
        (row["jobtitle"], row["companyindustry"]) for _, row in sorted(before.items())
    ] == [
        ("Baker", "Food"),
        ("Cook", None),
    ]
    assert [row["jobtitle"] for key, row in after.items() if key not in before] == [
        None
    ]
    assert JobOutput(spark, output_dir).report("load")["n_quarantined"] == 1


def test_feedback_uses_earliest_labelled_input_per_lead_and_updates_on_new_events(
    spark, tables, output_dir
):
    def make_prediction(lead_id, day: int, title: str) -> dict:
        return prediction(
            timestamp_at(days=day),
            lead_id=lead_id,
            input_features={"jobtitle": title, "llm_engagement": math.nan},
        )

    def add_events(*events: tuple[int, int, str]) -> None:
        rows = [
            {
                "lead_id": lead_id,
                "occurred_at": timestamp_at(days=day),
                "activity": activity,
            }
            for lead_id, day, activity in events
        ]
        tables.add("outreach_events", rows)

    def collect_feedback(**options) -> dict:
        rows = collect_by_key(
            preparation.feedback_training_set(spark, tables.dir, output_dir, **options)
        )
        return {
            key: (row["jobtitle"], row["llm_engagement"], row["engaged"])
            for key, row in rows.items()
        }

    predictions = [
        make_prediction(1, 0, "too early"),
        make_prediction(1, 10, "first"),
        make_prediction(1, 10, "tied"),
        make_prediction(2, 0, "b"),
        make_prediction(3, 0, "c"),
    ]
    tables.add(
        "prediction_logs", [*predictions, make_prediction(None, 0, "nobody")]
    ).add("prediction_logs", predictions)
    add_events((1, 20, "networkReplied"), (2, 1, "done"))
    assert collect_feedback() == {1: ("first", None, 1), 2: ("b", None, 0)}
    counts = JobOutput(spark, output_dir).report("feedback")
    assert (counts["n_positive"], counts["n_negative"], counts["n_unlabelled"]) == (
        1,
        1,
        1,
    )

    add_events((2, 14, "networkInterested"))
    tables.add(
        "training_leads",
        [{"lead_id": lead_id, "jobtitle": "old", "engaged": 0} for lead_id in (2, 9)],
    )
    assert collect_feedback(combined=True) == {
        1: ("first", None, 1),
        2: ("b", None, 1),
        9: ("old", None, 0),
    }


def test_feedback_handles_empty_tables_nulls_and_duplicates(spark, tables, output_dir):
    def collect_feedback() -> tuple[list, list]:
        feedback_df = preparation.feedback_training_set(spark, tables.dir, output_dir)
        report = JobOutput(spark, output_dir).report("feedback")
        counts = [report[name] for name in ("n_positive", "n_negative", "n_unlabelled")]
        return (
            sorted(
                feedback_df.select(
                    "lead_id", "prediction_id", "jobtitle", "engaged"
                ).collect()
            ),
            counts,
        )

    tables.add("prediction_logs", []).add("outreach_events", [])
    assert collect_feedback() == ([], [0, 0, 0])

    predictions = [
        prediction(lead_id=1, input_features=None),
        prediction(None, lead_id=2, input_features={"jobtitle": "no time"}),
        prediction(lead_id=2, input_features={"jobtitle": "timed"}),
        prediction(lead_id=3),
        prediction(lead_id=None),
    ]
    tables.add("prediction_logs", predictions).add("prediction_logs", predictions)
    assert collect_feedback() == ([], [0, 0, 3])

    event_values = [
        (1, timestamp_at(), "networkReplied"),
        (2, timestamp_at(), "done"),
        (3, None, "done"),
        (3, timestamp_at(), None),
        (None, timestamp_at(), "done"),
    ]
    events = [
        {"lead_id": lead_id, "occurred_at": occurred_at, "activity": activity}
        for lead_id, occurred_at, activity in event_values
    ]
    tables.add("outreach_events", events).add("outreach_events", events)
    assert collect_feedback() == ([(1, 1, None, 1), (2, 3, "timed", 0)], [1, 1, 1])
