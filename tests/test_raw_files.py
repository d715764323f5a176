"""Test the file parsers against Python's standard library. All input is synthetic, and much is deliberately malformed."""

import csv
import io
import json
import random

import pytest

from replycast.operators.replies import with_reply_items
from replycast.sources import growing_files
from replycast.sources.exports import parse_exports, read_exports
from replycast.sources.logs import parse_requests
from replycast.sources.tables import create_local_dataframe
from tests.support import collect_by_key

FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "é",
    "\N{ROCKET}",
    "\N{LINE SEPARATOR}",
    "{",
    "}]",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


@pytest.mark.parametrize("from_folder", [False, True])
def test_random_csv_files_round_trip(spark, tmp_path, from_folder):
    rng, files, expected = random.Random(7), [], {}
    for file_id in range(200):
        header = rng.sample(["email", "summary", "skills", "extra"], rng.randint(2, 4))
        records = [
            {name: random_text(rng) for name in header} for _ in range(rng.randrange(8))
        ]
        body = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            body, header, lineterminator=line_terminator, quoting=quoting
        )
        writer.writeheader()
        writer.writerows(records)
        files.append((file_id, f"{file_id}.csv", body.getvalue()))
        (tmp_path / f"{file_id}.csv").write_bytes(body.getvalue().encode())
        expected |= {
            (f"{file_id}.csv", record_no): record
            for record_no, record in enumerate(records)
        }

    files_df = create_local_dataframe(
        spark, files, "file_id int, file_name string, body string"
    )
    records = (
        read_exports(spark, "", str(tmp_path))
        if from_folder
        else parse_exports(files_df)
    )
    parsed = collect_by_key(records, "file_name", "record_no")
    assert parsed.keys() == expected.keys()
    for key, row in parsed.items():
        for name in ("email", "summary", "skills", "malformed_record"):
            assert row[name] == (expected[key].get(name) or None)


def test_accepts_json_object_lines_and_rejects_all_others(spark):
    def get_expected_result(line: str):
        try:
            document = json.loads(line)
        except ValueError:
            return "rejected"
        return document.get("path") if isinstance(document, dict) else "rejected"

    rng, lines = random.Random(8), []
    for _ in range(30):
        entry = {"path": random_text(rng), "nested": [{"a": None}], "status_code": 200}
        line = json.dumps(entry, ensure_ascii=rng.random() < 0.5)
        lines += [
            part
            for offset in range(len(line) + 1)
            for part in (line[:offset], line[offset:], line[:offset] + line)
        ]

    rows = [(file_id, "requests.jsonl", line) for file_id, line in enumerate(lines)]
    parsed = collect_by_key(
        parse_requests(
            create_local_dataframe(
                spark, rows, "file_id int, file_name string, line string"
            )
        )
    )
    actual = [
        "rejected" if row["rejected"] else row["endpoint"]
        for _, row in sorted(parsed.items())
    ]
    assert actual == list(map(get_expected_result, lines))


def test_export_record_order_is_preserved_across_input_splits(spark, tmp_path):
    records = [f'{n},5" disk,"line one\nline ""two"", {n}\n"' for n in range(300)]
    (tmp_path / "large.csv").write_text("\n".join(["_id,skills,summary", *records]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    result_df = read_exports(session, "", str(tmp_path)).select(
        "record_no", "contact_ref", "skills", "summary"
    )
    assert sorted(result_df.collect()) == [
        (n, str(n), '5" disk', f'line one\nline "two", {n}\n') for n in range(300)
    ]


def test_year_parsing_accepts_only_finite_decimal_numbers(spark):
    years = {
        "1999": 1999,
        " 2e3 ": 2000,
        "-.5": -0.5,
        "1999d": None,
        "1999f": None,
        "0x1p3": None,
        "1e999": None,
    }
    files_df = create_local_dataframe(
        spark,
        [(1, "\n".join(["companyFoundedOn", *years]))],
        "file_id int, body string",
    )
    assert [
        row.companyfoundedon
        for row in parse_exports(files_df).orderBy("record_no").collect()
    ] == [*years.values()]


def test_json_validation_is_independent_of_project_session_config(spark):
    default_session = spark.newSession()
    expected_validity = {
        '{"status_code":200}}] junk': False,
        '{"status_code":200}] junk': False,
        '{"status_code":200},"label":"x"': False,
        '{"status_code":200},{}': False,
        '[{"index":0,"quality_score":85}], "note": "x"': False,
        '{"status_code":200,"status_code":404}': True,
    }
    lines_df = create_local_dataframe(
        default_session,
        [(text, text) for text in expected_validity],
        "reply string, line string",
    )
    assert {
        row.reply: row.is_json
        for row in with_reply_items(lines_df).select("reply", "is_json").collect()
    } == expected_validity
    assert [
        row.status_code
        for row in parse_requests(lines_df).filter("NOT rejected").collect()
    ] == [404]


@pytest.mark.parametrize("unended_objects", [False, True])
def test_tail_reader_emits_each_line_once_for_any_append_boundary(
    tmp_path, monkeypatch, unended_objects
):
    monkeypatch.setattr(growing_files, "RANGE_BYTES", 7)
    monkeypatch.setattr(growing_files, "LOOK_BACK_BYTES", 3)
    lines = ['{"a": "é \N{ROCKET}"}', "", "cut {", '{"b": {"c": 1}}         \r', "{}"]
    content = "\n".join(lines).encode()
    path = tmp_path / "log.jsonl"
    reader = growing_files.FileTailStreamReader(str(path), unended_objects)
    for boundary in range(len(content)):
        actual, offset = [], reader.initialOffset()
        for size in (boundary, boundary + 1, len(content)):
            path.write_bytes(content[:size])
            partitions, offset = (
                reader.partitions(offset, reader.latestOffset()),
                reader.latestOffset(),
            )
            actual += [
                line
                for partition in partitions
                for batch in reader.read(partition)
                for line in batch["line"].to_pylist()
            ]
        expected = lines if unended_objects else lines[:-1]
        assert list(filter(None, map(str.strip, actual))) == list(
            filter(None, map(str.strip, expected))
        )
