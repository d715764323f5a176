"""All contacts, prompts and LLM replies in this module are synthetic test data."""

import json
import os
import re
import weakref

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from replycast.operators import prompts
from replycast.operators.dispatch import Dispatcher
from replycast.operators.enricher import Enricher, get_call_log_table
from replycast.operators.replies import ROWS_PER_BUCKET
from replycast.plans import enrichment
from replycast.sources.llm_service import Completion
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table
from tests.support import (
    MONDAY,
    assert_matches_sql,
    collect_by_key,
    collect_column,
    contact,
)


def make_enrichment_call(reply, batch_start=0, batch_size=3, **overrides) -> dict:
    text = reply if reply is None or isinstance(reply, str) else json.dumps(reply)
    defaults = {
        "session_id": 1,
        "export_id": 1,
        "task": "llm_quality",
        "llm_model": "gpt-4o",
        "attempt": 1,
    }
    return dict(
        defaults,
        called_at=MONDAY,
        reply=text,
        batch_start=batch_start,
        batch_size=batch_size,
        **overrides,
    )


def make_fake_service(fail_on: str | None = None):
    """Build a fake LLM service that returns the number in each job title and fails on prompts containing ``fail_on``."""

    def connect(llm_model):
        def complete(prompt):
            if fail_on and fail_on in prompt:
                raise ConnectionError("made-up outage")
            key = re.search(r'your answer as "(\w+)"', prompt)[1]
            items = [
                {"index": int(n), key: answer}
                for n, answer in re.findall(r"(\d+)\. Title: no\. (\d+)", prompt)
            ]
            return Completion(json.dumps({"results": items}), len(prompt) // 4, 300)

        return complete

    return connect


@pytest.fixture
def titled(tables):
    """Contacts whose job title contains their row number. A gap in the row numbers splits them into four batches."""
    return tables.add(
        "campaign_contacts",
        [contact(n, record_id=n, jobtitle=f"no. {n}") for n in range(25) if n != 4],
    )


def test_handles_valid_and_malformed_reply_formats(spark, tables, output_dir):
    item = {"index": 0, "quality_score": 80}
    cases = [
        ([item], 80),
        ({"note": "x", "results": [item]}, 80),
        ({"profiles": [item], "count": 1}, 80),
        ([{"index": 0, "quality_score": "75"}], 75),
        ({"error": "x", "profiles": [item]}, None),
        ({"profiles": [item], "results": None}, None),
        ([item, {"index": 0}], None),
        ([{"index": 0, "quality_score": 80.5}], None),
        (
            [
                "text",
                {**item, "index": "0"},
                {**item, "index": -1},
                {**item, "index": 1},
            ],
            None,
        ),
        ('[{"index": 0, "quality_score": 80}', None),
        ({}, None),
        (None, None),
    ]
    tables.add("campaign_contacts", map(contact, range(len(cases) + 1)))
    tables.add(
        "enrichment_calls",
        [make_enrichment_call(reply, n, 1) for n, (reply, _) in enumerate(cases)],
    )

    enriched_df = enrichment.apply_enrichment_replies(spark, tables.dir, output_dir)
    assert collect_column(enriched_df, "llm_quality") == [
        expected for _, expected in cases
    ] + [None]
    stored_df = JobOutput(spark, output_dir).table("enriched_contacts").read()
    assert json.loads(collect_column(stored_df, "llm_quality_raw")[0]) == item
    backlog_df = enrichment.enrichment_resume_backlog(spark, tables.dir).filter(
        "task = 'llm_quality'"
    )
    assert collect_column(backlog_df, "row_no") == [4, 5, 8, 9, 10, 11, 12]
    assert collect_column(backlog_df, "reason") == ["no_answer"] * 6 + ["never_sent"]
    usage = enrichment.enrichment_usage_summary(spark, tables.dir).first()
    assert (usage.n_calls, usage.n_failed_batches, usage.rows_processed) == (10, 4, 8)


def make_quality_scores(*indexed_scores: tuple[int, int | None]) -> list[dict]:
    return [{"index": index, "quality_score": score} for index, score in indexed_scores]


def test_keeps_latest_item_across_buckets_and_repeated_batches(
    spark, tables, many_partitions
):
    calls = [
        make_enrichment_call(
            make_quality_scores((0, 1), (1, 1), (2, 1)), ROWS_PER_BUCKET - 3
        ),
        make_enrichment_call(
            make_quality_scores((0, 2), (1, 2), (2, 2), (3, 9), (3, 2)),
            ROWS_PER_BUCKET - 2,
            4,
        ),
        make_enrichment_call(
            make_quality_scores((0, None), (1, 9)), ROWS_PER_BUCKET - 1, 1
        ),
        make_enrichment_call(make_quality_scores((0, 3)), ROWS_PER_BUCKET),
        *[
            make_enrichment_call(make_quality_scores((0, n)), n * ROWS_PER_BUCKET)
            for n in range(2, 300)
        ],
        *[
            make_enrichment_call(
                make_quality_scores((0, n)), 2 * ROWS_PER_BUCKET, session_id=n
            )
            for n in range(100)
        ],
        make_enrichment_call(
            make_quality_scores((3 * ROWS_PER_BUCKET + 5, 77)), -5, 2**31 - 1
        ),
    ]
    row_numbers = [
        *range(ROWS_PER_BUCKET - 3, ROWS_PER_BUCKET + 3),
        *[n * ROWS_PER_BUCKET for n in range(2, 300)],
    ]
    tables.add("campaign_contacts", map(contact, row_numbers)).add(
        "enrichment_calls", calls
    )
    enriched_df = enrichment.apply_enrichment_replies(spark, tables.dir)
    assert collect_column(enriched_df, "llm_quality") == [
        1,
        2,
        None,
        3,
        2,
        None,
        99,
        77,
        *range(4, 300),
    ]


def test_preserves_all_contacts_with_null_keys_duplicates_or_empty_log(spark, tables):
    def collect_answers() -> list[tuple]:
        enriched_df = enrichment.apply_enrichment_replies(spark, tables.dir)
        return sorted(enriched_df.select("record_id", "llm_quality").collect())

    tables.add("campaign_contacts", []).add("enrichment_calls", [])
    assert collect_answers() == []

    contacts = [
        contact(0),
        contact(0, export_id=None),
        {**contact(0), "row_no": None},
        contact(0, record_id=1),
    ]
    tables.add("campaign_contacts", contacts)
    assert collect_answers() == [(1, None), (1, None), (2, None), (3, None)]

    keys = ["call_id", "export_id", "task", "batch_start", "batch_size"]
    calls = [
        make_enrichment_call(make_quality_scores((0, 5))),
        *[
            make_enrichment_call(make_quality_scores((0, 9)), **{key: None})
            for key in keys
        ],
    ]
    calls += [
        make_enrichment_call(make_quality_scores((0, 9)), 0, -(2**31)),
        make_enrichment_call(make_quality_scores((1, 9)), 2**31 - 1),
    ]
    tables.add("enrichment_calls", calls).add("enrichment_calls", calls)
    assert collect_answers() == [(1, 5), (1, 5), (2, None), (3, None)]


def test_session_stops_when_cost_equals_budget_limit(spark, tables):
    one_cent_usage = {"prompt_tokens": 2000, "completion_tokens": None}
    tables.add(
        "enrichment_calls",
        [
            make_enrichment_call("[]" if n != 2 else "[", n, **one_cent_usage)
            for n in range(8)
        ],
    )
    cutoffs = collect_by_key(
        enrichment.enrichment_budget_cutoff(spark, tables.dir), "limit_cents"
    )
    assert list(cutoffs[5].values())[2:] == [6, 2, 0.05, 7]
    assert list(cutoffs[1000].values())[2:] == [8, 0, 0.07, None]


def test_profile_text_lines_are_omitted_per_export(spark, tables):
    rows = [
        contact(0, lastname="Ray", jobtitle=" "),
        contact(1, summary="é" * 600),
        contact(0, export_id=2),
    ]
    texts_df = enrichment.profile_texts(
        spark, tables.add("campaign_contacts", rows).dir
    )
    assert collect_column(texts_df, "core_text") == [
        "Name:  Ray",
        "Name:  ",
        "No profile data",
    ]
    assert (
        collect_column(texts_df, "extended_text")[1] == "Name:  \nSummary: " + "é" * 500
    )


def test_prompt_batches_match_sql_across_blocks_and_gaps(spark, titled, monkeypatch):
    monkeypatch.setattr(prompts, "BLOCK_ROWS", 7)
    assert_matches_sql(
        enrichment.prompt_batches,
        enrichment.prompt_batches(spark, titled.dir),
        titled.dir,
    )


def test_templates_are_filled_like_format_strings(spark, titled):
    template = '{batch_size} of them:\n{batch_data}\n{{"n": {batch_size}}}'
    for batch in enrichment.prompt_batches(
        spark, titled.dir, template=template
    ).collect():
        assert batch.prompt == template.format(**batch.asDict())
    with pytest.raises(ValueError, match="placeholder"):
        prompts.fill_template("{profiles}")


def test_rerun_retries_only_failed_batches(spark, titled, output_dir):
    call_log = get_call_log_table(JobOutput(spark, output_dir))
    first_run_df = enrichment.llm_enrichment_job(
        spark,
        titled.dir,
        output_dir,
        backoff_seconds=0,
        connect=make_fake_service("no. 12"),
    )
    assert [
        n
        for n, row in sorted(collect_by_key(first_run_df).items())
        if row["llm_quality"] is None
    ] == list(range(10, 20))
    assert sorted(
        row.attempt for row in call_log.read().filter("reply IS NULL").collect()
    ) == sorted([1, 2, 3] * 8)

    rerun_rows = collect_by_key(
        enrichment.llm_enrichment_job(
            spark, titled.dir, output_dir, connect=make_fake_service()
        )
    )
    assert all(
        (row["llm_quality"], row["llm_seniority"]) == (n, str(n))
        for n, row in rerun_rows.items()
    )
    calls = collect_by_key(call_log.read())
    assert len(calls) == 8 * (3 + 3 + 1)
    assert {calls[call_id]["batch_start"] for call_id in sorted(calls)[-8:]} == {10}


def test_budget_is_enforced_across_runs(spark, titled, output_dir):
    output = JobOutput(spark, output_dir)
    call_log = get_call_log_table(output)
    tasks = {"llm_quality": prompts.TASKS["llm_quality"]}
    enricher = Enricher(
        Dispatcher(make_fake_service(), "gpt-4o", budget_usd=0.011), tasks
    )
    for n_sent in (2, 0):
        counts = enricher.run(
            read_table(spark, titled.dir, "campaign_contacts"), call_log
        )
        assert counts == {"n_batches_sent": n_sent, "n_batches_over_budget": 2}
        assert sorted(row.batch_start for row in call_log.read().collect()) == [0, 5]


def test_each_session_stops_after_expensive_reply_exceeds_budget(
    spark, tables, output_dir
):
    def make_sixty_cent_client(llm_model):
        return lambda prompt: Completion(json.dumps([prompt]), 0, 1_000_000)

    tables.add("campaign_contacts", map(contact, range(200)))
    enrichment.llm_enrichment_job(
        spark,
        tables.dir,
        output_dir,
        budget_usd=1,
        connect=make_sixty_cent_client,
        offer="{soap}",
    )
    calls = get_call_log_table(JobOutput(spark, output_dir)).read().collect()
    assert sorted(row.batch_start for row in calls) == [0] * 8 + [10] * 8
    assert json.loads(calls[0].reply)[0].startswith(
        "We are looking for buyers of: {soap}\nBelow are 10"
    )


def test_parallel_workers_share_one_budget(spark, tables, output_dir):
    def make_one_cent_client(llm_model):
        return lambda prompt: Completion(
            json.dumps([{"index": 0, "worker": os.getpid()}]), 2000, 0
        )

    tables.add("campaign_contacts", map(contact, range(400)))
    options = {
        "batch_size": 1,
        "llm_model": "gpt-4o",
        "budget_usd": 2,
        "connect": make_one_cent_client,
    }
    enriched_df = enrichment.custom_prompt_enrichment(
        spark, tables.dir, "jobtitle", "{batch_data}", output_dir, **options
    )
    answers = [answer for answer in collect_column(enriched_df, "answer") if answer]
    assert 200 <= len(answers) <= 210 and len(set(answers)) > 1


@pytest.mark.parametrize("killed, n_kept", [(False, 3), (True, 1)])
def test_interrupted_run_keeps_logged_calls_and_rerun_skips_them(
    spark, titled, output_dir, killed, n_kept
):
    make_healthy_client = make_fake_service()
    call_log = get_call_log_table(JobOutput(spark, output_dir))

    def make_interrupting_client(llm_model):
        def complete(prompt):
            if "no. 22" in prompt:
                raise os._exit(1) if killed else KeyboardInterrupt
            return make_healthy_client(llm_model)(prompt)

        return complete

    def run_enricher(connect) -> dict:
        enricher = Enricher(
            Dispatcher(connect, budget_usd=0.005),
            {"llm_quality": prompts.TASKS["llm_quality"]},
        )
        return enricher.run(
            read_table(spark, titled.dir, "campaign_contacts"), call_log
        )

    with pytest.raises(Py4JJavaError if killed else RuntimeError):
        run_enricher(make_interrupting_client)
    assert call_log.read().count() == n_kept
    assert run_enricher(make_healthy_client)["n_batches_sent"] == 4 - n_kept
    assert sorted(row.batch_start for row in call_log.read().collect()) == [
        0,
        5,
        10,
        20,
    ]


def test_slow_service_calls_are_logged_incrementally(spark, titled, output_dir):
    call_log = get_call_log_table(JobOutput(spark, output_dir))
    tasks = {"llm_quality": prompts.TASKS["llm_quality"]}
    enricher = Enricher(
        Dispatcher(make_fake_service(), budget_usd=0.005, step_seconds=0), tasks
    )
    enricher.run(read_table(spark, titled.dir, "campaign_contacts"), call_log)
    assert [call_log.read(before=step).count() for step in range(1, 5)] == [1, 2, 3, 4]


def test_task_does_not_buffer_all_replies_of_a_step_in_memory(spark, output_dir):
    def make_reply_tracking_client(llm_model):
        """Build a client that reports the number of its replies still in memory as the prompt token count."""

        class Reply(str):
            pass

        live_replies = weakref.WeakSet()

        def complete(prompt):
            live_replies.add(reply := Reply(prompt))
            return Completion(reply, len(live_replies), 0)

        return complete

    n_batches = 3_000 * spark.sparkContext.defaultParallelism
    call_log = get_call_log_table(JobOutput(spark, output_dir))
    constant_columns = (
        "1L AS session_id",
        "'echo' AS task",
        "0 AS batch_start",
        "1 AS batch_size",
        "1L AS place",
    )
    batches_df = spark.range(n_batches).selectExpr(
        "id AS export_id", "string(id) AS prompt", *constant_columns
    )
    assert (
        Dispatcher(make_reply_tracking_client).send(batches_df, ["export_id"], call_log)
        == n_batches
    )
    assert call_log.read().filter("reply = string(export_id)").count() == n_batches
    assert call_log.read().agg({"prompt_tokens": "max"}).first()[0] < 1_500


@pytest.mark.parametrize(
    "error, raised", [(PermissionError, RuntimeError), (TimeoutError, ConnectionError)]
)
def test_job_fails_on_invalid_api_key_or_unavailable_service(
    spark, titled, error, raised
):
    def make_failing_client(llm_model):
        def complete(prompt):
            raise error("made-up refusal")

        return complete

    with pytest.raises(raised, match="language-model service"):
        enrichment.llm_enrichment_job(
            spark, titled.dir, backoff_seconds=0, connect=make_failing_client
        )


def test_custom_prompt_returns_answers_and_raw_items(spark, tables, output_dir):
    def make_echo_client(llm_model):
        def complete(prompt):
            items = [{"index": 1, "other": 5}, {"index": 0, "echo": prompt}]
            return Completion(
                "no JSON" if "Cook" in prompt else json.dumps(items), 10, 20
            )

        return complete

    id_columns = {
        "record_id": range(5),
        "export_id": [1] * 5,
        "row_no": [0, 3, 4, 7, 9],
    }
    tables.add(
        "people",
        pa.table(id_columns | {"position": ["Baker", None, "Cook", "", "Diver"]}),
    )

    def run_enrichment(input_column: str, **options):
        options = {
            "table": "people",
            "answer_field": "echo",
            "batch_size": 2,
            "backoff_seconds": 0,
        } | options
        options |= {
            "template": "{batch_size}: {batch_data}",
            "connect": make_echo_client,
        }
        return enrichment.custom_prompt_enrichment(
            spark, tables.dir, input_column, **options
        )

    rows = [
        list(row.values())[2:]
        for _, row in sorted(
            collect_by_key(run_enrichment("position", output_dir=output_dir)).items()
        )
    ]
    assert [row[:3] for row in rows] == [
        [0, 1, "2: 0. Baker\n1. [No data]"],
        [0, 1, '{"index":1,"other":5}'],
        [1, 3, None],
        [1, 3, None],
        [2, 1, "1: 0. Diver"],
    ]
    assert (
        json.loads(rows[4][3]) == {"index": 0, "echo": "1: 0. Diver"}
        and rows[2][3] is None
    )
    usage = JobOutput(spark, output_dir).table("enrichment_usage").read().first()
    assert (usage.n_calls, usage.n_failed_batches, usage.total_tokens) == (2, 1, 60)
    assert (
        collect_column(run_enrichment("core_text", output_column="mood"), "mood")[4]
        == "1: 0. Title: Diver"
    )
    with pytest.raises(ValueError, match="no column 'summary'"):
        run_enrichment("summary")
    with pytest.raises(ValueError, match="exceeds the limit"):
        run_enrichment("position", budget_usd=0.0001)
