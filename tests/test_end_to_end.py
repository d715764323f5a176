"""End-to-end test from raw exports to a contact list, using synthetic contacts and stubbed LLM responses."""

import json
import re

from replycast import cli
from replycast.plans import campaigns, enrichment
from replycast.sources.llm_service import Completion
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import read_table
from tests.support import collect_column, make_submission


def test_model_trained_from_raw_exports_selects_leads_likely_to_reply(
    spark, tables, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for wave, lead_numbers in enumerate([range(120), range(100, 200)]):
        records = [
            f"lead {n},{'Founder,networkReplied' if n % 3 == 0 else 'Clerk,'},done"
            for n in lead_numbers
        ]
        (export_dir / f"wave {wave}.csv").write_text(
            "\n".join(["_id,jobTitle,lastState,status", "cut off", *records])
        )

    def run_job(job: str, *options) -> None:
        cli.main([job, "--data-dir", tables.dir, *map(str, options)])

    def connect_stub(llm_model):
        def complete(prompt):
            key = re.search(r'your answer as "(\w+)"', prompt)[1]
            return Completion(
                json.dumps([{"index": index, key: "1"} for index in range(10)])
            )

        return complete

    run_job(
        "campaign_contacts_load",
        "--export-dir",
        export_dir,
        "--result-dir",
        tables.folder / "campaign_contacts.parquet",
    )
    contacts_df = read_table(spark, tables.dir, "campaign_contacts")
    assert sorted(contacts_df.dtypes) == sorted(
        read_table(spark, tables.like, "campaign_contacts").dtypes
    )
    assert (
        len(collect_column(contacts_df, "record_id")) == 220
        and len(set(collect_column(contacts_df, "lead_id"))) == 200
    )

    enrichment_dir = tmp_path / "enrichment"
    training_leads_dir = tables.folder / "training_leads.parquet"
    enrichment.llm_enrichment_job(
        spark, tables.dir, str(enrichment_dir), connect=connect_stub
    )
    run_job(
        "training_set_merge",
        "--enrichment-dir",
        enrichment_dir,
        "--result-dir",
        training_leads_dir,
    )
    assert (
        collect_column(read_table(spark, tables.dir, "training_leads"), "llm_quality")
        == [1] * 200
    )

    run_job(
        "train_and_export_model",
        "--output-dir",
        tmp_path / "training",
        "--settings",
        '{"n_trees": 2}',
    )
    model_dir = JobOutput(spark, str(tmp_path / "training")).report("training")[
        "model_dir"
    ]
    tables.add(
        "incoming_leads",
        [make_submission(1, jobtitle="Clerk"), make_submission(2, jobtitle="Founder")],
    )
    assert collect_column(
        campaigns.outreach_list_export(spark, tables.dir, model_dir=model_dir),
        "lead_id",
    ) == [2]
