import pytest

import corpus_pipeline
from replycast.llm import queries, queries_sql
from replycast.sources.outputs import JobOutput
from tests.llm.corpus import documents, make_corrupted_texts, make_edge_case_rows, prose
from tests.support import assert_same_rows, run_sql


def test_each_stage_drops_expected_documents_and_clean_documents_are_packed(
    spark, tables, output_dir
):
    clean = {100 + n: prose(n, 120 + n) for n in range(40)}
    corrupted = dict(
        enumerate(
            [text for seed in range(5) for text in make_corrupted_texts(seed).values()],
            start=200,
        )
    )
    short = {300: prose(77, 30)}
    duplicate = {99: clean[100]}
    near_duplicate = {301: clean[101] + " And more."}
    edge_case_texts, edge_case_ids = make_edge_case_rows()
    texts_by_id = clean | corrupted | short | duplicate | near_duplicate
    docs_df = documents(
        spark,
        [*texts_by_id.values(), clean[102], *edge_case_texts],
        [*texts_by_id, 102, *edge_case_ids],
    )
    labels = [{"doc_id": n, "quality": int(n in clean)} for n in [*clean, *corrupted]]
    tables.add("documents", docs_df.toArrow()).add("labels", labels)

    packed_df = corpus_pipeline.run(spark, tables.dir, output_dir)
    stage_dfs = [
        JobOutput(spark, output_dir).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [
        sorted(row.doc_id for row in df.filter("doc_id >= 99").collect())
        for df in [*stage_dfs, packed_df]
    ] == [
        sorted([*clean, 102, *short, *duplicate, *near_duplicate]),
        sorted([*clean, 102, *duplicate, *near_duplicate]),
        sorted([*clean, *near_duplicate]),
        sorted(clean),
        sorted(clean),
    ]


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.quality_rule_verdicts,
        queries.quality_scores,
    ],
)
def test_empty_tables_return_empty_results(spark, tables, job):
    assert job(spark, tables.add("documents", []).add("labels", []).dir).collect() == []


def test_exact_duplicates_match_reference_sql(spark, small):
    assert_same_rows(
        queries.exact_duplicates(spark, small).toArrow(),
        run_sql(queries_sql.EXACT_DUPLICATES_SQL, small),
    )
