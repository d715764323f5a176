import math
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from replycast.llm import queries, queries_sql
from replycast.llm.quality_ranker import (
    QualityRanker,
    extract_document_features,
    fit_ranker_from_labels,
    build_preference_pairs,
)
from replycast.llm.quality_rules import (
    drop_rule_failures,
    fit_language_references,
    jensen_shannon_distance,
    evaluate_quality_rules,
)
from replycast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    FUNCTION_WORDS,
    documents,
    make_corrupted_texts,
    make_edge_case_rows,
    prose,
    sort_rows,
)
from tests.support import assert_same_rows, collect_by_key, run_sql

CLEAN_TEXTS = [prose(seed, 55 + 7 * seed) for seed in range(40)]
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def references(spark):
    german_texts = [prose(seed, 300, "de") for seed in range(60)]
    docs_df = documents(
        spark, [*german_texts, *CLEAN_TEXTS, *make_corrupted_texts(0).values()]
    )
    return fit_language_references(
        docs_df.withColumn("lang", F.when(F.col("doc_id") < 60, "de").otherwise("en"))
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [1.0, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    pairs_df = create_local_dataframe(spark, pairs, "p array<double>, q array<double>")
    distances = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_references_contain_function_words_per_language(references):
    assert {reference.lang: set(reference.words) for reference in references} == {
        lang: set(words) for lang, words in FUNCTION_WORDS.items()
    }


def test_rule_counts_match_known_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "A b c a b c",
        "#1 <é>\n\n#1 <é>\n \n \n#1 <é> ",
        None,
    ]
    actual = [
        row[1:7]
        for row in sorted(evaluate_quality_rules(documents(spark, texts), []).collect())
    ]
    assert actual == [
        (7, 7, 0, 0, 6, True),
        (4, 4, 0, 0, 4, True),
        (6, 6, 0, 0, 0, True),
        (6, 15, 9, 1, 6, True),
        (0, 0, 0, 0, 0, True),
    ]


def test_length_and_repetition_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(
            [f"r{n}" for n in range(n_repeated)] * 2
            + [f"s{n}" for n in range(n_unique)]
        )

    results_df = evaluate_quality_rules(
        documents(
            spark,
            [make_text(0, 49), make_text(0, 50), make_text(25, 50), make_text(25, 49)],
        ),
        [],
    )
    assert [row.kept for row in sorted(results_df.collect())] == [
        False,
        True,
        True,
        False,
    ]


def test_distance_rules_reject_corrupted_texts_that_pass_count_rules(spark, references):
    corrupted = [
        make_corrupted_texts(7)[kind] for kind in ("symbols", "shouting", "keywords")
    ]
    clean = [
        *[prose(seed, 50 + seed % 30) for seed in range(100, 160)],
        prose(1, 200, "de"),
    ]
    docs_df = documents(spark, [*corrupted, *clean]).withColumn("lang", F.lit("en"))
    results = sorted(evaluate_quality_rules(docs_df, references).collect())
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [False] * len(corrupted) + [True] * len(
        clean
    )
    assert sort_rows(drop_rule_failures(docs_df, references).collect()) == sort_rows(
        docs_df.where("doc_id > 2").collect()
    )


def test_word_distance_is_skipped_for_short_texts_and_unknown_languages(
    spark, references
):
    keywords = make_corrupted_texts(1)["keywords"].replace(" | ", " ")
    rows = [(1, "en", "the end"), (2, None, keywords), (3, "en", keywords)]
    results = collect_by_key(
        evaluate_quality_rules(
            create_local_dataframe(
                spark, rows, "doc_id long, lang string, text string"
            ),
            references,
        )
    )
    assert (
        results[1]["character_distance"]
        is results[1]["word_distance"]
        is results[2]["word_distance"]
        is None
    )
    assert results[2]["kept"] and not results[3]["kept"]


def test_rules_with_fitted_references_use_no_shuffle_or_python_udf(
    spark, tiny, references
):
    execution = evaluate_quality_rules(
        spark.read.parquet(f"{tiny}/documents.parquet"), references
    )._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    assert not any(name in plan for name in ("Exchange", "Python", "Arrow", "Pandas"))
    assert plan.count("split(") == 3


def test_rule_counts_match_reference_sql_on_edge_case_and_sample_rows(spark, tables):
    edge_cases = (
        documents(spark, *make_edge_case_rows()).select("doc_id", "text").toArrow()
    )
    tables.add(
        "documents",
        pa.concat_tables(
            [tables.given("documents"), edge_cases], promote_options="permissive"
        ),
    )
    expected = run_sql(queries_sql.REPETITION_COUNTS_SQL, tables.dir)
    assert_same_rows(
        queries.quality_rule_verdicts(spark, tables.dir)
        .toArrow()
        .select(expected.column_names),
        expected,
    )


def test_ranker_learns_from_preference_pairs_and_applies_quantile_threshold(spark):
    words = CLEAN_TEXTS[10].split()
    texts = [
        " ".join(word + "#" * (n < noise) for n, word in enumerate(words))
        for noise in range(0, 100, 10)
    ]
    features_df = extract_document_features(documents(spark, texts))
    pairs = [*[(n, n + 2) for n in range(8)], (3, 3), (None, 1), (99, 1)]
    ranker = QualityRanker.fit(
        features_df,
        create_local_dataframe(spark, pairs, "winner_id long, loser_id long"),
    )
    results = sorted(
        ranker.cut_at_quantile(features_df, 0.3).classify(features_df).collect()
    )
    assert [row.score for row in results] == sorted(
        {row.score for row in results}, reverse=True
    )
    assert [row.predicted for row in results] == [1] * 7 + [0] * 3


def test_each_majority_class_document_is_paired_once(spark):
    labels = [
        *[(n, 1) for n in range(7)],
        (7, 0),
        (8, 0),
        (8, 0),
        (6, 0),
        (9, None),
        (None, 0),
        (10, 5),
    ]
    pairs = build_preference_pairs(
        create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert sorted(row.winner_id for row in pairs) == list(range(7))
    assert {row.loser_id for row in pairs} == {7, 8}


def test_ranker_drops_unseen_corrupted_texts_and_keeps_clean_texts_despite_label_noise(
    spark,
):
    corrupted = [
        text for seed in range(6) for text in make_corrupted_texts(seed).values()
    ]
    docs_df = documents(spark, [*CLEAN_TEXTS, *corrupted])
    labels = [
        *[(n, int(n % 15 > 0)) for n in range(30)],
        *[(40 + n, 0) for n in range(12)],
    ]
    accepted_df = fit_ranker_from_labels(
        extract_document_features(docs_df),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    ).drop_rejected(docs_df)
    assert sort_rows(accepted_df.collect()) == sort_rows(
        docs_df.where("doc_id < 40").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (5, 1)]])
def test_ranker_without_negative_labels_accepts_all_edge_case_rows(spark, labels):
    texts, doc_ids = make_edge_case_rows()
    features_df = extract_document_features(documents(spark, texts, doc_ids))
    results = (
        fit_ranker_from_labels(
            features_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
        )
        .classify(features_df)
        .collect()
    )
    assert sort_rows((row.doc_id, row.predicted) for row in results) == sort_rows(
        (n, 1) for n in doc_ids
    )
    assert all(0.3 <= row.score <= 1 for row in results)


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, small, tables
):
    tables.like = small
    labels = tables.given("labels").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    results = collect_by_key(queries.quality_scores(spark, small))
    assert all(results[doc_id]["held_out"] for doc_id in held_out)
    assert sum(
        results[doc_id]["predicted"] == quality for doc_id, quality in held_out.items()
    ) > 0.93 * len(held_out)

    flipped = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    assert (
        collect_by_key(
            queries.quality_scores(
                spark, tables.copy("documents").add("labels", flipped).dir
            )
        )
        == results
    )
