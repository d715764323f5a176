import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from replycast.llm import jaccard_join, queries
from replycast.llm.components import connected_components
from replycast.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from replycast.llm.shingles import ShingleSimilarity
from replycast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    load_sample_texts,
    sort_rows,
    split_words,
)


def shingle_set(text: str | None) -> set:
    words = split_words(lowercase_ascii(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{n} for n in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components = [
                merged if n in merged else component
                for n, component in enumerate(components)
            ]
    return components


def brute_force_jaccard_clusters(texts, doc_ids) -> list[tuple]:
    sets = list(map(shingle_set, texts))
    pairs = combinations([n for n, shingles in enumerate(sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min({doc_ids[n] for n in component} - {None}, default=None),
            len(component),
        )
        for doc_id, shingles, component in zip(
            doc_ids, sets, find_connected_components(len(sets), edges), strict=True
        )
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(
            ["", f"edit{rng.randrange(10**9)}", f"{words[index]} extra"]
        )
    return " ".join(words)


@given(
    st.tuples(st.integers(1, 90), st.integers(0, 20), st.integers(0, 20)),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]),
    st.integers(1, 3),
    st.integers(1, 9),
    st.integers(0, 2**32),
)
@settings(max_examples=2000, deadline=None, database=None)
def test_similar_sets_share_signature_within_size_bound(
    sizes, threshold, combination_size, rare_documents, seed
):
    rng = np.random.default_rng(seed)
    similarity = ShingleSimilarity(
        threshold, rare_documents=rare_documents, combination=combination_size
    )
    shared, *unique_parts = [
        (rng.integers(2**64, size=n, dtype=np.uint64), rng.integers(2, 10, n))
        for n in sizes
    ]
    sets = [
        [np.concatenate(pair) for pair in zip(shared, part, strict=True)]
        for part in unique_parts
    ]
    eligible_signatures = [
        {
            signature
            for signature, max_size in zip(*similarity.signatures(*left), strict=True)
            if max_size >= len(right[0])
        }
        for left, right in (sets, sets[::-1])
    ]
    assert sizes[0] < threshold * sum(sizes) or set.intersection(*eligible_signatures)


def test_frequent_shingles_are_indexed_only_in_bounded_combinations():
    shingles = np.random.default_rng(0).integers(2**63, size=20_000, dtype=np.uint64)
    singles, _ = ShingleSimilarity().signatures(shingles, np.full(len(shingles), 2))
    pairs, _ = ShingleSimilarity().signatures(shingles, np.full(len(shingles), 1000))
    assert len(singles) == 5001 and set(singles.tolist()) <= set(shingles.tolist())
    assert len(pairs) < 40_000 and not set(pairs.tolist()) & set(shingles.tolist())


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    texts, doc_ids = make_edge_case_rows()
    words = [f"w{n}" for n in range(104)]
    texts += [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        LONG_TEXT.upper() + " more",
        "ONE\tTEXT",
    ]
    doc_ids += [70, 71, 72, 73, 74]
    actual = find_near_duplicates(documents(spark, texts, doc_ids)).collect()
    assert sort_rows(row[:4] for row in actual) == brute_force_jaccard_clusters(
        texts, doc_ids
    )
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id in (71, 72)
    } == {71: 70, 72: 72}
    assert sum(row.kept for row in actual) == round(
        sum(1 / row.component_size for row in actual)
    )


def test_clusters_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FIRST_PIVOTS", 2)
    rng, passage = random.Random(1), prose(1, 60)
    texts = [
        apply_random_edits(prose(2, 100), rng.randint(1, 4), rng) for _ in range(120)
    ]
    texts += [f"{passage} {prose(seed, 8 + seed % 25)}" for seed in range(100, 160)]
    texts += [prose(3, 150)] * 40
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    doc_ids = rng.sample(range(1000), len(texts))
    actual = find_near_duplicates(
        documents(spark, texts, doc_ids), ShingleSimilarity(rare_documents=5)
    ).collect()
    assert sort_rows(row[:4] for row in actual) == brute_force_jaccard_clusters(
        texts, doc_ids
    )
    assert 10 < len({row.component_id for row in actual}) < 150


def test_near_duplicate_cluster_needs_few_verifications_per_member(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng, base_text = random.Random(2), prose(4, 200)
    actual_df = find_near_duplicates(
        documents(spark, [apply_random_edits(base_text, 2, rng) for _ in range(1500)])
    )
    assert Counter(row.component_id for row in actual_df.collect()) == {0: 1500}
    assert sum(pair_counts) < 10 * 1500


def test_sample_clusters_match_brute_force(spark, tiny):
    texts = load_sample_texts(tiny)
    actual = queries.near_duplicate_components(spark, tiny).collect()
    assert sort_rows(row[:4] for row in actual) == brute_force_jaccard_clusters(
        list(texts.values()), list(texts)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = prose(5, 100)
    df = documents(
        spark, [text + " more", text, text, "other", "", None], [3, 2, 2, 3, 4, 5]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (2, text),
        (3, "other"),
        (4, ""),
        (5, None),
    ]


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *[(nodes[100], node) for node in nodes[100:]],
    ]
    actual_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), edges_per_task=50
    )
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(200, edges))
        if node != min(component)
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
