import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replycast.llm import queries
from replycast.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from replycast.llm.packing_plan import (
    pack_best_fit_decreasing,
    extract_dominant_sets,
    plan_packing,
)
from replycast.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from replycast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    packed,
    load_sample_texts,
    sort_rows,
    unpacked,
)

CAPACITY = 30
LENGTHS = st.integers(1, CAPACITY)


def min_sequence_count(lengths) -> int:
    lengths = sorted(lengths, reverse=True)

    @cache
    def search(n_placed: int, residuals: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(residuals)
        length = lengths[n_placed]
        choices = [
            (*residuals[:n], residual - length, *residuals[n + 1 :])
            for n, residual in enumerate(residuals)
            if residual >= length
        ]
        return min(
            search(n_placed + 1, tuple(sorted(choice)))
            for choice in [*choices, (*residuals, CAPACITY - length)]
        )

    return search(0, ())


def validate_and_get_sequence_sizes(spans, capacity: int) -> list[int]:
    """Assert that (sequence, offset, length) spans fill sequences 0, 1, ... without gaps; return the sequence sizes."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(spans):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert list(sizes) == list(range(len(sizes))) and all(
        size <= capacity for size in sizes.values()
    )
    return list(sizes.values())


def placements_to_spans(placements) -> list[tuple[int, int, int]]:
    return [
        (run.first_sequence + sequence, run.offset + n * run.length, run.length)
        for run in placements
        for sequence in range(run.sequences)
        for n in range(run.per_sequence)
    ]


def expected_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, list[int]]]:
    stops = range(len(ids), 0, -capacity)[::-1]
    return [
        (n, max(stop - capacity, 0), ids[max(stop - capacity, 0) : stop])
        for n, stop in enumerate(stops)
    ]


@given(st.lists(LENGTHS | st.integers(6, 16), max_size=10))
@settings(max_examples=600, deadline=None, database=None)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    n_extracted = sum(count for _, count in extract_dominant_sets(counts, CAPACITY))
    assert n_extracted + min_sequence_count(
        np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    ) == min_sequence_count(lengths)


def test_dominance_reduction_extracts_singletons_pairs_and_triples():
    counts = np.bincount([99, 70, 70, 30, 30, 58, 25, 15], minlength=101)
    assert extract_dominant_sets(counts, 100) == [
        ((99,), 1),
        ((70, 30), 2),
        ((58, 25, 15), 1),
    ]
    assert not counts.any()


@given(st.lists(LENGTHS | st.sampled_from([2, 7, 18]), max_size=80))
@settings(max_examples=300, deadline=None, database=None)
def test_histogram_packing_matches_per_piece_best_fit_decreasing(lengths):
    sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in sizes if size + length <= CAPACITY), default=0
        )
        if best_fit_size:
            sizes.remove(best_fit_size)
        sizes.append(best_fit_size + length)
    counts = np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    assert sorted(
        validate_and_get_sequence_sizes(
            placements_to_spans(pack_best_fit_decreasing(counts, CAPACITY)), CAPACITY
        )
    ) == sorted(sizes)

    spans = placements_to_spans(plan_packing(Counter(lengths), CAPACITY))
    validate_and_get_sequence_sizes(spans, CAPACITY)
    assert sorted(length for *_, length in spans) == sorted(lengths)


def test_trillion_piece_plan_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048)
    n_sequences = max(run.first_sequence + run.sequences for run in plan)
    assert len(plan) < 20_000
    assert n_sequences * 2048 < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_edge_case_rows_round_trip_through_packing(
    spark, many_partitions, byte_bpe_ids
):
    texts, doc_ids = make_edge_case_rows()
    pieces_df = pack_sequences(
        tokenize_and_split(
            documents(spark, texts, doc_ids),
            get_tokenizer_path(BYTE_BPE_FILE),
            7,
            capacity=64,
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(pieces_df).collect()
    }
    rows = pieces_df.collect()
    validate_and_get_sequence_sizes(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *piece)
        for doc_id, text in zip(doc_ids, texts, strict=True)
        for piece in expected_pieces([*byte_bpe_ids(text), 7], 64)
    )


def test_sample_sequence_count_is_near_lower_bound(spark, tiny, byte_bpe_ids):
    rows = queries.packed_pieces(spark, tiny).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (doc_id, piece, start, len(ids), zlib.crc32(packed(ids)))
        for doc_id, text in load_sample_texts(tiny).items()
        for piece, start, ids in expected_pieces([*byte_bpe_ids(text), 0], 2048)
    )
    sizes = validate_and_get_sequence_sizes(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert len(sizes) <= sum(sizes) / 2048 + 2


def test_empty_table_yields_no_sequences(spark):
    assert (
        pack_sequences(
            tokenize_and_split(
                documents(spark, []), get_tokenizer_path(BYTE_BPE_FILE), 0
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_sequences(
            create_local_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=8,
        )
