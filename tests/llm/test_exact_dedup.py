import hashlib
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from replycast.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    chunk_ends,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from replycast.llm.ragged import RaggedArray
from replycast.operators import joins
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    sort_rows,
)


def get_last_text_chunks(*texts: str) -> list[bytes]:
    batch = RaggedArray.from_binary(pa.array(texts))
    boundaries = [batch.offsets[-2], *chunk_ends(batch)[len(texts) - 1]]
    return [batch.values[start:stop].tobytes() for start, stop in pairwise(boundaries)]


def brute_force_dedup(texts, doc_ids) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in zip(doc_ids, texts, strict=True):
        groups[lowercase_ascii(text)].append(doc_id)
    rows = []
    for text, members in groups.items():
        members.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [
            (doc_id, members[0], len(members), n == 0, digest)
            for n, doc_id in enumerate(members)
        ]
    return sort_rows(rows)


def test_chunk_boundaries_depend_only_on_local_content():
    chunks = get_last_text_chunks(LONG_TEXT)
    assert b"".join(chunks) == LONG_TEXT.encode() and len(chunks) > 50
    assert get_last_text_chunks("", prose(1, 500), LONG_TEXT) == chunks
    assert (
        len(set(get_last_text_chunks("A new beginning. " + LONG_TEXT)) - set(chunks))
        <= 2
    )


def test_uniform_text_chunks_respect_max_size():
    chunks = get_last_text_chunks("x" * 100_000)
    assert sum(map(len, chunks)) == 100_000 and max(map(len, chunks)) <= MAX_CHUNK_BYTES


@pytest.mark.parametrize(
    ("fingerprint_bits", "broadcast_bytes"), [(64, 2**26), (1, 2**26), (1, 0)]
)
def test_groups_are_exact_even_when_fingerprints_collide(
    spark, monkeypatch, fingerprint_bits, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts, doc_ids = make_edge_case_rows()
    first, second, *rest = (
        chunk.decode() for chunk in get_last_text_chunks(lowercase_ascii(LONG_TEXT))
    )
    reordered = "".join([second, first, *rest])
    texts += [
        LONG_TEXT.upper(),
        LONG_TEXT[:-1] + "x",
        reordered,
        "ÉTÉ",
        "été",
        "ÉtÉ",
        "No Id",
        "tie",
        "TIE",
    ]
    doc_ids += [70, 71, 72, 73, 74, 75, 76, 80, 80]
    actual_df = find_exact_duplicates(
        documents(spark, texts, doc_ids), fingerprint_bits
    ).drop("text_hash")
    assert sort_rows(actual_df.collect()) == brute_force_dedup(texts, doc_ids)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    df = documents(
        spark,
        ["a", "A", "b", "b", "c", "a", None, "", "d", "d"],
        [1, 2, 3, 3, 1, 0, 5, 4, None, None],
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [(2, "A"), (3, "b"), (1, "c"), (5, None), (None, "d")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
