import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from replycast.llm import queries
from replycast.llm.queries import WORD_BPE_FILE, get_tokenizer_path
from replycast.llm.token_shards import TokenShards, write_token_shards
from replycast.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    packed,
    prose,
    load_sample_texts,
    sort_rows,
    unpacked,
)


@pytest.mark.parametrize("size", [1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    ids = (
        np.random.default_rng(size).integers(alphabet, size=size).astype(np.uint32) * 3
    )
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token_id in [*ids[:5].tolist(), int(ids[-1]), 1]:
        assert (
            matrix.locate(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == (ids == token_id).sum()


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, many_partitions, word_bpe_ids
):
    texts, doc_ids = make_edge_case_rows()
    shard_dir = str(tmp_path / "shards")
    write_token_shards(
        documents(spark, texts, doc_ids),
        shard_dir,
        get_tokenizer_path(WORD_BPE_FILE),
        1,
        shard_tokens=40,
    )
    rows = sorted(
        TokenShards(spark, shard_dir).documents().collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in rows] == doc_ids
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = [
        (doc_id, [*word_bpe_ids(text), 1])
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert sort_rows((row.doc_id, unpacked(row.ids)) for row in rows) == sort_rows(
        expected
    )
    shard_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 3 and {
        metadata.num_rows for metadata in shard_metadata
    } == {1}


def test_tokens_are_accessed_counted_and_located_across_shards(
    spark, tmp_path, word_bpe_ids
):
    texts = [prose(seed, 60) for seed in range(12)]
    encoded_docs = [[*word_bpe_ids(text), 1] for text in texts]
    token_stream, (target_id,) = sum(encoded_docs, []), word_bpe_ids("the")
    shards = write_token_shards(
        documents(spark, texts),
        str(tmp_path / "shards"),
        get_tokenizer_path(WORD_BPE_FILE),
        1,
        300,
    )

    assert (
        sorted(map(tuple, shards.tokens_between(250, 900).collect()))
        == list(enumerate(token_stream))[250:900]
    )
    assert dict(shards.counts([target_id, 1, 49_000]).collect()) == {
        target_id: Counter(token_stream)[target_id],
        1: 12,
    }
    positions = [
        (doc_id, offset)
        for doc_id, ids in enumerate(encoded_docs)
        for offset, token in enumerate(ids)
        if token == target_id
    ]
    assert sorted(map(tuple, shards.occurrences(target_id).collect())) == positions


def test_shard_index_matches_reference_tokenizer(spark, tiny, tmp_path, word_bpe_ids):
    encoded_docs = {
        doc_id: [*word_bpe_ids(text), 1]
        for doc_id, text in sorted(load_sample_texts(tiny).items())
    }
    offsets = [0, *accumulate(map(len, encoded_docs.values()))]
    expected = [
        (doc_id, offsets[n], len(ids), zlib.crc32(packed(ids)))
        for n, (doc_id, ids) in enumerate(encoded_docs.items())
    ]
    assert (
        sorted(
            map(tuple, queries.token_shard_index(spark, tiny, str(tmp_path)).collect())
        )
        == expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 2 * offsets[-1]
    )


def test_empty_table_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    shard_dir = str(tmp_path / "shards")
    assert (
        write_token_shards(
            documents(spark, []), shard_dir, get_tokenizer_path(WORD_BPE_FILE), 1
        )
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(
            documents(spark, ["text"]), shard_dir, get_tokenizer_path(WORD_BPE_FILE), 1
        )
