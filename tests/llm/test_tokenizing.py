import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from replycast.llm import queries, tokenizing
from replycast.llm.queries import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    WORD_BPE_FILE,
    get_tokenizer_path,
)
from replycast.llm.sentence_pieces import SentencePieceModel, encode_and_decode
from replycast.llm.token_counts import BpeMerger, count_tokens
from replycast.llm.tokenizing import BatchTokenizer, SegmentCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    load_sample_texts,
    sort_rows,
)

FRAGMENTS = [
    *" \n\t.,'aAsé×É1<|▁́ \u0085 日",
    "  ",
    "the",
    "ing",
    "aaa",
    "<|endoftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def read_tokenizer_definition(name: str) -> bytes:
    return Path(get_tokenizer_path(name)).read_bytes()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
@pytest.mark.parametrize("own_merges", [False, True])
def test_segmented_encoding_matches_full_text_encoding(name, own_merges):
    reference = Tokenizer.from_buffer(read_tokenizer_definition(name))
    tokenizer = BatchTokenizer(
        read_tokenizer_definition(name),
        BpeMerger(read_tokenizer_definition(name)).encode if own_merges else None,
    )
    assert tokenizer.keeps_words_apart and tokenizer.words.spelling(" Été")

    @given(BATCHES)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in tokenizer(pa.array(texts))] == expected

    assert_matches_reference()


def test_add_prefix_space_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE_FILE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = BatchTokenizer(json.dumps(definition).encode())
    text = "One, two.\nThree"
    assert tokenizer(pa.array([text]))[0].tolist() == tokenizer.library.encode(text).ids


def test_cache_eviction_does_not_change_token_ids(monkeypatch, byte_bpe_ids):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    tokenizer = BatchTokenizer(read_tokenizer_definition(BYTE_BPE_FILE))
    for seed in range(8):
        assert tokenizer(pa.array([prose(seed, 200)]))[0].tolist() == byte_bpe_ids(
            prose(seed, 200)
        )
    assert len(tokenizer.cache.segments) < 300


def test_token_counts_match_reference_on_edge_case_rows(spark, word_bpe_ids):
    texts, doc_ids = make_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, texts, doc_ids), get_tokenizer_path(WORD_BPE_FILE)
    )
    sizes = [(len((text or "").encode()), len(word_bpe_ids(text))) for text in texts]
    assert sort_rows(counts_df.collect()) == sort_rows(
        (n, *size) for n, size in zip(doc_ids, sizes, strict=True)
    )


def test_token_counts_flag_documents_over_limit(spark, tiny, word_bpe_ids):
    token_counts = {
        doc_id: len(word_bpe_ids(text))
        for doc_id, text in load_sample_texts(tiny).items()
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, tiny).collect()
    }
    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in token_counts.items()
    }
    assert max(token_counts.values()) > 2048


def test_count_tokens_rejects_unsupported_options(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(WORD_BPE_FILE))
    definition["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, ["text"]), str(tmp_path / "changed.json"))


def test_sentencepiece_encoding_matches_reference_on_full_texts_and_segments():
    model = SentencePieceModel(read_tokenizer_definition(PIECE_BPE_FILE))
    cache = SegmentCache(model.checked_agenda_ids)

    @given(BATCHES)
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = model.library.encode(texts, num_threads=1)
        assert [
            model.agenda_ids(model.library.normalize(text)) for text in texts
        ] == expected
        assert [
            row.tolist() for row in cache.tokenize(*model.segmented(pa.array(texts)))
        ] == expected

    assert_matches_reference()


def test_sentencepiece_encoding_raises_on_reference_mismatch():
    model = SentencePieceModel(read_tokenizer_definition(PIECE_BPE_FILE))
    del model.costs["▁the"]
    with pytest.raises(ValueError, match="▁the"):
        model.checked_agenda_ids(["▁of", "▁the"])


def test_sentencepiece_round_trip_matches_reference_on_edge_case_rows(spark):
    reference, (texts, doc_ids) = (
        SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE)),
        make_edge_case_rows(),
    )
    results = encode_and_decode(
        documents(spark, texts, doc_ids), get_tokenizer_path(PIECE_BPE_FILE)
    ).collect()
    ids = reference.encode([text or "" for text in texts])
    assert sort_rows(results) == sort_rows(
        zip(doc_ids, ids, reference.decode(ids), strict=True)
    )
    assert {text for text in EDGE_CASE_TEXTS if text and "▁" not in text} <= {
        row.decoded for row in results
    }


def test_sentencepiece_digests_match_reference(spark, tiny):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE))
    texts = load_sample_texts(tiny)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, reference.encode(list(texts.values())), strict=True
        )
    ]
    assert sort_rows(
        queries.sentence_piece_digests(spark, tiny).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text_produce_no_tokens(spark, texts):
    assert count_tokens(
        documents(spark, texts), get_tokenizer_path(WORD_BPE_FILE)
    ).filter("n_tokens = 0").count() == len(texts)
    results_df = encode_and_decode(
        documents(spark, texts), get_tokenizer_path(PIECE_BPE_FILE)
    )
    assert [(row.ids, row.decoded) for row in results_df.collect()] == [([], "")] * len(
        texts
    )
