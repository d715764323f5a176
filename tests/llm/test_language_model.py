import math
import random
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from replycast.llm import queries, queries_sql
from replycast.llm.attention import NetworkConfig, AttentionNetwork
from replycast.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    SubwordTokenizer,
    WordEncoder,
)
from replycast.llm.queries import PIECE_BPE_FILE, get_tokenizer_path
from replycast.llm.ragged import RaggedArray
from replycast.llm.tokenizing import read_vocabulary
from replycast.llm.unigram import count_words, compute_unigram_scores
from tests.llm.corpus import documents, make_edge_case_rows, prose, sort_rows
from tests.support import assert_same_rows, run_sql

SMALL_ARCHITECTURE = NetworkConfig(
    embedding=4, hidden=6, classes=3, stride=4, overlap=2
)
NETWORK = AttentionNetwork(np.arange(9, 0, -1), SMALL_ARCHITECTURE)
WEIGHTS = np.random.default_rng(0).normal(0, 0.7, len(NETWORK.initial_weights(0)))
TEXTS = RaggedArray.from_lists(
    [np.random.default_rng(n).integers(9, size=n) for n in (1, 3, 4, 5, 8, 23)],
    np.int32,
)


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer(spark, get_tokenizer_path(PIECE_BPE_FILE))


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_symbol_odds(context: list[int]) -> np.ndarray:
    """Return next-symbol probabilities from a reference forward pass for a single position."""
    weights = NETWORK._named(WEIGHTS)
    offsets = NETWORK.class_offsets
    embeddings = weights["embeddings"][context]
    attention = softmax(
        embeddings @ (embeddings[-1] @ weights["query"])
        + weights["by_distance"][: len(context)][::-1]
    )
    hidden = np.maximum(
        embeddings[-1] @ weights["from_input"]
        + attention @ embeddings @ weights["from_context"],
        0,
    )
    hidden[0] = 1
    hidden *= math.log(2)
    within_class_probs = map(
        softmax, np.split(weights["to_symbol"] @ hidden, offsets[1:-1])
    )
    return np.concatenate(
        list(
            map(np.multiply, softmax(weights["to_class"] @ hidden), within_class_probs)
        )
    )


def test_batched_windows_score_each_symbol_once_from_preceding_context():
    expected = []
    for text in TEXTS:
        padded = [NETWORK.boundary] * (SMALL_ARCHITECTURE.overlap + 1) + text.tolist()
        contexts = [
            padded[
                pos
                - pos % SMALL_ARCHITECTURE.stride : pos
                + SMALL_ARCHITECTURE.overlap
                + 1
            ]
            for pos in range(len(text))
        ]
        distributions = list(map(next_symbol_odds, contexts))
        assert np.allclose(np.sum(distributions, axis=1), 1)
        expected.append(
            sum(
                math.log2(probs[symbol])
                for probs, symbol in zip(distributions, text, strict=True)
            )
        )
    assert NETWORK.log_probabilities(WEIGHTS, TEXTS) == pytest.approx(expected)


def test_extreme_weights_do_not_overflow():
    float32_scores, float64_scores = (
        NETWORK.log_probabilities((12 * WEIGHTS).astype(dtype), TEXTS)
        for dtype in (np.float32, float)
    )
    assert (
        float32_scores == pytest.approx(float64_scores, rel=1e-3)
        and float32_scores.min() < -1000
    )


def test_gradient_matches_finite_differences():
    windows = NETWORK.windows(TEXTS).values
    gradient = np.zeros_like(WEIGHTS)
    NETWORK.evaluate(WEIGHTS, windows, gradient)
    numerical_gradient = [
        (
            NETWORK.evaluate(WEIGHTS - step, windows).sum()
            - NETWORK.evaluate(WEIGHTS + step, windows).sum()
        )
        / 2e-6
        for step in np.eye(len(WEIGHTS)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(
    "architecture", [NetworkConfig(), NetworkConfig(embedding=5, classes=100)]
)
def test_large_batch_matches_minibatch_scores_and_gradient(architecture):
    rng = np.random.default_rng(1)
    network = AttentionNetwork(10_000 // np.arange(1, 401), architecture)
    weights = rng.normal(0, 0.3, len(network.initial_weights(0)))
    windows = network.windows(
        RaggedArray.from_lengths(rng.zipf(1.5, 20_000) % 400, [1, 7, 19_992])
    ).values
    full_gradient = np.zeros_like(weights)
    accumulated_gradient = np.zeros_like(weights)
    minibatch_scores = np.concatenate(
        [
            network.evaluate(weights, batch, accumulated_gradient)
            for batch in np.array_split(windows, 40)
        ]
    )
    assert network.evaluate(weights, windows, full_gradient) == pytest.approx(
        minibatch_scores
    )
    assert full_gradient == pytest.approx(accumulated_gradient, abs=1e-9)


def test_training_does_not_compute_scores(monkeypatch):
    initial_score = NETWORK.log_probabilities(WEIGHTS, TEXTS).sum()
    monkeypatch.setattr(np, "log2", Mock(wraps=np.log2))
    trained_weights = NETWORK.train(
        WEIGHTS, [(NETWORK.windows(TEXTS).values, 0.01)] * 5
    )
    np.log2.assert_not_called()
    assert NETWORK.log_probabilities(trained_weights, TEXTS).sum() > initial_score


def test_subword_ids_match_sentencepiece_on_full_text(spark, subwords):
    # Synthetic inputs: unusual whitespace, and SentencePiece's space marker at word boundaries.
    texts = [
        None,
        "",
        " \t\n",
        "É  É\x0bA\xa0b\x00",
        "a▁ b",
        "▁ ▁▁ ▁c",
        "a ▁b",
        "\ue000 x\ue000 漢字 🙂",
        prose(1, 300),
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_BPE_FILE)
    )
    normalized_texts = [
        b" ".join((text or "").encode().lower().split()).decode() for text in texts
    ]
    rows = (
        documents(spark, texts, partitions=1)
        .select("doc_id", subwords.encode("text"))
        .collect()
    )
    actual = [np.frombuffer(ids, subwords.dtype).tolist() for _, ids in sorted(rows)]
    assert actual == reference_tokenizer.encode(normalized_texts, add_eos=True)


def test_cached_words_skip_normalization_and_encoding(monkeypatch):
    encode = WordEncoder(
        read_vocabulary(get_tokenizer_path(PIECE_BPE_FILE)), np.dtype(np.uint16)
    )
    expected = encode(pa.array(["one word, then another"]))
    for method in ("normalize", "encode"):
        monkeypatch.setattr(
            SentencePieceProcessor, method, Mock(side_effect=AssertionError(method))
        )
    assert encode(pa.array(["One  word,\nthen ANOTHER"])) == expected


def test_model_learns_token_order_and_is_independent_of_partitioning(spark, subwords):
    def encode_texts(texts, partitions=3):
        return documents(spark, texts, partitions=partitions).select(
            "doc_id", subwords.encode("text").alias("ids")
        )

    def score_per_subword(model, texts) -> np.ndarray:
        rows = (
            encode_texts(texts)
            .select("doc_id", model.score(spark, "ids"), "ids")
            .collect()
        )
        return np.array([score / (len(ids) / 2) for _, score, ids in sorted(rows)])

    train_texts = [prose(seed, 200) for seed in range(150)]
    config = TrainingConfig(shard_tokens=12_000, steps_per_pass=60)
    model, repartitioned_model = (
        LanguageModel.fit(encode_texts(train_texts, n), subwords, schedule=config)
        for n in (2, 5)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights, abs=1e-4)

    held_out_texts = [prose(seed, 200) for seed in range(1000, 1020)]
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in held_out_texts
    ]
    unigram_baseline = LanguageModel(
        model.network, model.network.initial_weights(0), model.symbol_of, model.id_type
    )
    scores = score_per_subword(model, held_out_texts)
    assert (scores > score_per_subword(unigram_baseline, held_out_texts) + 0.2).all()
    assert (scores > score_per_subword(model, shuffled_texts) + 1).all()


def test_empty_training_set_yields_uniform_distribution(spark, subwords):
    df = documents(spark, [None, "\n THE\t"]).select(
        "doc_id", subwords.encode("text").alias("ids")
    )
    model = LanguageModel.fit(df.limit(0), subwords)
    expected = {0: -math.log10(subwords.size), 1: -2 * math.log10(subwords.size)}
    assert dict(
        df.select("doc_id", model.score(spark, "ids")).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_words", [0, 2, 100])
def test_unigram_scores_match_hand_computed_values(spark, broadcast_words):
    counts = count_words(documents(spark, ["A a b", "a É", None]))
    scored_df = compute_unigram_scores(
        documents(spark, ["a B é", "a B é", None], [1, 1, None]),
        counts,
        broadcast_words,
    )
    actual = {row.doc_id: row[2:] for row in scored_df.collect()}
    assert actual[1] == pytest.approx((4, 3, 8, math.log10(4 * 2 * 1 * 4 / 13**4)))
    assert actual[None] == pytest.approx((1, 1, 8, math.log10(4 / 13)))


def test_edge_case_rows_get_unigram_and_model_scores(spark, tables):
    texts, doc_ids = make_edge_case_rows()
    held_out = [
        n for n in doc_ids if n is not None and zlib.crc32(str(n).encode()) % 7 == 2
    ]
    tables.add("documents", documents(spark, texts, doc_ids).toArrow()).add(
        "held_out", pa.table({"doc_id": held_out})
    )
    actual = queries.language_model_scores(spark, tables.dir).toArrow()
    expected = run_sql(queries_sql.UNIGRAM_SCORES_SQL, tables.dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    rows = actual.to_pylist()
    assert sort_rows((row["doc_id"], row["held_out"]) for row in rows) == sort_rows(
        (n, n in held_out) for n in doc_ids
    )
    assert held_out and all(-math.inf < row["score"] < 0 for row in rows)
