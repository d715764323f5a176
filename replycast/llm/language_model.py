"""Distributed training of the attention network on a full corpus, and text scoring with the trained model.

Training texts are hash-partitioned into shards with a target token count, and every shard is used. In each round,
tasks start from the current weights, run optimiser steps on one shard each, and the resulting weights are averaged.
Each round has four times as many shards as the previous one, so the number of rounds is logarithmic in corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from replycast.functions.numbers import as_column
from replycast.llm.attention import NetworkConfig, AttentionNetwork
from replycast.llm.ragged import RaggedArray
from replycast.llm.sentence_pieces import SentencePieceModel
from replycast.llm.texts import (
    WORD_BATCH_BYTES,
    slice_by_bytes,
    map_batches,
    coalesce_empty,
    split_batches_by_bytes,
    split_words,
)
from replycast.llm.tokenizing import SegmentCache, cache_per_worker, read_vocabulary

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first shard gets ``warm_up_passes`` epochs, since all later rounds build on it."""

    shard_tokens: int = 2_000_000
    round_growth: int = 4
    steps_per_pass: int = 250
    warm_up_passes: int = 3
    learning_rate: float = 0.04
    seed: int = 42


class SubwordTokenizer:
    """SentencePiece tokenizer with byte fallback. Token ids use the smallest dtype that fits the vocabulary."""

    def __init__(self, spark: SparkSession, model_path: str):
        model = read_vocabulary(model_path)
        self.size = len(SentencePieceProcessor(model_proto=model))
        self.dtype = np.min_scalar_type(self.size - 1)
        self._encode = cache_per_worker(spark, partial(WordEncoder, model, self.dtype))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as binary token ids followed by the EOS id. A null text yields only the EOS id.

        The text is split into words and ASCII-lowercased, so that scores are comparable with a word-level model's.
        """
        return map_batches(
            coalesce_empty(text), "binary", self._encode, WORD_BATCH_BYTES
        )

    def counts(self, encoded_df: DataFrame) -> np.ndarray:
        """Count the occurrences of each token id in the ``ids`` column."""

        def count_partition_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.size, np.int64)
            for batch in split_batches_by_bytes(batches, "ids"):
                counts += np.bincount(
                    RaggedArray.from_binary(batch["ids"], self.dtype).values,
                    minlength=self.size,
                )
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partition_counts_df = encoded_df.select("ids").mapInArrow(
            count_partition_tokens, "id long, n long"
        )
        ids, totals = partition_counts_df.groupBy("id").sum("n").toArrow().columns
        counts = np.zeros(self.size, np.int64)
        counts[ids.to_numpy()] = totals.to_numpy()
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. ``symbol_of`` maps token ids to symbols; unseen ids share the last symbol's probability equally."""

    network: AttentionNetwork
    weights: np.ndarray
    symbol_of: np.ndarray
    id_type: np.dtype

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        tokenizer: SubwordTokenizer,
        network_config: NetworkConfig = NetworkConfig(),
        schedule: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on all tokens of rows with ``doc_id`` and ``ids``. Partitioning and row order do not affect the result.

        Duplicate rows each count. Empty input gives a uniform distribution over token ids.
        """
        counts = tokenizer.counts(encoded_df)
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.full(tokenizer.size, len(seen_ids), np.int32)
        id_to_symbol[seen_ids] = np.arange(len(seen_ids))
        network = AttentionNetwork(np.append(counts[seen_ids], 1), network_config)
        model = cls(
            network,
            network.initial_weights(schedule.seed),
            id_to_symbol,
            tokenizer.dtype,
        )

        n_shards = math.ceil(counts.sum() / schedule.shard_tokens)
        start = 0
        round_size = 1
        while start < n_shards:
            sharded_df = encoded_df.select(
                "ids",
                F.pmod(F.xxhash64("doc_id", "ids"), F.lit(n_shards)).alias("shard"),
            )
            # Merge a remainder smaller than this round into it, so that the final average is not over just a few shards.
            end = start + round_size if start + 2 * round_size <= n_shards else n_shards
            weights = _train_round(
                sharded_df.filter(F.col("shard").between(start, end - 1)),
                model,
                schedule,
            )
            model = cls(network, weights, id_to_symbol, tokenizer.dtype)
            start = end
            round_size = round_size * schedule.round_growth
        return model

    def score(self, spark: SparkSession, ids: Column | str) -> Column:
        """Return the log10 probability of a text's token ids. Each token is scored once, regardless of text length."""
        return map_batches(
            as_column(ids), "double", cache_per_worker(spark, lambda: self.log10)
        )

    def symbols(self, ids: pa.Array) -> RaggedArray:
        token_ids = RaggedArray.from_binary(ids, self.id_type)
        return token_ids.with_values(self.symbol_of.take(token_ids.values))

    def log10(self, ids: pa.Array) -> pa.Array:
        symbols = self.symbols(ids)
        unseen_symbol = self.network.boundary - 1
        n_unseen_ids = max(np.count_nonzero(self.symbol_of == unseen_symbol), 1)
        unseen_correction = symbols.with_values(
            symbols.values == unseen_symbol
        ).sums() * -math.log10(n_unseen_ids)
        return pa.array(
            self.network.log_probabilities(self.weights, symbols) * math.log10(2)
            + unseen_correction
        )


class WordEncoder:
    """Encodes texts through a per-word cache, so that only new words are normalised and encoded.

    Falls back to normalising the full text when a subword piece could span a word boundary.
    """

    def __init__(self, model: bytes, dtype: np.dtype):
        self.pieces = SentencePieceModel(model)
        self.dtype = dtype
        processor = self.pieces.library
        self.words = SegmentCache(
            lambda words: RaggedArray.from_lists(
                processor.encode(words, num_threads=1), dtype
            )
        )
        self.segments = SegmentCache(self.pieces.library_ids)
        self.starts_with_space = (
            processor.normalize("a b") == f"{SPACE_MARKER}a{SPACE_MARKER}b"
        )
        chars_before_space = {SPACE_MARKER} | {
            part[-1]
            for piece in self.pieces.ids
            for part in piece.split(SPACE_MARKER)[:-1]
            if part
        }
        self.may_join_next = np.zeros(len(processor), bool)
        self.may_join_next[
            [
                token_id
                for piece, token_id in self.pieces.ids.items()
                if piece[-1] in chars_before_space
            ]
        ] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.ascii_lower(texts.cast(pa.string()))
        if not self.starts_with_space:
            return self._whole(texts)
        vocabulary, words = split_words(texts)
        encoded_words = self.words.ids_of(vocabulary.cast(pa.binary()))
        encoded = self._ended(
            RaggedArray.from_binary(
                encoded_words.take(words.values), self.dtype
            ).merged(words.offsets)
        )

        ids = RaggedArray.from_binary(encoded_words, self.dtype)
        has_tokens = ids.lengths > 0
        may_span_boundary = (
            pc.ends_with(vocabulary, SPACE_MARKER).to_numpy(False) | ~has_tokens
        )
        may_span_boundary[has_tokens] |= self.may_join_next[
            ids.values[ids.offsets[1:][has_tokens] - 1]
        ]
        if not may_span_boundary.any():
            return encoded
        needs_fallback = pa.array(
            words.with_values(may_span_boundary.take(words.values)).sums() > 0
        )
        return pc.replace_with_mask(
            encoded, needs_fallback, self._whole(texts.filter(needs_fallback))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        texts = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)), " "
        )
        chunks = [
            self.segments.tokenize(*self.pieces.segmented(texts[row_slice]))
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(map(self._ended, chunks), pa.binary()).combine_chunks()

    def _ended(self, ids: RaggedArray) -> pa.Array:
        ids = ids.with_values(ids.values.astype(self.dtype, copy=False))
        return ids.followed_by(self.pieces.library.eos_id()).to_binary()


def _train_round(
    sharded_df: DataFrame, model: LanguageModel, schedule: TrainingConfig
) -> np.ndarray:
    """Train on each shard and return the token-weighted average of the weights, summed with ``treeAggregate``."""
    train = cache_per_worker(
        sharded_df.sparkSession, lambda: partial(_train_shard, model, schedule)
    )

    def scale_by_token_count(row: Row) -> np.ndarray:
        return (
            np.append(np.frombuffer(row.weights, np.float32), 1).astype(np.float64)
            * row.tokens
        )

    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: train(shard), "weights binary, tokens long"
    )
    sums = shard_weights_df.rdd.map(scale_by_token_count).treeAggregate(
        0, add, add, depth=3
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if np.ndim(sums) else model.weights


def _train_shard(
    model: LanguageModel, schedule: TrainingConfig, shard: pa.Table
) -> pa.Table:
    shard_id = shard["shard"][0].as_py()
    symbols = model.symbols(shard["ids"].combine_chunks().sort())
    windows = model.network.windows(symbols).values
    rng = np.random.default_rng([schedule.seed, shard_id])
    n_epochs, peak_lr = (
        (1, schedule.learning_rate / 2)
        if shard_id
        else (schedule.warm_up_passes, schedule.learning_rate)
    )
    n_steps = min(schedule.steps_per_pass, len(windows))
    batches = [
        batch
        for _ in range(n_epochs)
        for batch in np.array_split(rng.permutation(len(windows)), n_steps)
    ]
    learning_rates = np.linspace(peak_lr, peak_lr / 10, len(batches)).tolist()
    weights = model.network.train(
        model.weights,
        zip((windows[batch] for batch in batches), learning_rates, strict=True),
    )
    return pa.table({"weights": [weights.tobytes()], "tokens": [len(symbols.values)]})
