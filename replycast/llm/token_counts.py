"""BPE token counting, with merges vectorised across all pre-tokens in a batch.

Pre-tokens are stored in a single ragged array of symbols. Each iteration merges all occurrences of the lowest-ranked
pair within each pre-token. A pre-token is finished when it has no mergeable pairs; its remaining symbols are its tokens.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import TOKEN_ID_DTYPE, map_batches, select_texts
from replycast.llm.tokenizing import (
    BatchTokenizer,
    LatinWordPreTokenizer,
    cache_per_worker,
    read_vocabulary,
)

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using the BPE model in a ``tokenizers`` JSON file.

    No special tokens are added, but one that appears literally in the text counts as a single token. Null or empty
    text has zero tokens. Long texts are not truncated, and duplicate rows are preserved.
    """
    config_json = read_vocabulary(tokenizer_path)
    _validate_tokenizer_options(json.loads(config_json))
    tokenize = cache_per_worker(
        documents.sparkSession,
        lambda: BatchTokenizer(config_json, BpeMerger(config_json).encode),
    )
    return select_texts(documents).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        map_batches(
            F.col("text"), "long", lambda texts: pa.array(tokenize(texts).lengths)
        ).alias("n_tokens"),
    )


class BpeMerger:
    """Vectorised BPE encoder. Only normalisation and pre-tokenization are delegated to the ``tokenizers`` library."""

    def __init__(self, config_json: bytes):
        config = json.loads(config_json)
        model = config["model"]
        self.words = LatinWordPreTokenizer(Tokenizer.from_buffer(config_json))
        self.vocabulary = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ids = [
            [self.vocabulary[symbol] for symbol in (left, right, left + right)]
            for left, right in pairs
        ]
        left, right, self.merged_symbol = np.array(ids, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)
        self.no_merge = len(pairs)
        rank_by_symbol = np.full(max(self.vocabulary.values()) + 1, -1)
        rank_by_symbol[self.merged_symbol] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_symbol[left], rank_by_symbol[right])
            > np.arange(len(pairs))
        ).any():
            raise ValueError(
                "A merge ranks before the merge that makes one of its parts."
            )

    def encode(self, segments: list[str]) -> RaggedArray:
        """Return the token ids of each segment."""
        pre_tokens, offsets = [], [0]
        for segment in segments:
            pre_tokens += self._pre_tokens(segment)
            offsets.append(len(pre_tokens))
        token_ids = self.merge(RaggedArray.from_lists(pre_tokens, np.int64)).merged(
            np.array(offsets)
        )
        return token_ids.with_values(token_ids.values.astype(TOKEN_ID_DTYPE))

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply all merges to non-empty sequences of symbols."""
        if not len(sequences):
            return sequences
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        active_rows = np.arange(len(sequences))
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, np.arange(len(symbols)))
        finished, finished_rows = [], []
        while len(active_rows):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_finished = min_ranks == self.no_merge
            keep_mask = np.repeat(~is_finished, lengths)
            finished.append(
                RaggedArray.from_lengths(symbols[~keep_mask], lengths[is_finished])
            )
            finished_rows.append(active_rows[is_finished])

            merge_pos = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[merge_pos], is_last[merge_pos] = (
                self.merged_symbol[ranks[merge_pos]],
                is_last[merge_pos + 1],
            )
            keep_mask[merge_pos + 1] = False
            lengths = lengths - np.bincount(
                np.searchsorted(starts, merge_pos, "right") - 1,
                minlength=len(active_rows),
            )

            keep_pos = np.flatnonzero(keep_mask)
            symbols = symbols[keep_pos]
            is_last = is_last[keep_pos]
            ranks = ranks[keep_pos]
            lengths = lengths[~is_finished]
            active_rows = active_rows[~is_finished]
            new_symbol_pos = np.searchsorted(keep_pos, merge_pos)
            changed_pos = np.concatenate(
                [new_symbol_pos[new_symbol_pos > 0] - 1, new_symbol_pos]
            )
            ranks[changed_pos] = self._ranks(symbols, is_last, changed_pos)
        return RaggedArray.stacked(finished).take(
            np.argsort(np.concatenate(finished_rows))
        )

    def _pre_tokens(self, segment: str) -> list[list[int]]:
        """Split a segment into pre-tokens with one symbol id per character, dropping out-of-vocabulary characters."""
        sequences, vocabulary = [], self.vocabulary
        for part in self.added_pattern.split(segment):
            if part in self.added:
                sequences.append([self.added[part]])
                continue
            latin_word = self.words.spelling(part)
            for word in [latin_word] if latin_word else self.words.pre_tokens(part):
                characters = (*word[:-1], word[-1:] + self.word_end)
                if symbols := [
                    vocabulary[character]
                    for character in characters
                    if character in vocabulary
                ]:
                    sequences.append(symbols)
        return sequences

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where((ranks < 0) | is_last[positions], self.no_merge, ranks)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs such as 'aaaa' by keeping every other pair, starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    if model.get("type") != "BPE" or not config["pre_tokenizer"]:
        raise ValueError("Counting needs a BPE model with a pre-tokenizer.")
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Counting does not support these tokenizer options: {', '.join(unsupported)}."
        )
