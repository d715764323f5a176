"""Cached tokenization that encodes each distinct word once per worker instead of once per occurrence.

Texts are split into segments at boundaries that no token can span. Most segments repeat, so only cache misses are
encoded, and each text's token IDs are assembled from those of its segments.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import TOKEN_ID_DTYPE, lookup_vocabulary_indices

CACHE_BYTES = 32 * 2**20
MAX_FILE_BYTES = 64 * 2**20
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Covers every boundary type that ``find_word_boundaries`` detects, plus the cases it must not split.
PROBE = (
    "It's so, isn't it?\nYes. In the café, 12 of them  said: \n\n no;\nÉté!  Done.\n"
)

SegmentEncoder = Callable[[list[str]], RaggedArray]


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file for broadcasting, so executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes.")
    return Path(path).read_bytes()


def cache_per_worker(spark: SparkSession, build: Callable[[], Callable]) -> Callable:
    """Return a function that is built lazily once per Python worker and reused, with its cache, across tasks."""
    # A plain broadcast pickles by reference, which would require this package to be installed on the executors.
    worker_state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def wrapper(*args):
        if "function" not in worker_state.value:
            worker_state.value["function"] = cloudpickle.loads(
                worker_state.value["build"]
            )()
        return worker_state.value["function"](*args)

    return wrapper


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], RaggedArray]:
    return cache_per_worker(spark, partial(BatchTokenizer, read_vocabulary(path)))


class SegmentCache:
    """Cache of token IDs by segment. When full, it evicts the newer half, which holds the rarer segments."""

    def __init__(self, encode: SegmentEncoder):
        self.encode = encode
        self.segments = self.ids = pa.array([], pa.binary())

    def tokenize(self, texts: RaggedArray, boundaries: np.ndarray) -> RaggedArray:
        """Return token IDs for UTF-8 encoded texts. ``boundaries`` is a mask of the bytes that may start a segment."""
        boundaries[texts.offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(boundaries)
        segments = (
            RaggedArray(texts.values, np.append(starts, len(boundaries)))
            .to_binary()
            .dictionary_encode()
        )
        token_ids = self.ids_of(segments.dictionary).take(segments.indices)
        return RaggedArray.from_binary(token_ids, TOKEN_ID_DTYPE).merged(
            np.searchsorted(starts, texts.offsets)
        )

    def ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        """Return the binary token IDs of each distinct segment, encoding and caching any misses."""
        while self.segments.nbytes + self.ids.nbytes > CACHE_BYTES:
            midpoint = len(self.segments) // 2
            self.segments, self.ids = self.segments[:midpoint], self.ids[:midpoint]
        indices = lookup_vocabulary_indices(self.segments, distinct_segments)
        cache_misses = distinct_segments.filter(indices < 0)
        if len(cache_misses):
            indices[indices < 0] = len(self.segments) + np.arange(len(cache_misses))
            new_ids = self.encode(
                cache_misses.cast(pa.string()).to_numpy(False).tolist()
            ).to_binary()
            self.segments, self.ids = pa.concat_arrays(
                [self.segments, cache_misses]
            ), pa.concat_arrays([self.ids, new_ids])
        return self.ids.take(indices)


class LatinWordPreTokenizer:
    """Fast path that pre-tokenizes Latin-letter words at a fraction of the ``tokenizers`` library's cost.

    The per-letter mapping comes from the tokenizer. The fast path is enabled only if a probe word containing every
    letter yields a single pre-token matching that mapping, and no added token could occur within such a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.library = tokenizer
        self.letters = {
            ord(letter): "".join(self.pre_tokens(letter)) for letter in LATIN_LETTERS
        }
        self.letters[ord(" ")] = "".join(self.pre_tokens(" a")).removesuffix(
            self.letters[ord("a")]
        )
        self.is_plain = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        probes = [prefix + LATIN_LETTERS * 2 for prefix in ("", " ")]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            self.pre_tokens(word) != [self.spelling(word)] for word in probes
        ) or any(map(self.is_plain, added_tokens)):
            self.is_plain = lambda segment: False

    def spelling(self, segment: str) -> str | None:
        """Return the segment's single pre-token, or None if the fast path does not apply."""
        return segment.translate(self.letters) if self.is_plain(segment) else None

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize and pre-tokenize arbitrary text with the underlying tokenizer."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


class BatchTokenizer:
    """Encodes texts using a ``tokenizers`` JSON definition, without added special tokens, truncation or padding.

    If a probe text shows that tokens can span word boundaries, whole texts are encoded instead of segments.
    Pass ``encode`` to override the tokenizer's own model.
    """

    def __init__(self, tokenizer_json: bytes, encode: SegmentEncoder | None = None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.words = LatinWordPreTokenizer(self.library)
        self.cache = SegmentCache(encode or self._encode)
        probe = RaggedArray.from_binary(pa.array([PROBE]))
        segmented_ids = SegmentCache(self._encode).tokenize(
            probe, find_word_boundaries(probe.values)
        )
        self.keeps_words_apart = np.array_equal(
            segmented_ids.values, self._encode([PROBE]).values
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        boundaries = (
            find_word_boundaries(utf8.values)
            if self.keeps_words_apart
            else np.zeros(len(utf8.values), bool)
        )
        return self.cache.tokenize(utf8, boundaries)

    def _encode(self, segments: list[str]) -> RaggedArray:
        pre_tokenize = self.words.spelling
        tokenize_word = self.library.model.tokenize
        token_ids = [
            (
                [token.id for token in tokenize_word(word)]
                if (word := pre_tokenize(segment))
                else self.library.encode(segment, add_special_tokens=False).ids
            )
            for segment in segments
        ]
        return RaggedArray.from_lists(token_ids, TOKEN_ID_DTYPE)


def find_word_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Flag whitespace after a visible character, a period or comma after a letter, and text after a single newline."""
    # Two-byte characters from U+00C0 onward are never whitespace; up to U+00FF they are letters, except × and ÷.
    is_lead_byte = (utf8 >= 0xC3) & (utf8 <= 0xDF)
    is_visible = (
        (utf8 > 0x20) & (utf8 < 0x7F) | is_lead_byte | _shift_mask_right(is_lead_byte)
    )
    case_folded = utf8 | 0x20
    is_letter = (case_folded >= ord("a")) & (
        case_folded <= ord("z")
    ) | _shift_mask_right(utf8 == 0xC3) & (case_folded != 0xB7)
    newline_boundary = (utf8 == ord("\n")) & _shift_mask_right(is_visible)
    space_boundary = (utf8 == ord(" ")) & _shift_mask_right(is_visible)
    punctuation_boundary = (
        (utf8 == ord(".")) | (utf8 == ord(","))
    ) & _shift_mask_right(is_letter)
    return (
        space_boundary
        | newline_boundary
        | punctuation_boundary
        | is_visible & _shift_mask_right(newline_boundary)
    )


def _shift_mask_right(marks: np.ndarray) -> np.ndarray:
    """Shift a boolean mask right by one position, padding with False."""
    return np.concatenate([[False], marks])[:-1]
