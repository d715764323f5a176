"""Encoding and decoding with a SentencePiece BPE model.

Adjacent symbol pairs that form a vocabulary piece are held in a priority queue. The highest-scoring pair is merged
first, with ties going to the leftmost, and the new adjacent pairs are enqueued. No merge can span two characters that
are never adjacent in any piece, so texts are split there and each worker encodes each distinct segment only once.
"""

import sys
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import TOKEN_ID_DTYPE, map_batches, select_texts
from replycast.llm.tokenizing import SegmentCache, cache_per_worker, read_vocabulary

PRIVATE_USE_AREA_START = 0xE000
SEGMENTS_PER_CALL = 32


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, its token ``ids`` without BOS or EOS, and the text ``decoded`` from those ids.

    The model must be BPE with byte fallback. In each Arrow batch, newly encoded segments are validated against the
    SentencePiece library, and any mismatch fails the job. Null or empty text produces no ids and decodes to an empty
    string. Long texts are not truncated, and duplicate rows are preserved.
    """
    model_proto = read_vocabulary(model_path)

    def build_converter():
        model = SentencePieceModel(model_proto)
        cache = SegmentCache(model.checked_agenda_ids)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = cache.tokenize(*model.segmented(texts))
            ids = ids.with_values(ids.values.astype(np.int32))
            return pa.StructArray.from_arrays(
                [ids.to_lists(), model.decode(ids)], ["ids", "decoded"]
            )

        return round_trip_batch

    result = map_batches(
        F.col("text"),
        "ids array<int>, decoded string",
        cache_per_worker(documents.sparkSession, build_converter),
    )
    return (
        select_texts(documents)
        .select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
    )


class SentencePieceModel:
    """BPE encoder and decoder built from a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        processor = self.library = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        self.costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("The SentencePiece model must have byte fallback.")

        alphabet = sorted(set("".join(self.ids)))
        self.separator = next(
            chr(code)
            for code in range(PRIVATE_USE_AREA_START, 2**20)
            if chr(code) not in alphabet
        )
        # Character ids start at 1; id 0 is reserved for characters that do not occur in any piece.
        self.numbers = np.zeros(sys.maxunicode + 1, np.int32)
        self.numbers[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        self.never_joined = np.ones(self.width**2, bool)
        pairs = self._adjacent_pairs(self.separator.join(self.ids))
        self.never_joined[pairs[(pairs >= self.width) & (pairs % self.width > 0)]] = (
            False
        )

    def segmented(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the normalised texts as UTF-8 and a mask of the bytes that start a new segment."""
        normalised = [self.library.normalize(text) for text in texts.to_numpy(False)]
        utf8 = RaggedArray.from_binary(pa.array(normalised, pa.large_string()))
        character_starts = np.flatnonzero(utf8.values & 0xC0 != 0x80)
        is_boundary = np.zeros(len(utf8.values), bool)
        is_boundary[character_starts[1:]] = self.never_joined.take(
            self._adjacent_pairs("".join(normalised))
        )
        return utf8, is_boundary

    def agenda_ids(self, segment: str) -> list[int]:
        """Encode normalised text using a priority queue. Out-of-vocabulary symbols fall back to one id per byte."""
        costs, size = self.costs, len(segment)
        # Linked list indexed by symbol start: ``ends`` is the symbol's end, ``prev_starts`` its predecessor's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (costs[pair], left, left + 1, left + 2)
            for left in range(size - 1)
            if (pair := segment[left : left + 2]) in costs
        ]
        heapify(heap)
        while heap:
            _, left, middle, end = heappop(heap)
            if ends[left] != middle or ends[middle] != end:
                continue
            ends[left], ends[middle], prev_starts[end] = end, None, left
            if left and (pair := segment[prev_starts[left] : end]) in costs:
                heappush(heap, (costs[pair], prev_starts[left], left, end))
            if end < size and (pair := segment[left : ends[end]]) in costs:
                heappush(heap, (costs[pair], left, end, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = segment[start : ends[start]], ends[start]
            if symbol in costs:
                ids.append(self.ids[symbol])
            else:
                ids += [self.byte_ids[byte] for byte in symbol.encode()]
        return ids

    def library_ids(self, segments: list[str]) -> RaggedArray:
        """Encode segments with the SentencePiece library, wrapping each in separators to avoid a leading space."""
        sep_ids = [self.byte_ids[byte] for byte in self.separator.encode()]
        inputs = ["" if segment == self.separator else segment for segment in segments]
        batches = [
            inputs[start : start + SEGMENTS_PER_CALL]
            for start in range(0, len(inputs), SEGMENTS_PER_CALL)
        ]
        encoded = self.library.encode(
            [self.separator.join(["", *batch, ""]) for batch in batches], num_threads=1
        )
        ids = RaggedArray.from_lists(encoded, TOKEN_ID_DTYPE).values
        sep_pos = np.flatnonzero(
            (
                np.lib.stride_tricks.sliding_window_view(ids, len(sep_ids)) == sep_ids
            ).all(axis=1)
        )
        # Span 2k is the k-th separator and span 2k + 1 holds the ids after it. Each batch ends with an extra separator.
        spans = RaggedArray(
            ids[sep_pos[0] :],
            np.column_stack([sep_pos, sep_pos + len(sep_ids)]).ravel() - sep_pos[0],
        )
        indices = np.arange(len(inputs))
        return spans.take(
            2 * (indices + indices // SEGMENTS_PER_CALL)
            + np.fromiter(map(bool, inputs), bool)
        )

    def checked_agenda_ids(self, segments: list[str]) -> RaggedArray:
        actual = RaggedArray.from_lists(
            list(map(self.agenda_ids, segments)), TOKEN_ID_DTYPE
        )
        expected = self.library_ids(segments)
        if actual.to_binary() != expected.to_binary():
            mismatch = next(
                text
                for text, *pair in zip(segments, actual, expected, strict=True)
                if not np.array_equal(*pair)
            )
            raise ValueError(
                f"The library encodes {mismatch[:50]!r} differently. Is this a plain BPE model?"
            )
        return actual

    def decode(self, ids: RaggedArray) -> pa.Array:
        return pa.array(
            [self.library.decode(row.tolist()) if len(row) else "" for row in ids],
            pa.string(),
        )

    def _adjacent_pairs(self, text: str) -> np.ndarray:
        char_ids = self.numbers.take(np.frombuffer(text.encode("utf-32-le"), "<i4"))
        return char_ids[:-1] * self.width + char_ids[1:]
