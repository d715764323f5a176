"""Shared operator utilities: input columns, word splitting and size-limited text batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.llm.ragged import RaggedArray

# Intermediate arrays can take up to 50x the memory of the input text, so Arrow batches are capped at this size.
BATCH_BYTES = 2 * 2**20
# Word-level operations need no per-character arrays, and larger batches have a lower ratio of distinct words.
WORD_BATCH_BYTES = 8 * 2**20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Token ids are stored as little-endian unsigned 32-bit integers in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that have the same ``doc_id`` but different text."""
    return F.xxhash64(coalesce_empty("text"))


def row_key() -> Column:
    """Build a null-safe composite join key from ``doc_id`` and ``text_hash``."""
    return F.struct("doc_id", "text_hash").alias("row_key")


def semi_join_documents(
    documents: DataFrame, keys: DataFrame, once: bool = True
) -> DataFrame:
    """Semi-join ``documents`` to ``keys`` on ``doc_id`` and ``text_hash``, deduplicating by key if ``once`` is set."""
    rows = documents.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        F.struct("*").alias("row"),
    )
    keyed = rows.select(row_key(), "row")
    keyed = keyed.dropDuplicates(["row_key"]) if once else keyed
    return keyed.join(
        keys.select(row_key()).hint("merge"), "row_key", "left_semi"
    ).select("row.*")


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of string or binary data. An oversized value gets its own slice."""
    offsets = RaggedArray.from_binary(values).offsets
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], max_bytes)
    )


def map_batches(
    column: Column,
    return_type: str,
    convert: Callable[[pa.Array], pa.Array],
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``convert`` to a non-null string or binary column in size-limited Arrow batches."""

    @F.arrow_udf(return_type)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            convert(batch[rows])
            for batch in batches
            for rows in slice_by_bytes(batch, max_bytes)
        )

    return convert_batches(column)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the batch vocabulary and each text's words as indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    return encoded.dictionary, words.filter(
        words.values != encoded.dictionary.index("").as_py()
    )


def lookup_vocabulary_indices(
    vocabulary: pa.Array, distinct_values: pa.Array
) -> np.ndarray:
    """Return each value's index in a large vocabulary, or -1. The hash table holds only the few ``distinct_values``."""
    value_indices = pc.index_in(vocabulary, distinct_values).fill_null(-1).to_numpy()
    matches = np.flatnonzero(value_indices >= 0)
    vocabulary_indices = np.full(len(distinct_values), -1)
    vocabulary_indices[value_indices[matches]] = matches
    return vocabulary_indices
