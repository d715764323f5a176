"""Exact text deduplication using chunk manifests: the ordered IDs of each text's content-defined chunks.

Text is shuffled only once, as distinct chunks, to verify that each ID maps to exactly one chunk. All later stages
shuffle manifests (the ``recipe`` column), which are about 1% of the size.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import (
    semi_join_documents,
    split_batches_by_bytes,
    text_hash,
    select_texts,
)
from replycast.operators.joins import broadcast_if_small
from replycast.sources.storage import checkpointed

WINDOW_BYTES = 32
MIN_CHUNK_BYTES = 256
MEAN_GAP_BYTES = 2048
MAX_CHUNK_BYTES = 16384
CHUNK_SCHEMA = (
    "doc_id long, text_hash long, text_sha256 string, position int, chunk binary"
)
ROW_KEY = ("doc_id", "text_hash", "text_sha256")


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Group rows with identical text after ASCII lowercasing, and mark each group's largest ``doc_id`` as kept.

    For every input row, returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of the
    lowercased text, and the ``text_hash`` of the original. Null and empty texts form one group. Exactly one row per
    group is kept, even if the largest ``doc_id`` is duplicated, and a null ``doc_id`` sorts first. Texts are compared
    in full regardless of length, and the result stays exact even with a small ``fingerprint_bits``.
    """
    chunks = (
        select_texts(documents)
        .withColumn("text_hash", text_hash())
        .mapInArrow(_chunk_batches, CHUNK_SCHEMA)
    )
    chunks = chunks.withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
    )
    manifests = checkpointed(_build_chunk_manifests(chunks))
    sort_key = F.struct("doc_id", "text_hash")
    groups = manifests.groupBy("recipe").agg(
        F.max(sort_key).alias("keeper"), F.sum("copies").alias("group_size")
    )
    # Checkpointing the groups forces a new shuffle for the join, so Spark can split a skewed group across tasks.
    joined = manifests.join(checkpointed(groups).hint("merge"), "recipe")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((sort_key == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all original columns."""
    return semi_join_documents(
        documents, find_exact_duplicates(documents).filter("kept")
    )


def chunk_ends(texts: RaggedArray) -> RaggedArray:
    """Return each text's chunk end offsets, relative to the batch. An empty text has one empty chunk."""
    candidates = (
        np.flatnonzero(_compute_gear_hashes(texts.values) < 2**32 // MEAN_GAP_BYTES) + 1
    )
    cuts_by_text = RaggedArray(
        candidates, np.searchsorted(candidates, texts.offsets, "right")
    )
    all_ends = []
    for start, stop, cuts in zip(
        texts.offsets[:-1].tolist(),
        texts.offsets[1:].tolist(),
        cuts_by_text,
        strict=True,
    ):
        # The minimum chunk size exceeds the hash window, so the previous text cannot affect these chunk boundaries.
        ends = [start]
        for candidate in [*cuts[cuts < stop].tolist(), stop]:
            ends += range(ends[-1] + MAX_CHUNK_BYTES, candidate, MAX_CHUNK_BYTES)
            if candidate - ends[-1] >= MIN_CHUNK_BYTES or candidate == stop:
                ends.append(candidate)
        all_ends.append(ends[1:])
    return RaggedArray.from_lists(all_ends, np.int64)


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling Gear hash of the window ending at each byte by repeatedly doubling the window width."""
    gear_table = np.frombuffer(hashlib.shake_128(b"gear").digest(256 * 4), "<u4")
    hashes, width = gear_table.take(data), 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        texts = RaggedArray.from_binary(pc.ascii_lower(batch["text"]))
        ends = chunk_ends(texts)
        row_indices = ends.owners()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "text_sha256": pa.array(
                    [hashlib.sha256(text).hexdigest() for text in texts]
                ).take(row_indices),
                "position": (
                    np.arange(len(row_indices)) - ends.offsets[row_indices]
                ).astype(np.int32),
                "chunk": RaggedArray(
                    texts.values, np.concatenate([[0], ends.values])
                ).to_binary(),
            }
        )


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return the chunk manifest (``recipe``) and occurrence count (``copies``) of each distinct row.

    A chunk ID consists of its fingerprint and its ``variant``, the index among the distinct chunks sharing that
    fingerprint. The variant is 0 unless fingerprints collide, so only collisions need to be joined back to the chunks.
    """
    contents = chunks.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("chunk")).alias("contents")
    )
    variants = contents.filter(F.size("contents") > 1).select(
        "fingerprint", F.posexplode("contents")
    )
    collisions = variants.toDF("fingerprint", "variant", "chunk").filter(
        F.col("variant") > 0
    )
    with_ids = chunks.join(
        broadcast_if_small(collisions), ["fingerprint", "chunk"], "left"
    ).fillna({"variant": 0})
    return with_ids.groupBy(*ROW_KEY).agg(
        F.sort_array(
            F.collect_set(F.struct("position", "fingerprint", "variant"))
        ).alias("recipe"),
        F.count_if(F.col("position") == 0).alias("copies"),
    )
