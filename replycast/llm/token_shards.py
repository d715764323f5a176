"""Sharded token ID storage: one compressed file per shard, with a wavelet matrix serving as both data and index.

Each shard is a single-row Parquet file, so it works with Spark's commit protocol and any file system Spark supports.
The row contains the shard number, document IDs and lengths, alphabet, and packed bit planes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import (
    TOKEN_ID_DTYPE,
    split_batches_by_bytes,
    text_hash,
    select_texts,
)
from replycast.llm.tokenizing import broadcast_tokenizer
from replycast.llm.wavelet import BitPlane, WaveletMatrix
from replycast.operators.joins import broadcast_if_small
from replycast.operators.ordered import with_running_totals

SHARD_TOKENS = 2**22
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet array<long>, planes array<binary>"


class Shard(NamedTuple):
    """Complete documents sorted by ``doc_id``. Shard numbers increase in the same order but are not consecutive."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_batch(self) -> pa.RecordBatch:
        arrays = {
            "doc_ids": self.doc_ids,
            "lengths": np.diff(self.offsets),
            "alphabet": self.tokens.alphabet.astype(np.int64),
            "planes": pa.array([plane.packed for plane in self.tokens.planes]),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.record_batch(
            {"shard": [self.number], "n_tokens": [len(self.tokens)]} | columns
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Shard":
        planes = [
            BitPlane(packed, row["n_tokens"].as_py())
            for packed in row["planes"].as_py()
        ]
        tokens = WaveletMatrix(
            row["alphabet"].values.to_numpy().astype(TOKEN_ID_DTYPE), planes
        )
        offsets = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
        return cls(row["shard"].as_py(), row["doc_ids"].values, offsets, tokens)


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each row, append ``end_id``, and write the token IDs to a new directory in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split. Null or
    empty text produces only ``end_id``. Rows with duplicate ``doc_id`` values are all written, ordered by text hash,
    and rows with a null ``doc_id`` sort last. Empty input produces a directory with no shards.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    tokenize = broadcast_tokenizer(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], tokenize(batch["text"]).followed_by(end_id))
            for batch in split_batches_by_bytes(batches)
        )
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, (doc_ids, token_ids) in enumerate(
            _group_into_shards(encoded, shard_tokens), start=first_shard_id
        ):
            yield Shard(
                shard_id,
                doc_ids,
                token_ids.offsets,
                WaveletMatrix.build(token_ids.values),
            ).to_batch()

    sort_keys = [F.asc_nulls_last("doc_id"), text_hash()]
    sorted_df = texts.repartitionByRange(
        max(texts.rdd.getNumPartitions(), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    writer = sorted_df.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    writer.option("maxRecordsPerFile", 1).parquet(output_dir, compression="zstd")
    return TokenShards(spark, output_dir)


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of token shards. Token positions are zero-based and global across shards."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Decode all documents, returning ``doc_id``, ``start`` position, ``n_tokens`` and binary ``ids`` for each."""

        def decode_shard(shard: Shard, row: pa.StructScalar) -> dict:
            token_ids = RaggedArray(shard.tokens.decode(), shard.offsets)
            doc_starts = row["shard_start"].as_py() + shard.offsets[:-1]
            return {
                "doc_id": shard.doc_ids,
                "start": doc_starts,
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }

        return _map_shards(
            self._placed(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[start, stop)`` without decoding entire shards."""

        def read_range(shard: Shard, row: pa.StructScalar) -> dict:
            shard_start = row["shard_start"].as_py()
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + len(shard.tokens))
            )
            return {
                "position": positions,
                "token_id": shard.tokens.access(positions - shard_start).astype(
                    np.int64
                ),
            }

        overlaps_range = (F.col("shard_start") < stop) & (
            F.col("shard_start") + F.col("n_tokens") > start
        )
        return _map_shards(
            self._placed().filter(overlaps_range),
            read_range,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the count ``n`` of each requested ``token_id`` found, using two rank queries per plane and shard."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: pa.StructScalar) -> dict:
            return {
                "token_id": distinct_ids,
                "n": [shard.tokens.count(token_id) for token_id in distinct_ids],
            }

        matching_shards = self._files().filter(
            F.arrays_overlap("alphabet", F.lit(distinct_ids).cast("array<long>"))
        )
        shard_counts = _map_shards(
            matching_shards, count_tokens, "token_id long, n long"
        ).filter(F.col("n") > 0)
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``doc_id`` and in-document ``offset`` of each occurrence of a token, using wavelet select."""

        def locate_token(shard: Shard, _: pa.StructScalar) -> dict:
            positions = shard.tokens.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        matching_shards = self._files().filter(F.array_contains("alphabet", token_id))
        return _map_shards(matching_shards, locate_token, "doc_id long, offset long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)

    def _placed(self) -> DataFrame:
        """Return the shards with ``shard_start``, the total token count of all preceding shards."""
        running_totals = with_running_totals(
            self._files().select("shard", "n_tokens"), [], ["shard"], ["n_tokens"]
        )
        shard_starts = running_totals.select(
            "shard",
            (F.col("running_n_tokens") - F.col("n_tokens")).alias("shard_start"),
        )
        return self._files().join(broadcast_if_small(shard_starts), "shard")


def _group_into_shards(
    encoded: Iterable[tuple[pa.Array, RaggedArray]], shard_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Regroup document batches into shards, closing each once it reaches ``shard_tokens``. The last may be smaller."""
    doc_ids = []
    chunks = []
    remaining_tokens = shard_tokens
    for batch_doc_ids, token_ids in encoded:
        start = 0
        while start < len(token_ids):
            stop = min(
                int(
                    np.searchsorted(
                        token_ids.offsets, token_ids.offsets[start] + remaining_tokens
                    )
                ),
                len(token_ids),
            )
            doc_ids.append(batch_doc_ids.take(np.arange(start, stop)))
            chunks.append(token_ids.slice(start, stop))
            remaining_tokens = remaining_tokens - len(chunks[-1].values)
            start = stop
            if remaining_tokens <= 0:
                shard = pa.concat_arrays(doc_ids), RaggedArray.stacked(chunks)
                doc_ids = []
                chunks = []
                remaining_tokens = shard_tokens
                yield shard
    if chunks:
        yield pa.concat_arrays(doc_ids), RaggedArray.stacked(chunks)


def _map_shards(
    shards_df: DataFrame, func: Callable[[Shard, pa.StructScalar], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(Shard.from_row(row), row))
                for row in batch.to_struct_array()
            )

    return shards_df.mapInArrow(process_batches, schema)
