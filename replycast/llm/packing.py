"""Pack tokenized documents into as few fixed-size training sequences as possible.

Spark builds a histogram of piece lengths and assigns row numbers within each length. A corpus-wide packing plan is
computed from the histogram and maps row numbers to sequence positions; pieces are then broadcast-joined to that plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.llm.packing_plan import plan_packing
from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import split_batches_by_bytes, select_texts
from replycast.llm.tokenizing import broadcast_tokenizer
from replycast.operators.ordered import with_row_number
from replycast.sources.storage import checkpointed
from replycast.sources.tables import collect_at_most, create_local_dataframe

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLAN_SCHEMA = "length long, first_sequence long, sequences long, per_sequence long, offset long, first_place long"


def tokenize_and_split(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the binary ``ids``. A null or empty text yields one piece
    containing only ``end_id``. Duplicate rows each produce their own pieces.
    """
    tokenize = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids = tokenize(batch["text"]).followed_by(end_id)
            piece_counts = -(-ids.lengths // capacity)
            row_indices = np.repeat(np.arange(len(ids)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(piece_counts) - piece_counts)[row_indices]
            )
            stop = (
                ids.lengths[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            start = np.maximum(stop - capacity, 0)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
            }
            pieces = RaggedArray.from_lengths(ids.values, stop - start)
            yield pa.record_batch(
                columns | {"length": pieces.lengths, "ids": pieces.to_binary()}
            )

    return select_texts(documents_df).mapInArrow(split_into_pieces, PIECE_SCHEMA)


def pack_sequences(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned in order
    of ``doc_id`` and ``piece``, and rows that tie on both get distinct positions. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all other columns are preserved.
    """
    pieces_df = checkpointed(pieces_df.drop("sequence_id", "offset"))
    histogram = dict(
        collect_at_most(pieces_df.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    assigned_counts, plan = Counter(), []
    for placement in plan_packing(histogram, capacity):
        plan.append((*placement, assigned_counts[placement.length] + 1))
        assigned_counts[placement.length] += (
            placement.sequences * placement.per_sequence
        )

    numbered_df = with_row_number(
        pieces_df.select("length", F.struct("*").alias("row")),
        ["length"],
        ["row.doc_id", "row.piece"],
    )
    relative_index = F.col("place") - F.col("first_place")
    joined_df = numbered_df.join(
        F.broadcast(create_local_dataframe(pieces_df.sparkSession, plan, PLAN_SCHEMA)),
        "length",
    )
    return joined_df.filter(
        (relative_index >= 0)
        & (relative_index < F.col("sequences") * F.col("per_sequence"))
    ).select(
        "row.*",
        F.expr("first_sequence + (place - first_place) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("offset") + relative_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its binary ``ids`` and the pieces' start ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
