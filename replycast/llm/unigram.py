"""Word unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent words are
broadcast. These cover most tokens and all hot keys; the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import (
    WORD_BATCH_BYTES,
    map_batches,
    lookup_vocabulary_indices,
    split_batches_by_bytes,
    split_words,
    text_hash,
    select_texts,
)
from replycast.sources.storage import stored

# Words never contain spaces, so this token cannot collide with one.
END = " "
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 40
LOOKUP_SCHEMA = "n_tokens long, n_known long, log_counts double, unlisted array<string>"


def count_words(documents: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word`` after ASCII lowercasing. Each row also contributes one ``END`` token."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, max_bytes=WORD_BATCH_BYTES):
            vocabulary, tokens = _tokenize(batch["text"])
            counts = np.bincount(tokens.values, minlength=len(vocabulary))
            yield pa.record_batch({"word": vocabulary, "n": counts}).filter(counts > 0)

    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_batch_words, "word string, n long")
    )
    return stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def compute_unigram_scores(
    documents: DataFrame,
    word_counts: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score each distinct (``doc_id``, ``text_hash``) as the sum of log10((count + 1) / (tokens + words + 1)).

    Returns ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. Null or empty text has only the end token.
    """
    train_tokens, vocab_size = word_counts.agg(
        coalesce_zero(F.sum("n")), F.count("*")
    ).first()
    frequent_words = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_counts, max_broadcast_words)
    )
    lookup_result = map_batches(
        F.col("text"),
        LOOKUP_SCHEMA,
        lambda texts: _lookup_word_counts(texts, frequent_words.value),
        WORD_BATCH_BYTES,
    )
    doc_stats = select_texts(documents).select(
        "doc_id", text_hash().alias("text_hash"), lookup_result.alias("found")
    )
    partial_sums = F.struct(
        "found.n_tokens", "found.n_known", "found.log_counts"
    ).alias("own")
    words = doc_stats.select(
        "doc_id",
        "text_hash",
        partial_sums,
        F.posexplode_outer("found.unlisted").alias("place", "word"),
    )
    # Keep partial sums only on each input row's first exploded word, so their count gives the number of row copies.
    words = words.withColumn(
        "own", F.when(coalesce_zero("place") == 0, F.col("own"))
    ).join(word_counts, "word", "left")
    n_copies = F.count("own")
    n_tokens = F.max("own.n_tokens")
    log_counts = (
        F.max("own.log_counts")
        + coalesce_zero(F.sum(F.log10(F.col("n") + 1))) / n_copies
    )
    return words.groupBy("doc_id", "text_hash").agg(
        n_tokens.alias("n_tokens"),
        (F.max("own.n_known") + (F.count("n") / n_copies).cast("long")).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return pa.concat_arrays(
        [vocabulary.cast(pa.string()), pa.array([END])]
    ), words.followed_by(len(vocabulary))


def _collect_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short words, taking whole log-frequency buckets while they fit within ``limit``."""
    short_words = word_counts.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    frequency_bucket = F.floor(4 * F.log2("n"))
    min_bucket, cumulative_size = math.inf, 0
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + size) <= limit:
            min_bucket = bucket
    return short_words.filter(frequency_bucket >= min_bucket).toArrow()


def _lookup_word_counts(texts: pa.Array, frequent_words: pa.Table) -> pa.Array:
    vocabulary, tokens = _tokenize(texts)
    counts = np.append(frequent_words["n"].to_numpy(), 0)[
        lookup_vocabulary_indices(frequent_words["word"], vocabulary)
    ]
    log_counts = np.log10(counts + 1).take(tokens.values)
    unmatched = tokens.filter(log_counts == 0)
    fields = {
        "n_tokens": tokens.lengths,
        "n_known": tokens.lengths - unmatched.lengths,
        "log_counts": tokens.with_values(log_counts).sums(np.float64),
        "unlisted": pa.ListArray.from_arrays(
            unmatched.offsets.astype(np.int32), vocabulary.take(unmatched.values)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
