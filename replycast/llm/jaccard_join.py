"""Exact Jaccard similarity self-join on word shingles, grouping near-duplicate documents into connected components.

1. Count shingles across all documents. Each block of documents shuffles its counts as packed arrays and receives global
   counts only for the shingles that occur more than once.
2. Prune documents with too few shared shingles to match. For the rest, compute signatures once per distinct text.
3. Bucket the shingle sets by signature. Verify each set against its bucket's most typical member (the pivot), which
   connects a cluster of near-duplicates in linear time.
4. In buckets that still span several components, sample pivots from outside the largest one and verify them against all
   members that pass the size filter, using more pivots each round. Pairs within a component are never generated.
"""

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.llm.components import connected_components
from replycast.llm.ragged import RaggedArray
from replycast.llm.shingles import ShingleSimilarity
from replycast.llm.texts import (
    slice_by_bytes,
    semi_join_documents,
    text_hash,
    select_texts,
)
from replycast.sources.storage import checkpointed, stored

BLOCK_BYTES = 6 * 2**20
FIRST_PIVOTS = 64
PIVOT_GROWTH = 16
COUNT_SCHEMA = "block long, counter long, keys binary, counts binary"
ROW_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, "
    "indexed struct<text binary, typicality double, signature array<long>, reach array<long>>"
)


def find_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest ``doc_id``) for every row.

    ASCII letters are lowercased. A text shorter than the shingle size forms a single shingle; null or blank text has no
    shingles and never matches. ``component_size`` is the row count, and ``kept`` marks exactly one row per component,
    with the smallest ID. Rows sharing a ``doc_id`` are distinguished by ``text_hash`` and matched on text only. A null
    ``doc_id`` sorts last. Shingles are counted by 64-bit hash; matches are verified against the actual words.
    """
    rows = stored(
        _build_signature_index(select_texts(documents), similarity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    candidates = rows.filter(F.col("digest").isNotNull())
    indexed_rows = rows.filter(F.col("indexed.typicality").isNotNull())
    nodes = stored(indexed_rows.groupBy("digest").agg(F.min("row").alias("node")))
    sets = indexed_rows.select(
        F.col("row").alias("node"), F.col("n_shingles").alias("size"), "indexed.*"
    )
    labels = _compute_component_labels(
        stored(sets.join(nodes, "node", "left_semi")), similarity
    )

    row_columns = ("doc_id", "text_hash", "n_shingles", "row")
    members = stored(
        candidates.join(nodes.join(labels, "node"), "digest").select(
            *row_columns, "label"
        )
    )
    first_member = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "row")
    ).alias("first")
    groups = members.groupBy("label").agg(
        first_member, F.count("*").alias("component_size")
    )
    groups = groups.select(
        "label",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        "first.row",
    )
    with_components = members.join(
        checkpointed(groups.withColumnRenamed("row", "kept_row")), "label"
    )
    singletons = rows.filter(F.col("digest").isNull()).select(*row_columns)
    return with_components.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (F.coalesce("kept_row", "row") == F.col("row")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each component, with all original columns."""
    return semi_join_documents(
        documents, find_near_duplicates(documents, similarity).filter("kept")
    )


def _build_signature_index(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Compute each row's shingle count, its ``digest`` if it could match, and signatures once per block and digest."""
    n_bytes = texts.agg(coalesce_zero(F.sum(F.octet_length("text") + 64))).first()[0]
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_block():
        """Hash-partition the texts into blocks. Spark runs this shuffle once and reuses it for both passes."""
        hashed = texts.withColumn("text_hash", text_hash())
        with_block = hashed.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks))
        )
        return with_block.repartition("block").groupBy("block")

    local_counts = group_by_block().applyInArrow(
        lambda block: _count_block_shingles(block, similarity, n_blocks), COUNT_SCHEMA
    )
    global_counts = local_counts.groupBy("counter").applyInArrow(
        _merge_block_counts, COUNT_SCHEMA
    )
    cogrouped = group_by_block().cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, counts: _index_block(block, counts, similarity, n_blocks),
        ROW_SCHEMA,
    )


def _hash_block_shingles(block: pa.Table, similarity: ShingleSimilarity) -> RaggedArray:
    texts = block["text"].combine_chunks()
    return RaggedArray.stacked(
        [similarity.hashed_sets(texts[rows]) for rows in slice_by_bytes(texts)]
    )


def _compute_counter_addresses(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Map each shingle to a counter shard (high bits) and a key (low 32 bits). Collisions only inflate frequencies."""
    return shingles % np.uint64(n_counters << 32)


def _count_block_shingles(
    block: pa.Table, similarity: ShingleSimilarity, n_counters: int
) -> pa.Table:
    addresses, counts = np.unique(
        _compute_counter_addresses(
            _hash_block_shingles(block, similarity).values, n_counters
        ),
        return_counts=True,
    )
    counter_ids = (addresses >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(counter_ids, prepend=-1))
    keys = RaggedArray(addresses.astype(np.uint32), np.append(starts, len(addresses)))
    return _serialize_counts(
        np.full(len(keys), block["block"][0].as_py()), counter_ids[starts], keys, counts
    )


def _merge_block_counts(local: pa.Table) -> pa.Table:
    """Sum a counter shard's counts by key across blocks, and return the totals above 1 for each block's keys."""
    keys, counts = _deserialize_counts(local)
    _, key_indices = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    shared_keys = keys.filter(totals > 1)
    return _serialize_counts(
        local["block"], local["counter"], shared_keys, totals[totals > 1]
    ).filter(shared_keys.lengths > 0)


def _serialize_counts(
    block_ids, counter_ids, keys: RaggedArray, counts: np.ndarray
) -> pa.Table:
    packed = keys.with_values(np.minimum(counts, 2**32 - 1).astype(np.uint32))
    return pa.table(
        {
            "block": block_ids,
            "counter": counter_ids,
            "keys": keys.to_binary(),
            "counts": packed.to_binary(),
        }
    )


def _deserialize_counts(table: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    keys, counts = (
        RaggedArray.from_binary(table[name].combine_chunks(), np.uint32)
        for name in ("keys", "counts")
    )
    return keys, counts.values


def _lookup_frequencies(addresses: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    if not len(global_counts):
        return np.ones(len(addresses), np.uint32)
    global_counts = global_counts.sort_by("counter")
    keys, totals = _deserialize_counts(global_counts)
    sorted_addresses = (
        np.repeat(global_counts["counter"].to_numpy().astype(np.uint64), keys.lengths)
        << np.uint64(32)
        | keys.values
    )
    indices = np.minimum(
        np.searchsorted(sorted_addresses, addresses), len(sorted_addresses) - 1
    )
    return np.where(sorted_addresses[indices] == addresses, totals[indices], 1)


def _index_block(
    block: pa.Table,
    global_counts: pa.Table,
    similarity: ShingleSimilarity,
    n_counters: int,
) -> pa.Table:
    sets = _hash_block_shingles(block, similarity)
    frequencies = sets.with_values(
        _lookup_frequencies(
            _compute_counter_addresses(sets.values, n_counters), global_counts
        )
    )
    n_shared = sets.with_values(frequencies.values > 1).sums()
    digests = [None] * len(block)
    entries = [None] * len(block)
    seen = set()
    for row in np.flatnonzero(similarity.could_link(sets.lengths, n_shared)).tolist():
        text = b" ".join(block["text"][row].as_buffer().to_pybytes().lower().split())
        digests[row] = hashlib.blake2b(text, digest_size=16).digest()
        if digests[row] not in seen:
            seen.add(digests[row])
            entries[row] = (
                text,
                np.log(frequencies[row]).mean(),
                *similarity.signatures(sets[row], frequencies[row]),
            )
    int64_list = pa.list_(pa.int64())
    fields = {
        "text": pa.binary(),
        "typicality": pa.float64(),
        "signature": int64_list,
        "reach": int64_list,
    }
    columns = {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "n_shingles": sets.lengths,
    }
    index_columns = {
        "digest": pa.array(digests, pa.binary()),
        "indexed": pa.array(entries, pa.struct(fields)),
    }
    return pa.table(columns | index_columns)


def _compute_component_labels(
    sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the ``label`` of each ``node``: the smallest node ID in its connected component."""
    verify_pairs = partial(_verified, sets=sets, similarity=similarity)
    initial_edges = verify_pairs(
        _generate_initial_candidates(_build_postings(sets, "typicality"))
    ).select("node", "pivot_node")
    labels = sets.select("node", F.col("node").alias("label"))
    labels = stored(_relabel_components(labels, connected_components(initial_edges)))

    postings = _build_postings(sets.join(labels, "node"), "label")
    n_pivots = FIRST_PIVOTS
    while (buckets := stored(_find_multi_component_buckets(postings))).count():
        members = stored(_assign_pivots(postings, buckets, n_pivots))
        merges = connected_components(
            verify_pairs(_generate_pivot_candidates(members)).select(
                "label", "pivot_label"
            )
        )
        labels = stored(_relabel_components(labels, merges))
        remaining = members.filter(
            ~F.col("is_pivot") & (F.col("outsiders") > n_pivots)
        ).select(*postings.columns)
        postings = _relabel_components(remaining, merges)
        n_pivots = n_pivots * PIVOT_GROWTH
    return labels


def _build_postings(sets: DataFrame, extra_column: str) -> DataFrame:
    return sets.select(
        "node", "size", extra_column, F.inline(F.arrays_zip("signature", "reach"))
    )


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("pivot_reach")) & (
        F.col("pivot_size") <= F.col("reach")
    )


def _generate_initial_candidates(postings: DataFrame) -> DataFrame:
    pivot_aggs = [
        F.max_by(name, "typicality").alias(f"pivot_{name}")
        for name in ("node", "size", "reach")
    ]
    pivots = (
        postings.groupBy("signature")
        .agg(F.count("*").alias("members"), *pivot_aggs)
        .filter(F.col("members") > 1)
    )
    pairs = postings.join(checkpointed(pivots.drop("members")), "signature")
    return (
        pairs.filter((F.col("node") != F.col("pivot_node")) & _passes_size_filter())
        .select("node", "pivot_node")
        .distinct()
    )


def _find_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    Each row has the bucket's largest component (``main_label``), the number of members outside it (``outsiders``), and
    the bucket's minimum ``size`` and maximum ``reach``.
    """
    component_stats = postings.groupBy("signature", "label").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.max_by("label", "members").alias("main_label"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("size").alias("pivot_size"),
        F.max("reach").alias("pivot_reach"),
    )
    return buckets.filter(
        (F.col("outsiders") > 0) & (F.col("pivot_size") <= F.col("pivot_reach"))
    )


def _assign_pivots(postings: DataFrame, buckets: DataFrame, n_pivots: int) -> DataFrame:
    """Filter each bucket's members by size, and flag about ``n_pivots`` outside its largest component as pivots."""
    is_sampled = (
        F.pmod(F.xxhash64("node"), F.lit(2**32)) / 2**32 * F.col("outsiders") < n_pivots
    )
    is_pivot = (F.col("label") != F.col("main_label")) & is_sampled
    members = postings.join(buckets, "signature").filter(_passes_size_filter())
    return members.select(*postings.columns, "outsiders", is_pivot.alias("is_pivot"))


def _generate_pivot_candidates(members: DataFrame) -> DataFrame:
    pivot_columns = [
        F.col(name).alias(f"pivot_{name}")
        for name in ("node", "size", "reach", "label")
    ]
    pairs = members.join(
        members.filter("is_pivot").select("signature", *pivot_columns), "signature"
    )
    is_canonical_pair = ~F.col("is_pivot") | (F.col("node") < F.col("pivot_node"))
    candidates = pairs.filter(
        (F.col("label") != F.col("pivot_label"))
        & _passes_size_filter()
        & is_canonical_pair
    )
    return candidates.select("node", "label", "pivot_node", "pivot_label").distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        matches = [
            similarity.links(text.as_py(), pivot.as_py())
            for text, pivot in zip(texts, pivot_texts, strict=True)
        ]
        return pa.array(matches, pa.bool_())

    texts = sets.select("node", "text")
    with_texts = pairs.join(texts.toDF("pivot_node", "pivot_text"), "pivot_node").join(
        texts, "node"
    )
    return with_texts.filter(is_near_duplicate("text", "pivot_text"))


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF("label", "root"), "label", "left")
    return joined.withColumn("label", F.coalesce("root", "label")).select(*df.columns)
