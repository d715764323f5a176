"""Queries that run the operators with production settings on a data directory's ``documents``, ``labels`` and ``pages``.

Large outputs, such as token ids, are reported as digests. Vocabulary files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.llm.exact_dedup import find_exact_duplicates
from replycast.llm.html_templates import extract_main_text
from replycast.llm.jaccard_join import find_near_duplicates
from replycast.llm.language_model import LanguageModel, SubwordTokenizer
from replycast.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_sequences
from replycast.llm.quality_ranker import (
    QualityRanker,
    extract_document_features,
    fit_ranker_from_labels,
)
from replycast.llm.quality_rules import evaluate_quality_rules
from replycast.llm.sentence_pieces import encode_and_decode
from replycast.llm.texts import row_key, text_hash, select_texts
from replycast.llm.token_counts import count_tokens
from replycast.llm.token_shards import write_token_shards
from replycast.llm.unigram import count_words, compute_unigram_scores
from replycast.sources.outputs import JobOutput
from replycast.sources.storage import checkpointed
from replycast.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with an attention model and a word unigram model, both trained on six of seven folds."""
    texts = select_texts(read_documents(spark, data_dir))
    held_out = in_fold(2, 7)
    baseline = compute_unigram_scores(texts, count_words(texts.filter(~held_out)))
    tokenizer = SubwordTokenizer(
        spark, get_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir)
    )
    encoded = checkpointed(
        texts.select(
            "doc_id",
            text_hash().alias("text_hash"),
            tokenizer.encode("text").alias("ids"),
        )
    )
    model = LanguageModel.fit(encoded.filter(~held_out), tokenizer)
    n_subwords = (
        (F.length("ids") / tokenizer.dtype.itemsize).cast("long").alias("n_subwords")
    )
    scored = encoded.select(
        row_key(), model.score(spark, "ids").alias("score"), n_subwords
    )
    joined = (
        baseline.select("*", row_key())
        .join(scored, "row_key")
        .withColumn("held_out", held_out)
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules for length, repetition and distance from the corpus languages."""
    return evaluate_quality_rules(read_documents(spark, data_dir)).drop("text_hash")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using the template shared by pages from the same host."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages", spread_by="page_id")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on four of five label folds."""
    features = extract_document_features(read_documents(spark, data_dir))
    classified = train_quality_ranker(spark, features, data_dir).classify(features)
    return classified.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def train_quality_ranker(
    spark: SparkSession, features: DataFrame, data_dir: str
) -> QualityRanker:
    """Train a quality ranker on the given document features, excluding held-out labels."""
    return fit_ranker_from_labels(
        features, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and return digests of the token ids and the decoded text."""
    round_trip = encode_and_decode(
        read_documents(spark, data_dir),
        get_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir),
    )
    return round_trip.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and return the position of each chunk."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_split(
        documents, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), end_id=0
    )
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_BPE_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to the ``token_shards`` table and return a document index read back from the shards."""
    documents = read_documents(spark, data_dir)
    path = get_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    with JobOutput(spark, output_dir).table(
        "token_shards"
    ).new_version() as version_dir:
        shards = write_token_shards(documents, version_dir, path, end_id=1)
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
