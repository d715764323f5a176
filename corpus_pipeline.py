"""Corpus preprocessing pipeline: filter documents by quality, deduplicate, and pack into training sequences.

    spark-submit --py-files replycast.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` schema. Null text
is treated as empty, other columns are passed through, and duplicate rows are reduced to one.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from replycast.llm.exact_dedup import drop_exact_duplicates
from replycast.llm.jaccard_join import drop_near_duplicates
from replycast.llm.quality_ranker import extract_document_features
from replycast.llm.quality_rules import drop_rule_failures
from replycast.llm.queries import (
    build_packing_layout,
    train_quality_ranker,
    read_documents,
)
from replycast.session import build_session
from replycast.sources.outputs import JobOutput


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the ``labels`` table in ``sf_dir`` and drop the documents it rejects."""
    return train_quality_ranker(
        spark, extract_document_features(docs), sf_dir
    ).drop_rejected(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are too repetitive, or match no known language."""
    return drop_rule_failures(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to a Parquet table named after its stage."""
    output = JobOutput(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).show()
