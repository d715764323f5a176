"""Spark session setup, temporary config overrides and concurrent execution of actions."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
MAX_COMPILED_BYTES = 8000

BLOOM_FILTER_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
# Gives a Bloom filter false positive rate of about 1%.
BLOOM_BITS_PER_KEY = 10

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates planning time for wide feature lists.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("replycast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit codegen method size so that the code generated for wide rows can be JIT-compiled.

    The setting is session-wide, so enter this context outside ``run_concurrently``.
    """
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, original_limit)


@contextmanager
def bloom_filtered_joins(spark: SparkSession, n_keys: int) -> Iterator[None]:
    """Temporarily size Spark's runtime Bloom filter for ``n_keys`` join keys instead of using planner estimates.

    The keys on a join's filtered side prune the other side before its shuffle. Spark's size limit (8 MB by default)
    still applies: more keys raise the false positive rate, and below one bit per key the overrides are skipped.
    The settings are session-wide, so enter this context outside ``run_concurrently``.
    """
    overrides = {}
    if 0 < n_keys <= int(spark.conf.get(f"{BLOOM_FILTER_PREFIX}.maxNumBits")):
        overrides = {
            f"{BLOOM_FILTER_PREFIX}.creationSideThreshold": sys.maxsize,
            f"{BLOOM_FILTER_PREFIX}.applicationSideScanSizeThreshold": 0,
            f"{BLOOM_FILTER_PREFIX}.expectedNumItems": n_keys,
            f"{BLOOM_FILTER_PREFIX}.maxNumItems": n_keys,
            f"{BLOOM_FILTER_PREFIX}.numBits": n_keys * BLOOM_BITS_PER_KEY,
        }
    original_settings = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
