"""Batch jobs. Each takes ``(spark, data_dir, ...)``, reads its input tables and returns its result.

Each ``*_sql`` module holds DuckDB reference queries that the tests use to verify the corresponding job module.
"""
