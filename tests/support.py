"""Test helpers for building input tables and comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

MONDAY = datetime(2026, 1, 5, tzinfo=UTC)

TABLES = (
    "landing_files",
    "campaign_contacts",
    "enrichment_calls",
    "training_leads",
    "incoming_leads",
    "prediction_logs",
    "api_requests",
    "outreach_events",
    "experiment_runs",
    "validation_scores",
)
MODEL_TABLES = ("model_features", "model_trees")


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def prediction(created_at: datetime = MONDAY, **values) -> dict:
    """Build a prediction log row with defaults for the non-nullable columns."""
    defaults = {
        "input_features": {},
        "score": 0.5,
        "inference_ms": 1.0,
        "model_version": "0.3.0",
    }
    return {"created_at": created_at, **defaults, **values}


def contact(row_no: int, **values) -> dict:
    return {
        "export_id": 1,
        "row_no": row_no,
        "exported_at": MONDAY,
        "lead_id": 100 + row_no,
        **values,
    }


def make_submission(lead_id: int = 1, **values) -> dict:
    return {"batch_id": 1, "received_at": MONDAY, "lead_id": lead_id, **values}


class Tables:
    """Builder for a test data directory. Each table is a subdirectory, and each ``add`` appends a Parquet file."""

    def __init__(self, data_dir: Path, like: str):
        self.folder, self.like = data_dir, like
        self.dir = str(data_dir)

    def given(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.like}/{name}.parquet")

    def add(self, name: str, rows: Iterable[dict] | pa.Table) -> "Tables":
        """Append rows to a table. In dict rows, omitted columns are null and IDs default to the 1-based row number."""
        if not isinstance(rows, pa.Table):
            schema = self.given(name).schema
            rows = pa.Table.from_pylist(
                [{schema.names[0]: n, **row} for n, row in enumerate(rows, start=1)],
                schema,
            )
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        return self

    def copy(self, *names: str) -> "Tables":
        for name in names:
            self.add(name, self.given(name))
        return self


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(job: Callable, df: DataFrame, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(get_reference_sql(job), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows as dicts indexed by a unique key, which defaults to the first column."""
    keys = keys or df.columns[:1]
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the first column, which must be unique."""
    return [row[column] for _, row in sorted(collect_by_key(df).items())]


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        values.cast("int64") if pa.types.is_timestamp(values.type) else values
        for values in table.columns
    ]
    float_mask = [pa.types.is_floating(values.type) for values in columns]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        float_values = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return exact_values, [
            -math.inf if value is None else value for value in float_values
        ]

    return sorted(
        zip(*[values.to_pylist() for values in columns], strict=True), key=sort_key
    )


def _close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return type(a) is type(b) and a == b
