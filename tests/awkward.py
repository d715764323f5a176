"""Sample tables with injected edge-case values, hot keys covering a third of the rows, and many duplicates.

All values here are synthetic test data and are deliberately corrupt.
"""

import math
import random

from replycast.fields import LEAD_TYPES
from tests.support import MODEL_TABLES, TABLES, Tables, timestamp_at

EDGE_CASE_VALUES = {
    "double": [None, math.nan, math.inf, -math.inf, 0.0, 1.0, -3.5],
    "int": [None, -1, 0, 101],
    "string": [
        None,
        "",
        "UNKNOWN",
        "a.b`c'",
        "Paris, FR\n",
        "\N{NO-BREAK SPACE}x ,, x\N{IDEOGRAPHIC SPACE}",
        "\N{REPLACEMENT CHARACTER}",
        "\N{ROCKET} MAR\N{KELVIN SIGN}ETING",
    ],
}
NULLABLE_COLUMNS = (
    "campaign_id",
    "laststate",
    "status",
    "firstname",
    "reply",
    "prompt_tokens",
    "predicted_label",
    "status_code",
    "arm",
    "run_name",
    "model_type",
    "n_features",
)
OTHER_DOUBLE_COLUMNS = ("response_ms", "test_f1", "test_recall")
HOT_KEYS = {
    "campaign_contacts": {"lead_id": 7},
    "incoming_leads": {"lead_id": 7, "batch_id": 7},
    "prediction_logs": {
        "lead_id": 7,
        "campaign_id": 1,
        "created_at": timestamp_at(days=30, hours=10),
    },
    "api_requests": {"created_at": timestamp_at(days=30, hours=10)},
    "outreach_events": {"campaign_id": 1},
    "experiment_runs": {"experiment_id": 1},
}
TABLES_WITH_DUPLICATES = ("prediction_logs", "api_requests", "outreach_events")


def populate_with_edge_cases(tables: Tables) -> Tables:
    for name in TABLES:
        rows = [_inject_edge_cases(name, row) for row in tables.given(name).to_pylist()]
        if name in TABLES_WITH_DUPLICATES:
            rows += [rows[-1]] * (len(rows) // 4)
        tables.add(name, rows[::2]).add(name, rows[1::2])
    return tables.copy(*MODEL_TABLES)


def _inject_edge_cases(table: str, row: dict) -> dict:
    """Replace random values with edge cases and hot keys. Seeded by table and row id so duplicates stay identical."""
    rng = random.Random(f"{table} {next(iter(row.values()))}")
    dtypes = LEAD_TYPES | dict.fromkeys(OTHER_DOUBLE_COLUMNS, "double")
    for values in (row, row.get("input_features", {})):
        for name in values:
            if (name in dtypes or name in NULLABLE_COLUMNS) and rng.random() < 0.04:
                values[name] = (
                    rng.choice(EDGE_CASE_VALUES[dtypes[name]])
                    if name in dtypes
                    else None
                )
    if table == "outreach_events" and rng.random() < 0.03:
        row["lead_id"] = 7
    return row | {
        name: value
        for name, value in HOT_KEYS.get(table, {}).items()
        if rng.random() < 1 / 3
    }
