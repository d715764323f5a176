import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from replycast.functions import json_values, significance, text, times
from replycast.operators import columns
from replycast.sources.tables import create_local_dataframe


def evaluate(spark, expression, inputs, schema="x string") -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return (
        create_local_dataframe(spark, rows, schema)
        .select(expression.alias("y"))
        .toArrow()["y"]
        .to_pylist()
    )


def test_chi_squared_p_value_matches_published_critical_values(spark):
    cases = {
        (3.841458820694124, 1): 0.05,
        (23.209251158954356, 10): 0.01,
        (77.92946516501726, 100): 0.95,
        (1074.679448803441, 1000): 0.05,
        (30.0, 2): math.exp(-15),
        (1e6, 3): 1e-9,
        (0.0, 4): 1.0,
        (0.0, 0): 1.0,
    }
    p_value = significance.chi_squared_p_value(F.col("x"), F.col("k"))
    *actual, null_result = evaluate(
        spark, p_value, [*cases, (None, 3)], "x double, k bigint"
    )
    assert (
        actual == pytest.approx(list(cases.values()), rel=1e-9) and null_result is None
    )


def test_kolmogorov_p_value_matches_published_critical_values(spark):
    cases = {
        0.0: 1.0,
        0.001: 1.0,
        0.082757356: 0.5,
        0.135809864: 0.05,
        0.162762361: 0.01,
        1.0: 1e-9,
    }
    p_value = significance.kolmogorov_p_value(F.col("x"), F.lit(200), F.lit(200))
    *actual, null_result = evaluate(spark, p_value, [*cases, None], "x double")
    assert (
        actual == pytest.approx(list(cases.values()), rel=1e-6) and null_result is None
    )


def test_timestamps_without_offset_parse_as_utc_even_in_dst_gap(spark):
    cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        "2026-01-05T06:11:25.636986+02:00": datetime(
            2026, 1, 5, 4, 11, 25, 636986, tzinfo=UTC
        ),
        "2026-01-05T06:00:00-0130": datetime(2026, 1, 5, 7, 30, tzinfo=UTC),
        "2026-01-05 10:00Z": datetime(2026, 1, 5, 10, tzinfo=UTC),
        "2026-01-05": datetime(2026, 1, 5, tzinfo=UTC),
        "2026-02-30T00:00:00": None,
        "2026": None,
        "now": None,
    }
    assert evaluate(spark, times.parse_iso_timestamp(F.col("x")), cases) == list(
        cases.values()
    )


def test_weeks_start_on_monday_in_utc(spark):
    cases = {
        "2026-01-04T23:59:59.999999Z": date(2025, 12, 29),
        "2026-01-05T00:00:00Z": date(2026, 1, 5),
        "1969-12-28T23:00:00Z": date(1969, 12, 22),
    }
    assert evaluate(spark, times.utc_week(F.col("x").cast("timestamp")), cases) == list(
        cases.values()
    )


def test_cast_json_value_respects_json_types(spark):
    # Synthetic JSON documents, some intentionally malformed.
    cases = {
        "85": (85, 85, 85.0, None),
        "85.0": (None, None, 85.0, None),
        '"85"': (None, 85, None, "85"),
        '"85.5"': (None, None, None, "85.5"),
        "99999999999": (None, None, 99999999999.0, None),
        "1e999": (None,) * 4,
        "true": (None,) * 4,
        "[1]": (None,) * 4,
        "null": (None,) * 4,
        "85 86": (None,) * 4,
        "85}": (None,) * 4,
        "'85'": (None,) * 4,
    }
    document = json_values.parse_json_document(spark, F.col("x"))
    casts = [("int", False), ("int", True), ("double", False), ("string", False)]
    actual = evaluate(
        spark,
        F.struct(
            *[json_values.cast_json_value(document, *cast_args) for cast_args in casts]
        ),
        cases,
    )
    assert [tuple(row.values()) for row in actual] == list(cases.values())


def test_text_functions_handle_unicode_whitespace(spark):
    padded = ["\N{NO-BREAK SPACE}\ta  b\n\N{IDEOGRAPHIC SPACE}", "\N{EM SPACE}", None]
    assert evaluate(spark, text.strip_whitespace("x"), padded) == ["a  b", "", None]
    assert evaluate(spark, text.has_content("x"), padded) == [True, False, False]


def test_standardize_column_names_rejects_collisions(spark):
    df = spark.range(1).select(
        F.lit(1).alias(" Job Title "), F.lit(2).alias("lastState")
    )
    assert columns.standardize_column_names(df).columns == ["job_title", "laststate"]
    with pytest.raises(ValueError, match="job_title"):
        columns.standardize_column_names(df.withColumn("job_title", F.lit(3)))


def test_missing_lead_fields_become_typed_nulls(spark):
    leads_df = columns.add_missing_lead_fields(
        spark.range(1).select(F.lit("CEO").alias("jobTitle"))
    )
    assert len(leads_df.columns) == 19 and dict(leads_df.dtypes)["llm_quality"] == "int"
    assert [value for value in leads_df.first() if value is not None] == ["CEO"]
