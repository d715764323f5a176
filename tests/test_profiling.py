import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from replycast.fields import LEAD_FIELDS, NUMERIC_FIELDS
from replycast.operators import correlation
from replycast.plans import profiling
from replycast.sources.outputs import JobOutput
from replycast.sources.tables import create_local_dataframe
from tests.support import collect_by_key


def test_quality_profile_handles_empty_export(spark, tables, output_dir):
    profile = collect_by_key(
        profiling.column_quality_profile(
            spark, tables.add("campaign_contacts", []).dir, output_dir
        )
    )
    assert list(profile["email"].values()) == [
        "email",
        0,
        0.0,
        0,
        None,
        None,
        True,
        False,
        "low",
    ]
    report = JobOutput(spark, output_dir).report("column_quality")
    assert (
        report["n_rows"],
        report["n_constant"],
        sum(report["columns_per_type"].values()),
    ) == (0, 33, 33)


@pytest.mark.parametrize(
    "protected, dropped",
    [((), {"hub"}), (("hub",), {"left", "right"}), (("hub", "left"), {"right"})],
)
def test_pruning_drops_most_correlated_unprotected_column(spark, protected, dropped):
    hub, left, right = np.random.default_rng(0).normal(size=(3, 500))
    rows = np.column_stack(
        [hub + 0.4 * left, hub, hub + 0.4 * right, np.full(500, 0.1)]
    ).tolist()
    df = create_local_dataframe(
        spark, rows, "left double, hub double, right double, flat double"
    )
    pairs = correlation.prune_correlated(df, df.columns, 0.9, protected).collect()
    assert {pair.dropped for pair in pairs} - {None} == dropped
    assert {pair.abs_corr for pair in pairs if pair.feature_b == "flat"} == {None}


def test_readiness_check_fails_with_single_class_and_all_null_fields(spark, tables):
    tables.add(
        "training_leads",
        [{"engaged": 1, "llm_engagement": value} for value in (0.1, 0.2)],
    )
    check = profiling.training_readiness_check(spark, tables.dir).first()
    assert (
        check.weight_positive,
        check.weight_negative,
        check.n_unfillable_fields,
    ) == (0.5, None, 4)
    assert not check.ready


def test_approximate_profile_is_within_error_bounds(spark, awkward):
    inputs = pq.read_table(f"{awkward}/prediction_logs.parquet")[
        "input_features"
    ].to_pylist()
    profile = collect_by_key(profiling.column_profile_approx(spark, awkward))
    for name in LEAD_FIELDS:
        values = [row[name] for row in inputs if row[name] is not None]
        values = sorted(
            value for value in values if isinstance(value, str) or math.isfinite(value)
        )
        stats, n = profile[name], len(values)
        assert (stats["n_values"], stats["n_missing"]) == (n, len(inputs) - n)
        assert stats["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        if name in NUMERIC_FIELDS:
            assert (
                values[math.floor(0.49 * n) - 1]
                <= stats["approx_median"]
                <= values[math.ceil(0.51 * n) - 1]
            )
        else:
            assert stats["approx_median"] is None


def test_numeric_columns_can_be_treated_as_categorical(spark, tables):
    tables.add(
        "training_leads",
        [
            {"llm_company_fit": 2, "industry": "Tools", "engaged": label}
            for label in (0, 1)
        ],
    )
    rates_df = profiling.engagement_rate_by_category(
        spark, tables.dir, ["llm_company_fit", "industry"]
    )
    assert sorted(rates_df.collect()) == [
        ("industry", "Tools", 2, 1, 0.5),
        ("llm_company_fit", "2", 2, 1, 0.5),
    ]
