import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from replycast.operators import ordered
from replycast.sources.tables import create_local_dataframe
from tests.support import collect_by_key

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Skewed data: a hot key with about half the rows, a large null-key group and many small groups."""
    rng = np.random.default_rng(1)
    teams = ["hot"] * 30 + [None] * 12 + [f"small {n}" for n in range(18)]
    amounts = rng.integers(-50, 50, NUM_ROWS)
    return pd.DataFrame(
        {"id": range(NUM_ROWS), "team": rng.choice(teams, NUM_ROWS), "amount": amounts}
    )


@pytest.fixture
def rows(spark, values, many_partitions):
    return create_local_dataframe(
        spark,
        values.sample(frac=1, random_state=1).values,
        "id bigint, team string, amount bigint",
    )


def to_pandas_sorted_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


def test_running_totals_continue_across_partitions(rows, values):
    result = to_pandas_sorted_by_id(
        ordered.with_running_totals(rows, ["team"], ["id"], ["amount"])
    )
    amounts_by_team = values.groupby("team", dropna=False).amount
    assert result.running_amount.tolist() == amounts_by_team.cumsum().tolist()
    assert result.total_amount.tolist() == amounts_by_team.transform("sum").tolist()


def test_running_minima_skip_nulls_and_all_null_partitions(rows, values):
    sparse_df = rows.withColumn(
        "amount", F.when(F.col("id") % 700 == 5, F.col("amount"))
    )
    result = to_pandas_sorted_by_id(
        ordered.with_running_minima(sparse_df, [], ["id"], ["amount"])
    )
    expected = values.amount.where(values.id % 700 == 5).cummin().ffill()
    np.testing.assert_array_equal(result.running_amount, expected)


@pytest.mark.parametrize(
    "slice_if", ["false", "true", "team <=> 'hot'", "team IS NULL"]
)
def test_running_minima_do_not_depend_on_which_groups_are_split(rows, values, slice_if):
    result = to_pandas_sorted_by_id(
        ordered.with_running_minima(
            rows, ["team"], ["id"], ["amount"], F.expr(slice_if)
        )
    )
    assert (
        result.running_amount.tolist()
        == values.groupby("team", dropna=False).amount.cummin().tolist()
    )


def test_row_number_splits_large_group_across_partitions(rows):
    numbered_df = ordered.with_row_number(rows, ["team"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert to_pandas_sorted_by_id(numbered_df).query("team == 'hot'").task.nunique() > 1


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_per_group_matches_pandas(rows, values, size):
    result = to_pandas_sorted_by_id(
        ordered.top_n_per_group(rows, ["team"], [F.desc("amount"), "id"], size)
    )
    sorted_values = values.sort_values(["amount", "id"], ascending=[False, True])
    ranks = (sorted_values.groupby("team", dropna=False).cumcount() + 1).sort_index()
    assert (
        dict(zip(result.id, result.place, strict=True))
        == ranks[ranks <= size].to_dict()
    )


def test_percentiles_are_exact(rows, values):
    counts_df = rows.groupBy("team", F.col("amount").cast("double").alias("value")).agg(
        F.count("*").alias("n")
    )
    quantiles = {"p0": 0.0, "p37": 0.37, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    result = collect_by_key(ordered.describe_counts(counts_df, ["team"], quantiles))
    for team, amounts in values.groupby("team").amount:
        assert [result[team][name] for name in quantiles] == pytest.approx(
            np.quantile(amounts, list(quantiles.values()))
        )
        assert (result[team]["n"], result[team]["mean"]) == (
            len(amounts),
            pytest.approx(amounts.mean()),
        )


def test_latest_returns_entire_row_including_nulls(spark):
    df = create_local_dataframe(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "key int, time int, note string",
    )
    assert sorted(ordered.latest(df, ["key"], ["time"]).collect()) == [
        (1, 2, None),
        (2, 1, "only"),
    ]
