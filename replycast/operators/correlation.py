"""Pairwise correlations between numeric columns. Each pair uses only the rows where both values are finite."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import finite, coalesce_zero
from replycast.operators.joins import fits_broadcast, find_skewed_keys, salted_join
from replycast.operators.ordered import with_running_totals
from replycast.sources.storage import checkpointed
from replycast.sources.tables import create_local_dataframe


def pearson_pairs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and Pearson ``correlation`` (null if either column is constant) for all pairs in one pass."""
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return _aggregate_by_pair(
        _explode_pair_values(rows, columns),
        columns,
        F.count("*"),
        F.when(both_vary, finite(correlation)),
    )


def spearman_pairs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like ``pearson_pairs``, but on ranks. Ties get their average rank, so only distinct values are sorted."""
    joint_counts = checkpointed(
        _explode_pair_values(rows, columns)
        .groupBy("pair", "x", "y")
        .agg(F.count("*").alias("n"))
    )

    marginals = joint_counts.unpivot(
        ["pair", "n"], ["x", "y"], "axis", "value"
    ).groupBy("pair", "axis", "value")
    cumulative_counts = with_running_totals(
        marginals.agg(F.sum("n").alias("n")), ["pair", "axis"], ["value"], ["n"]
    )
    centered_rank = F.col("running_n") - (F.col("n") + F.col("total_n")) / 2
    ranks = checkpointed(
        cumulative_counts.select("pair", "axis", "value", centered_rank.alias("rank"))
    )

    ranked_df = joint_counts
    can_broadcast = fits_broadcast(ranks)
    for axis in ("x", "y"):
        rank_lookup = (
            ranks.filter(F.col("axis") == axis)
            .drop("axis")
            .toDF("pair", axis, f"rank_{axis}")
        )
        if can_broadcast:
            ranked_df = ranked_df.join(F.broadcast(rank_lookup), ["pair", axis])
        else:
            ranked_df = salted_join(
                ranked_df,
                rank_lookup,
                find_skewed_keys(joint_counts.select("pair", axis)),
                ["x", "y"],
                "inner",
            )

    n = F.col("n")
    x = F.col("rank_x")
    y = F.col("rank_y")
    correlation = F.try_divide(
        F.sum(n * x * y), F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
    )
    return _aggregate_by_pair(ranked_df, columns, F.sum(n), correlation)


def prune_correlated(
    rows: DataFrame,
    columns: Sequence[str],
    threshold: float,
    protected: Collection[str] = (),
    method: str = "pearson",
) -> DataFrame:
    """Return each column pair with its ``abs_corr`` and the column selected to be ``dropped``, if any.

    Pairs at or above the threshold are processed in descending order of absolute correlation. From each pair, the
    unprotected column that is more strongly correlated with all other columns is selected.
    """
    correlate = {"pearson": pearson_pairs, "spearman": spearman_pairs}[method]
    pair_stats = {
        (row.feature_a, row.feature_b): row
        for row in correlate(rows, columns).collect()
    }
    valid_pairs = [
        pair
        for pair in _get_column_pairs(columns)
        if pair_stats[pair].correlation is not None
    ]
    abs_corr = {pair: abs(pair_stats[pair].correlation) for pair in valid_pairs}

    corrs_by_column = defaultdict(list)
    for pair, value in abs_corr.items():
        for name in pair:
            corrs_by_column[name].append(value)

    dropped = {}
    for pair in sorted(abs_corr, key=abs_corr.get, reverse=True):
        if abs_corr[pair] >= threshold and not set(pair) & set(dropped.values()):
            candidates = [name for name in pair if name not in protected]
            dropped[pair] = max(
                candidates,
                key=lambda name: sum(corrs_by_column[name])
                / (len(corrs_by_column[name]) + 1),
                default=None,
            )

    return create_local_dataframe(
        rows.sparkSession,
        [
            (*pair, pair_stats[pair].n, abs_corr.get(pair), dropped.get(pair))
            for pair in _get_column_pairs(columns)
        ],
        "feature_a string, feature_b string, n bigint, abs_corr double, dropped string",
    )


def _get_column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    if len(columns) < 2:
        raise ValueError("A correlation needs at least two columns.")
    return list(combinations(columns, 2))


def _explode_pair_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``pair`` index, keeping those where both ``x`` and ``y`` are finite."""
    pair_structs = [
        F.struct(F.lit(pair_id).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
        for pair_id, (a, b) in enumerate(_get_column_pairs(columns))
    ]
    return (
        rows.select(*[finite(name).alias(name) for name in columns])
        .select(F.inline(F.array(*pair_structs)))
        .dropna()
    )


def _aggregate_by_pair(
    pair_values: DataFrame, columns: Sequence[str], n: Column, correlation: Column
) -> DataFrame:
    """Aggregate values by column pair, including a row for each pair with no observations."""
    indexed_pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(_get_column_pairs(columns))
    ]
    all_pairs = create_local_dataframe(
        pair_values.sparkSession,
        indexed_pairs,
        "pair int, feature_a string, feature_b string",
    )
    pair_stats = pair_values.groupBy("pair").agg(
        n.alias("n"), correlation.alias("correlation")
    )
    return (
        all_pairs.join(pair_stats, "pair", "left")
        .withColumn("n", coalesce_zero("n"))
        .drop("pair")
    )
