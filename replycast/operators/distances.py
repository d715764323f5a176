"""Exact Kolmogorov-Smirnov and Wasserstein distances between distributions represented as value counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.functions.significance import kolmogorov_p_value
from replycast.operators.ordered import with_running_minima, with_running_totals
from replycast.sources.storage import checkpointed

MIN_STDDEV = 0.001


def distances(aligned_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Kolmogorov-Smirnov and Wasserstein distances per group.

    Expects each ``number`` to have a reference count ``r`` and a production count ``p``.
    """
    nonzero_counts = aligned_counts.filter(F.col("r") + F.col("p") > 0).withColumn(
        "moment", F.col("r") * F.col("number")
    )
    cumulative = with_running_totals(
        nonzero_counts, keys, ["number"], ["r", "p", "moment"]
    )

    def compute_cdf_diff(reference_count: Column, production_count: Column) -> Column:
        return F.abs(
            F.try_divide(reference_count, "total_r")
            - F.try_divide(production_count, "total_p")
        )

    cdf_diff = compute_cdf_diff(F.col("running_r"), F.col("running_p"))
    prev_cdf_diff = compute_cdf_diff(
        F.col("running_r") - F.col("r"), F.col("running_p") - F.col("p")
    )
    centered_value = F.col("number") - F.try_divide("total_moment", "total_r")
    # Compute the area between the CDFs using summation by parts, which avoids a lag/lead over adjacent rows.
    area = F.sum(centered_value * (prev_cdf_diff - cdf_diff))
    stddev = F.sqrt(
        F.try_divide(F.sum(F.col("r") * centered_value * centered_value), F.sum("r"))
    )
    metrics = cumulative.groupBy(*keys).agg(
        F.sum("r").alias("n_reference"),
        F.sum("p").alias("n_production"),
        F.max(cdf_diff).alias("ks_statistic"),
        (area / F.greatest(stddev, F.lit(MIN_STDDEV))).alias("wasserstein"),
    )
    sample_sizes = F.col("n_reference"), F.col("n_production")
    return metrics.withColumn(
        "p_value", kolmogorov_p_value(F.col("ks_statistic"), *sample_sizes)
    )


def align_counts_by_period(
    counts: DataFrame, value_cols: Sequence[str], periods: list[date]
) -> DataFrame:
    """Return one row per value and period, with its production count ``p`` and reference count ``r``.

    Input rows with a null period are treated as the reference.
    """
    is_reference = F.col("period").isNull()
    counts_by_period = F.map_from_entries(
        F.collect_list(F.when(~is_reference, F.struct("period", "n")))
    )
    return (
        counts.groupBy(*value_cols)
        .agg(
            coalesce_zero(F.sum(F.when(is_reference, F.col("n")))).alias("r"),
            counts_by_period.alias("by_period"),
        )
        .withColumn("period", F.explode(F.lit(periods).cast("array<date>")))
        .withColumn("p", coalesce_zero(F.try_element_at("by_period", F.col("period"))))
        .drop("by_period")
    )


def compute_distances_by_period(
    reference: DataFrame, production: DataFrame
) -> DataFrame:
    """Compute ``distances`` per ``period`` and ``feature`` against a single reference.

    The cost scales with the sum of the two input sizes.

    A production value x spans the quantile levels a to b within its period. The maximum difference from the reference
    CDF F occurs at some x, and the area between the CDFs is the sum of the integrals of |Q(u) - x| from a to b, where Q
    is the inverse of F. With L the integral of Q, these require only F(x) and L(F(x)), obtained by merging on value,
    and L(a) and L(b), obtained by merging on quantile level. Values are centered on the reference mean for precision.
    """
    number, n = F.col("number"), F.col("n")
    reference, production = (
        df.dropna(subset="number").drop("category") for df in (reference, production)
    )
    means = F.broadcast(
        reference.groupBy("feature").agg((F.sum(number * n) / F.sum(n)).alias("mean"))
    )
    reference, production = (
        df.join(means, "feature").withColumn("x", number - F.col("mean")).drop("mean")
        for df in (reference, production)
    )
    weighted = reference.select(
        "feature", "number", "x", n.alias("r"), (n * F.col("x")).alias("moment")
    )
    endpoints = _build_quantile_endpoints(
        weighted,
        with_running_totals(production, ["period", "feature"], ["number"], ["n"]),
    )

    cdf = F.col("running_r") / F.col("total_r")
    integral = F.col("running_moment") / F.col("total_r")
    cdf_step = F.struct(cdf.alias("share"), "x", integral.alias("integral")).alias(
        "step"
    )
    cdf_steps = with_running_totals(
        weighted, ["feature"], ["number"], ["r", "moment"]
    ).select("feature", cdf.alias("u"), cdf_step)
    merged = checkpointed(cdf_steps.unionByName(endpoints, allowMissingColumns=True))
    backfilled = with_running_minima(
        merged, ["feature"], [F.desc("u"), F.asc_nulls_first("period")], ["step"]
    )
    enclosing_step = F.col("running_step")
    endpoint_integral = enclosing_step["integral"] - enclosing_step["x"] * (
        enclosing_step["share"] - F.col("u")
    )
    aggregates = (
        backfilled.dropna(subset="period")
        .groupBy("period", "feature", "n_reference", "n_production")
        .agg(
            F.max("gap").alias("ks_statistic"),
            F.sum(F.col("sign") * endpoint_integral + F.col("rest")).alias("area"),
        )
    )
    stddevs = reference.groupBy("feature").agg(
        F.sqrt(F.sum(n * F.col("x") ** 2) / F.sum(n)).alias("deviation")
    )
    metric_exprs = {
        "wasserstein": F.abs("area") / F.greatest("deviation", F.lit(MIN_STDDEV)),
        "p_value": kolmogorov_p_value(
            F.col("ks_statistic"), F.col("n_reference"), F.col("n_production")
        ),
    }
    return (
        aggregates.join(F.broadcast(stddevs), "feature")
        .withColumns(metric_exprs)
        .drop("area", "deviation")
    )


def _build_quantile_endpoints(reference: DataFrame, production: DataFrame) -> DataFrame:
    """Return both endpoints ``u`` of each production value's quantile interval.

    Each row includes the CDF difference ``gap`` and the terms of its area contribution, ``sign * L(u) + rest``.
    """
    bounds = {
        "a": (F.col("running_n") - F.col("n")) / F.col("total_n"),
        "b": F.col("running_n") / F.col("total_n"),
    }
    intervals = (
        production.withColumns(bounds)
        .withColumnRenamed("total_n", "n_production")
        .drop("n", "running_n")
    )
    # Break ties on value: the lower endpoint sorts before the reference CDF step and the upper endpoint after it.
    endpoints = intervals.withColumn("turn", F.explode(F.lit([0, 2])))
    endpoints = checkpointed(
        endpoints.unionByName(
            reference.withColumn("turn", F.lit(1)), allowMissingColumns=True
        )
    )
    cumulative = with_running_totals(
        endpoints.fillna(0, ["r", "moment"]),
        ["feature"],
        ["number", "turn"],
        ["r", "moment"],
    )

    a = F.col("a")
    b = F.col("b")
    x = F.col("x")
    is_upper = F.col("turn") == 2
    cdf = F.col("running_r") / F.col("total_r")
    integral = F.col("running_moment") / F.col("total_r")
    u = F.when(is_upper, b).otherwise(a)
    # The area from F(x) to u is L(u) - L(F(x)) - x (u - F(x)). Add it for an upper endpoint at or above F(x) or a
    # lower endpoint below F(x), and subtract it otherwise.
    sign = F.when((u >= cdf) == is_upper, 1).otherwise(-1)
    return cumulative.dropna(subset="period").select(
        "period",
        "feature",
        F.col("total_r").alias("n_reference"),
        "n_production",
        u.alias("u"),
        F.abs(u - cdf).alias("gap"),
        sign.alias("sign"),
        (-sign * (integral + x * (u - cdf))).alias("rest"),
    )
