"""Feature preprocessing: imputation, scaling, one-hot encoding and target encoding.

Except for ``fit_scaling``, the ``fit_*`` functions take the ``value_counts`` of the training data, so they can share
a single pass over it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import finite, flag, nan_to_null
from replycast.functions.text import coalesce_unknown
from replycast.operators.joins import fits_broadcast, find_skewed_keys, salted_join
from replycast.operators.ordered import describe_counts
from replycast.sources.tables import collect_at_most

# Every one-hot category widens every row. Use target encoding for fields with a higher cardinality than this.
MAX_INDICATORS = 10_000


def fit_medians(counts: DataFrame, fields: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each field's finite values, defaulting to 0 if there are none."""
    numeric_counts = counts.filter(F.col("feature").isin(*fields)).withColumnRenamed(
        "number", "value"
    )
    medians = dict(
        describe_counts(numeric_counts, ["feature"], {"median": 0.5})
        .select("feature", "median")
        .collect()
    )
    return {name: medians.get(name, 0.0) for name in fields}


def impute(
    leads: DataFrame,
    medians: Mapping[str, float],
    categorical_fields: Sequence[str] = (),
    infinities: bool = False,
) -> DataFrame:
    """Fill missing (and optionally infinite) numeric values with the median, and missing categories with 'UNKNOWN'."""
    nullify_invalid = finite if infinities else nan_to_null
    numeric_exprs = {
        name: F.coalesce(nullify_invalid(name), F.lit(median))
        for name, median in medians.items()
    }
    return leads.withColumns(
        numeric_exprs | {name: coalesce_unknown(name) for name in categorical_fields}
    )


def fit_scaling(leads: DataFrame, fields: Sequence[str]) -> dict[str, dict[str, float]]:
    """Compute each field's ``mean`` and population standard ``deviation``; constant fields get a deviation of 1."""

    def compute_mean_and_stddev(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        mean = F.when(has_variance, F.avg(name)).otherwise(F.min(name))
        stddev = F.when(has_variance, F.stddev_pop(name))
        return F.struct(
            mean.alias("mean"), stddev.otherwise(1.0).alias("deviation")
        ).alias(name)

    return (
        leads.agg(*map(compute_mean_and_stddev, fields)).first().asDict(recursive=True)
    )


def scale(
    leads: DataFrame, scaling_stats: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    return leads.withColumns(
        {
            name: (F.col(name) - stats["mean"]) / stats["deviation"]
            for name, stats in scaling_stats.items()
        }
    )


def fit_categories(counts: DataFrame, fields: Sequence[str]) -> dict[str, list[str]]:
    """Return the sorted categories of each field. The first is the baseline and gets no indicator."""
    categories = counts.filter(F.col("feature").isin(*fields)).select(
        "feature", coalesce_unknown("category")
    )
    pairs = set(
        collect_at_most(
            categories,
            MAX_INDICATORS,
            "one-hot categories; target-encode such fields instead",
        )
    )
    return {
        name: sorted(category for field, category in pairs if field == name)
        for name in fields
    }


def build_indicator_mapping(
    categories: Mapping[str, Sequence[str]],
) -> dict[str, tuple[str, str]]:
    """Map each indicator name to its field and category, in encoding order."""
    return {
        f"{field}_{value}": (field, value)
        for field, values in categories.items()
        for value in values[1:]
    }


def one_hot(leads: DataFrame, categories: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add the one-hot ``indicators`` array and ``n_unseen``, the number of fields with an unseen category."""
    indicators = [
        flag(coalesce_unknown(field) == value)
        for field, value in build_indicator_mapping(categories).values()
    ]
    unseen_flags = [
        flag(~coalesce_unknown(field).isin(*values))
        for field, values in categories.items()
    ]
    return leads.withColumns(
        {
            "indicators": F.array(*indicators).cast("array<int>"),
            "n_unseen": sum(unseen_flags),
        }
    )


def fit_target_encoding(
    counts: DataFrame, prior: float | None, midpoint: float = 20, smoothing: float = 2
) -> DataFrame:
    """Compute each category's ``encoded`` value from counts that include the label sum as ``positives``.

    The encoding is a weighted average of the category mean and the prior. The category mean's weight is a sigmoid of
    the category count and equals 0.5 at ``midpoint``, so rare categories shrink toward the prior.
    """
    weight = 1 / (1 + F.exp(-(F.col("n") - midpoint) / smoothing))
    return (
        counts.groupBy("feature", coalesce_unknown("category").alias("category"))
        .agg(
            F.sum("n").alias("n"),
            (F.sum("positives") / F.sum("n")).alias("category_mean"),
        )
        .withColumn("prior", F.lit(prior).cast("double"))
        .withColumn(
            "encoded", weight * F.col("category_mean") + (1 - weight) * F.col("prior")
        )
    )


@dataclass(frozen=True)
class TargetRates:
    """Target encoding lookup table with ``feature``, ``category`` and ``encoded`` columns.

    Kept as a DataFrame because it grows with the training data.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rates: DataFrame) -> "TargetRates":
        """Build the lookup table and check once whether it is small enough to broadcast."""
        table = rates.select("feature", "category", "encoded")
        return cls(table, fits_broadcast(table))

    def attach(self, leads: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add a ``<field>_rate`` column for each field, null for categories missing from the lookup table."""
        row_key_cols = [
            name for name in leads.columns if name.endswith("_id")
        ] or leads.columns
        lookup = self.table.select(
            F.struct("feature", "category").alias("_key"), "encoded"
        )
        result = leads
        for field in fields:
            join_key = F.struct(
                F.lit(field).alias("feature"), coalesce_unknown(field).alias("category")
            ).alias("_key")
            keyed_leads = result.select("*", join_key)
            rates = lookup.toDF("_key", f"{field}_rate")
            if self.is_small:
                # Every field joins the same unfiltered table, so Spark broadcasts it once.
                joined = keyed_leads.join(F.broadcast(rates), "_key", "left")
            else:
                field_rates = rates.filter(F.col("_key.feature") == field)
                joined = salted_join(
                    keyed_leads,
                    field_rates,
                    find_skewed_keys(leads.select(join_key)),
                    row_key_cols,
                    "left",
                )
            result = joined.drop("_key")
        return result

    def encode(
        self, leads: DataFrame, fields: Sequence[str], prior: float | None
    ) -> DataFrame:
        """Replace each field with its target encoding. Unseen categories get the prior and are counted in ``n_unseen``."""
        rates = {field: F.col(f"{field}_rate") for field in fields}
        encoded_exprs = {
            field: F.coalesce(rate, F.lit(prior)) for field, rate in rates.items()
        }
        n_unseen = sum(flag(rate.isNull()) for rate in rates.values())
        return (
            self.attach(leads, fields)
            .withColumns(encoded_exprs)
            .select(*leads.columns, n_unseen.alias("n_unseen"))
        )
