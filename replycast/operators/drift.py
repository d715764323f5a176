"""Drift detection between production data and a reference dataset.

Each dataset is aggregated to value counts in a single pass. Every test runs on those counts, across all features and
periods at once. In the formulas, ``r`` and ``p`` are a value's reference and production counts or proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from replycast.functions.numbers import (
    bucketize_inclusive,
    finite,
    flag,
    coalesce_zero,
    sum_columns,
)
from replycast.functions.significance import chi_squared_p_value
from replycast.operators.columns import split_columns_by_type, replace_nan_with_null
from replycast.operators.counting import value_counts
from replycast.operators.distances import (
    distances,
    compute_distances_by_period,
    align_counts_by_period,
)
from replycast.operators.feature_space import FeatureSpace
from replycast.operators.ordered import with_running_totals
from replycast.session import run_concurrently
from replycast.sources.storage import checkpointed
from replycast.sources.tables import collect_at_most, create_local_dataframe

MONITORED_FIELDS = NUMERIC_FIELDS + CATEGORICAL_FIELDS

# Features with fewer reference values than this are tested with a p-value. In larger samples even negligible
# differences are statistically significant, so a distance metric is used instead.
LARGE_SAMPLE_THRESHOLD = 1000
DRIFT_P_VALUE = 0.05
ALERT_P_VALUE = 0.01
DRIFT_DISTANCE_THRESHOLD = 0.1

# Minimum fraction of drifted features required to report dataset-level drift.
DRIFT_SHARE_THRESHOLD = 0.5

PSI_THRESHOLDS = {"significant": 0.25, "moderate": 0.1}
MIN_BIN_FRACTION = 0.0001
N_BINS = 10

# Periods are days or weeks, so their count depends on the date range rather than the data volume.
MAX_PERIODS = 20_000
ALL_TIME_PERIOD = date(1970, 1, 1)
PERIOD_FEATURE_KEYS = ["period", "feature"]


@dataclass(frozen=True)
class ReferenceProfile:
    """Saved ``value_counts`` of the monitored fields, used in place of the raw reference rows."""

    counts: DataFrame


Reference = DataFrame | ReferenceProfile


@dataclass(frozen=True)
class Comparison:
    """Checkpointed ``value_counts`` for a reference dataset and for each production ``period``."""

    reference: DataFrame
    production: DataFrame
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    required_periods: Sequence[date] = ()

    @classmethod
    def of(
        cls,
        reference: Reference,
        production: DataFrame,
        fields: Sequence[str] = MONITORED_FIELDS,
        by: str | None = None,
    ) -> "Comparison":
        """Compare the fields common to both datasets, per date in column ``by`` if given, otherwise overall."""
        common_fields = get_common_fields(reference, production, fields)
        fields_by_type = split_columns_by_type(production.select(*common_fields))
        if isinstance(reference, ReferenceProfile):
            numeric_fields = [name for name in common_fields if name in NUMERIC_FIELDS]
            reference_counts = reference.counts.filter(
                F.col("feature").isin(common_fields)
            )
        else:
            numeric_fields, _ = split_columns_by_type(reference.select(*common_fields))
            reference_counts = value_counts(reference, *fields_by_type)
        if numeric_fields != fields_by_type[0]:
            raise ValueError(
                "A field is numeric on one side only; compare raw with raw or encoded with encoded."
            )
        production = production.withColumn(
            "period", F.col(by) if by else F.lit(ALL_TIME_PERIOD)
        ).dropna(subset="period")
        count_dfs = [
            reference_counts,
            value_counts(production, *fields_by_type, ["period"]),
        ]
        checkpointed_dfs = run_concurrently(
            production.sparkSession, [partial(checkpointed, df) for df in count_dfs]
        )
        return cls(*checkpointed_dfs, *fields_by_type, () if by else (ALL_TIME_PERIOD,))

    @classmethod
    def of_inputs(
        cls, feature_space: FeatureSpace, reference: DataFrame, production: DataFrame
    ) -> "Comparison":
        """Compare two sets of raw leads after transforming them into numeric model inputs."""

        def count_feature_values(leads: DataFrame) -> DataFrame:
            exploded = feature_space.transform(leads).select(
                F.posexplode_outer("features")
            )
            counts = exploded.groupBy("pos", finite("col").alias("number")).agg(
                F.count("*").alias("n")
            )
            feature_name = F.lit(feature_space.names)[F.col("pos")].alias("feature")
            return checkpointed(
                counts.select(
                    feature_name,
                    "number",
                    F.lit(None).cast("string").alias("category"),
                    "n",
                )
            )

        tasks = [
            partial(count_feature_values, reference),
            partial(count_feature_values, production),
        ]
        reference_counts, production_counts = run_concurrently(
            reference.sparkSession, tasks
        )
        return cls(
            reference_counts,
            production_counts.withColumn("period", F.lit(ALL_TIME_PERIOD)),
            feature_space.names,
            (),
            (ALL_TIME_PERIOD,),
        )

    def numeric_tests(self) -> DataFrame:
        """Compute ``ks_statistic``, its ``p_value`` and normalized ``wasserstein`` per period and numeric feature."""
        if len(self._periods) > 1:
            metrics = compute_distances_by_period(self.reference, self.production)
        else:
            numeric_counts = self._both_sides.dropna(subset="number")
            metrics = distances(
                align_counts_by_period(
                    numeric_counts, ["feature", "number"], self._periods
                ),
                PERIOD_FEATURE_KEYS,
            )
        sample_sizes = self._sizes(self.numeric).select(
            *PERIOD_FEATURE_KEYS, "n_reference", "n_production"
        )
        return sample_sizes.join(
            metrics.drop("n_reference", "n_production"), PERIOD_FEATURE_KEYS, "left"
        )

    def categorical_tests(self) -> DataFrame:
        """Compute ``chi2``, its ``p_value``, ``cramers_v`` and ``jensen_shannon`` per period and categorical feature."""
        n, m = F.col("n_reference"), F.col("n_production")
        r, p = F.col("r") / n, F.col("p") / m
        expected = F.when(r > 0, r).otherwise(MIN_BIN_FRACTION)
        sample_sizes = self._sizes(self.categorical)
        aggregates = (
            _join_category_counts(self.reference, self.production, sample_sizes)
            .groupBy(*PERIOD_FEATURE_KEYS)
            .agg(
                F.sum("r").alias("matched"),
                F.count_if(F.col("r") > 0).alias("shared_values"),
                F.sum((p - expected) ** 2 / expected).alias("misfit"),
                F.sum((p - r) ** 2 * n / (F.col("r") + F.col("p"))).alias(
                    "association"
                ),
                F.sum(
                    p * F.log(2 * p / (p + r))
                    + coalesce_zero(r * F.log(2 * r / (p + r)))
                ).alias("divergence"),
            )
        )
        # Categories absent from production affect each metric only through their combined reference proportion.
        absent_fraction = F.try_divide(n - F.col("matched"), n)
        metrics = sample_sizes.join(aggregates, PERIOD_FEATURE_KEYS, "left").select(
            *PERIOD_FEATURE_KEYS,
            n,
            m,
            (
                F.col("reference_values")
                + F.col("production_values")
                - coalesce_zero("shared_values")
            ).alias("n_categories"),
            (m * (F.col("misfit") + absent_fraction)).alias("chi2"),
            F.sqrt(
                (F.col("association") + absent_fraction) * F.try_divide(m, n + m)
            ).alias("cramers_v"),
            F.sqrt(
                F.abs(F.col("divergence") + absent_fraction * F.log(F.lit(2.0))) / 2
            ).alias("jensen_shannon"),
        )
        return metrics.withColumn(
            "p_value", chi_squared_p_value(F.col("chi2"), F.col("n_categories") - 1)
        )

    def verdicts(self) -> DataFrame:
        """Return the ``test`` used, its ``measure`` and a ``drifted`` flag per period and feature.

        The test is selected by feature type and reference sample size.
        """
        is_large_sample = F.col("n_reference") >= LARGE_SAMPLE_THRESHOLD

        def flag_drift(
            test_results: DataFrame, small_sample_test: str, distance_col: str
        ) -> DataFrame:
            is_drifted = F.when(
                is_large_sample, F.col(distance_col) >= DRIFT_DISTANCE_THRESHOLD
            ).otherwise(F.col("p_value") < DRIFT_P_VALUE)
            return test_results.select(
                *PERIOD_FEATURE_KEYS,
                "n_reference",
                "n_production",
                F.when(is_large_sample, distance_col)
                .otherwise(small_sample_test)
                .alias("test"),
                F.when(is_large_sample, F.col(distance_col))
                .otherwise(F.col("p_value"))
                .alias("measure"),
                F.coalesce(is_drifted, F.lit(False)).alias("drifted"),
            )

        numeric_results = flag_drift(self.numeric_tests(), "ks", "wasserstein")
        return numeric_results.union(
            flag_drift(self.categorical_tests(), "chi2", "jensen_shannon")
        )

    def stability(self) -> DataFrame:
        """Compute the population stability index ``psi`` and its severity ``band`` per period and feature.

        Numeric features are binned by reference decile, and categorical features by category.
        """

        def compute_psi_term(
            reference_count: Column, production_fraction: Column
        ) -> Column:
            r = F.greatest(
                reference_count / F.col("n_reference"), F.lit(MIN_BIN_FRACTION)
            )
            p = F.greatest(production_fraction, F.lit(MIN_BIN_FRACTION))
            return (p - r) * F.log(p / r)

        # Compute a baseline PSI as if every production bin were empty, then correct it for the non-empty bins.
        reference = self._binned(self.reference)
        production = self._binned(self.production)
        sample_sizes = self._sizes([*self.numeric, *self.categorical])
        baseline_psi = (
            reference.join(
                F.broadcast(sample_sizes.select("feature", "n_reference").distinct()),
                "feature",
            )
            .groupBy("feature")
            .agg(F.sum(compute_psi_term(F.col("n"), F.lit(0.0))).alias("if_empty"))
        )
        correction = compute_psi_term(
            F.col("r"), F.col("p") / F.col("n_production")
        ) - compute_psi_term(F.col("r"), F.lit(0.0))
        corrections = (
            _join_category_counts(reference, production, sample_sizes)
            .groupBy(*PERIOD_FEATURE_KEYS)
            .agg(F.sum(correction).alias("correction"))
        )
        psi = F.abs(F.col("if_empty") + F.col("correction"))
        return (
            sample_sizes.join(corrections, PERIOD_FEATURE_KEYS, "left")
            .join(baseline_psi, "feature", "left")
            .select(
                *PERIOD_FEATURE_KEYS,
                psi.alias("psi"),
                bucketize_inclusive(psi, PSI_THRESHOLDS, "stable").alias("band"),
            )
        )

    def distributions(self) -> DataFrame:
        """Return reference and production counts and proportions per feature and ``bucket``, across all periods.

        Numeric bins also include their edges.
        """
        counts = (
            self._binned(self.reference)
            .select("feature", "category", F.col("n").alias("r"), F.lit(0).alias("p"))
            .union(
                self._binned(self.production).select(
                    "feature", "category", F.lit(0), "n"
                )
            )
            .groupBy("feature", F.col("category").alias("bucket"))
            .agg(F.sum("r").alias("n_reference"), F.sum("p").alias("n_production"))
        )
        totals = (
            self._sizes([*self.numeric, *self.categorical])
            .groupBy("feature")
            .agg(F.max("n_reference").alias("n"), F.sum("n_production").alias("m"))
        )
        bin_edges = create_local_dataframe(
            counts.sparkSession,
            [
                (name, str(bin_index), lower, upper)
                for name, edges in self._edges.items()
                for bin_index, (lower, upper) in enumerate(
                    zip([None, *edges], [*edges, None], strict=True)
                )
            ],
            "feature string, bucket string, lower_edge double, upper_edge double",
        )
        return (
            counts.join(F.broadcast(totals), "feature")
            .withColumn("reference_share", F.try_divide("n_reference", "n"))
            .withColumn("production_share", F.try_divide("n_production", "m"))
            .drop("n", "m")
            .join(F.broadcast(bin_edges), ["feature", "bucket"], "left")
        )

    @property
    def _both_sides(self) -> DataFrame:
        """The union of production and reference counts, where reference rows have a null period."""
        return self.production.unionByName(self.reference, allowMissingColumns=True)

    @cached_property
    def _totals(self) -> dict[tuple[date | None, str], tuple[int, int]]:
        """The non-null count and distinct count per period and feature in ``_both_sides``."""
        is_not_null = F.col("number").isNotNull() | F.col("category").isNotNull()
        n_values = coalesce_zero(F.sum(F.when(is_not_null, F.col("n"))))
        totals = self._both_sides.groupBy(*PERIOD_FEATURE_KEYS).agg(
            n_values, F.count_if(is_not_null)
        )
        max_rows = MAX_PERIODS * (len(self.numeric) + len(self.categorical))
        return {
            (period, name): (n, n_distinct)
            for period, name, n, n_distinct in collect_at_most(
                totals, max_rows, "periods of features"
            )
        }

    @property
    def _periods(self) -> list[date]:
        return sorted(
            {period for period, _ in self._totals if period}
            | set(self.required_periods)
        )

    def _sizes(self, features: Sequence[str]) -> DataFrame:
        """Return ``_totals`` as a DataFrame with one row per period and feature; ``MAX_PERIODS`` bounds its size."""
        return create_local_dataframe(
            self.reference.sparkSession,
            [
                (
                    period,
                    name,
                    *self._totals.get((None, name), (0, 0)),
                    *self._totals.get((period, name), (0, 0)),
                )
                for period in self._periods
                for name in features
            ],
            "period date, feature string, n_reference bigint, reference_values bigint, "
            "n_production bigint, production_values bigint",
        )

    @cached_property
    def _edges(self) -> dict[str, list[float]]:
        """The bin edges of each numeric feature, taken from its distinct reference deciles."""
        cumulative = with_running_totals(
            self.reference.dropna(subset="number"), ["feature"], ["number"], ["n"]
        )
        decile_conditions = [
            F.col("running_n") * N_BINS >= F.col("total_n") * k
            for k in range(1, N_BINS)
        ]
        deciles = F.array(
            *[
                F.min(F.when(condition, F.col("number")))
                for condition in decile_conditions
            ]
        )
        return dict(
            cumulative.groupBy("feature").agg(F.array_distinct(deciles)).collect()
        )

    def _binned(self, counts: DataFrame) -> DataFrame:
        """Drop missing values and aggregate counts by bin, using the bin index as ``category`` for numeric values."""
        bin_exprs = [
            F.when(
                F.col("feature") == name,
                sum_columns(flag(F.col("number") > edge) for edge in edges),
            )
            for name, edges in self._edges.items()
        ]
        bucket = F.coalesce(
            "category",
            F.when(F.col("number").isNotNull(), F.coalesce(*bin_exprs, F.lit(0))).cast(
                "string"
            ),
        )
        bucketed = (
            counts.withColumn("category", bucket)
            .drop("number")
            .dropna(subset="category")
        )
        return bucketed.groupBy(*bucketed.drop("n").columns).agg(F.sum("n").alias("n"))


def get_common_fields(
    reference: Reference,
    production: DataFrame,
    fields: Sequence[str] = MONITORED_FIELDS,
) -> list[str]:
    reference_fields = (
        MONITORED_FIELDS
        if isinstance(reference, ReferenceProfile)
        else reference.columns
    )
    return [
        name
        for name in fields
        if name in reference_fields and name in production.columns
    ]


def summarize_drift(drift_results: DataFrame) -> DataFrame:
    """Return the drifted features, their fraction of all features and a dataset-level drift flag per period."""
    drift_share = F.count_if("drifted") / F.count("*")
    drifted_features = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("feature")))
    )
    return drift_results.groupBy("period").agg(
        F.array_join(drifted_features, ",").alias("drifted_features"),
        drift_share.alias("drift_share"),
        (drift_share >= DRIFT_SHARE_THRESHOLD).alias("drift_detected"),
    )


def compare_missing_rates(
    reference: DataFrame, production: DataFrame, fields: Sequence[str], by: str
) -> DataFrame:
    """How often each field is null or NaN per value of ``by`` in production, against the reference."""

    def compute_missing_rates(
        df: DataFrame, keys: Sequence[str], rate_col: str
    ) -> DataFrame:
        null_count_exprs = [
            F.count_if(F.col(name).isNull()).alias(name) for name in fields
        ]
        counts = (
            replace_nan_with_null(df)
            .groupBy(*keys)
            .agg(F.count("*").alias("n"), *null_count_exprs)
        )
        unpivoted = counts.unpivot([*keys, "n"], list(fields), "feature", "n_missing")
        return unpivoted.withColumn(rate_col, F.try_divide("n_missing", "n")).drop("n")

    reference_rates = F.broadcast(
        compute_missing_rates(reference, [], "reference_rate").drop("n_missing")
    )
    joined = compute_missing_rates(production, [by], "production_rate").join(
        reference_rates, "feature"
    )
    return joined.select(
        by,
        "feature",
        "n_missing",
        "reference_rate",
        "production_rate",
        (F.col("production_rate") - F.col("reference_rate")).alias("rate_change"),
        F.try_divide("production_rate", "reference_rate").alias("rate_ratio"),
    )


def _join_category_counts(
    reference: DataFrame, production: DataFrame, sample_sizes: DataFrame
) -> DataFrame:
    """Return each production category with its counts ``p`` and ``r``, skipping features with no reference values."""
    return (
        production.dropna(subset="category")
        .join(
            F.broadcast(sample_sizes.filter(F.col("n_reference") > 0)),
            PERIOD_FEATURE_KEYS,
        )
        .join(
            reference.select("feature", "category", F.col("n").alias("r")),
            ["feature", "category"],
            "left",
        )
        .withColumns({"p": F.col("n"), "r": coalesce_zero("r")})
    )
