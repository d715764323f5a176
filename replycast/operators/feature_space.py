"""A model's fixed, ordered features, and how each is computed from a raw lead.

Features are stored in a single array column. Their names embed category values, which may differ only in case or
contain arbitrary characters, so they are not safe to use as column names.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.fields import NUMERIC_FIELDS, ONE_HOT_FIELDS, TARGET_ENCODED_FIELDS
from replycast.functions.lead_features import (
    TEXT_FEATURES,
    company_features,
    interaction_features,
    text_features,
)
from replycast.functions.numbers import finite, nan_to_null
from replycast.functions.text import coalesce_unknown
from replycast.operators import encoding
from replycast.operators.columns import split_columns_by_type, add_missing_lead_fields
from replycast.operators.counting import value_counts
from replycast.operators.profiling import MAX_MISSING_SHARE, ONE_HOT_BELOW
from replycast.session import run_concurrently
from replycast.sources import storage
from replycast.sources.tables import collect_at_most


class FeatureKind(StrEnum):
    """How a feature is derived from its source field: numeric value, target encoding, one-hot indicator, or absent."""

    NUMBER = "number"
    RATE = "rate"
    INDICATOR = "indicator"
    ABSENT = "absent"


@dataclass(frozen=True)
class Feature:
    """A single model feature. ``fill`` is the value imputed for a missing number or an unseen category."""

    name: str
    kind: FeatureKind
    source: str | None = None
    category: str | None = None
    fill: float = 0.0

    @classmethod
    def from_name(cls, name: str, fill_value: float | None) -> "Feature":
        """Infer a feature's definition from its name in a stored model. Features with no source field are always 0."""
        if name in NUMERIC_FIELDS + TEXT_FEATURES:
            return cls(name, FeatureKind.NUMBER, name, fill=fill_value or 0.0)
        if name in TARGET_ENCODED_FIELDS:
            return cls(name, FeatureKind.RATE, name, fill=fill_value or 0.0)
        for field in ONE_HOT_FIELDS:
            if name.startswith(f"{field}_"):
                return cls(
                    name, FeatureKind.INDICATOR, field, name.removeprefix(f"{field}_")
                )
        return cls(name, FeatureKind.ABSENT)


@dataclass(frozen=True)
class FeatureSpace:
    """Ordered features and their target-encoding rates. Infinite values are optionally treated as missing."""

    features: tuple[Feature, ...]
    rates: encoding.TargetRates | None = None
    fills_infinities: bool = True

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def names_from(self, sources: Sequence[str]) -> list[str]:
        return [feature.name for feature in self.features if feature.source in sources]

    def transform(self, leads: DataFrame) -> DataFrame:
        """Add ``features``, an array of non-null doubles computed row by row. Missing columns are treated as null."""
        missing_cols = {feature.source for feature in self.features} - set(
            leads.columns
        )
        prepared_df = add_missing_lead_fields(leads) if missing_cols else leads
        for build_features in (text_features, company_features, interaction_features):
            if missing_cols := missing_cols - {None, *prepared_df.columns}:
                derived_cols = [
                    expr.alias(name)
                    for name, expr in build_features().items()
                    if name in missing_cols
                ]
                prepared_df = prepared_df.select("*", *derived_cols)
        if encoded_cols := [
            feature.source
            for feature in self.features
            if feature.kind == FeatureKind.RATE
        ]:
            prepared_df = self.rates.attach(prepared_df, encoded_cols)
        integer_cols = {
            name for name, dtype in prepared_df.dtypes if dtype in ("int", "bigint")
        }
        values = F.array(
            *[self._value(feature, integer_cols) for feature in self.features]
        ).cast("array<double>")
        return prepared_df.select(*leads.columns, values.alias("features"))

    def _value(self, feature: Feature, integer_cols: set[str]) -> Column:
        match feature.kind:
            case FeatureKind.NUMBER if feature.source in integer_cols:
                # Skip NaN checks for integers to keep the generated method small enough for JIT compilation.
                return F.coalesce(feature.source, F.lit(feature.fill))
            case FeatureKind.NUMBER:
                nullify_invalid = finite if self.fills_infinities else nan_to_null
                return F.coalesce(nullify_invalid(feature.source), F.lit(feature.fill))
            case FeatureKind.RATE:
                return F.coalesce(f"{feature.source}_rate", F.lit(feature.fill))
            case FeatureKind.INDICATOR:
                return (coalesce_unknown(feature.source) == feature.category).cast(
                    "double"
                )
        return F.lit(0.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``features.json`` and the ``rates`` table, if any, in the format that ``load`` reads."""
        metadata = {
            "features": list(map(asdict, self.features)),
            "fills_infinities": self.fills_infinities,
        }
        storage.write_json(spark, f"{path}/features.json", metadata)
        if self.rates:
            self.rates.table.write.parquet(f"{path}/rates")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        metadata = storage.read_json(spark, f"{path}/features.json")
        features = tuple(
            Feature(**{**entry, "kind": FeatureKind(entry["kind"])})
            for entry in metadata["features"]
        )
        has_rates = any(feature.kind == FeatureKind.RATE for feature in features)
        rates = (
            encoding.TargetRates.of(spark.read.parquet(f"{path}/rates"))
            if has_rates
            else None
        )
        return cls(features, rates, metadata["fills_infinities"])

    @classmethod
    def from_table(
        cls, model_features: DataFrame, version: str, required: bool = True
    ) -> "FeatureSpace":
        """Load a model version's features from ``model_features``. If ``required``, raise when none are found."""
        version_df = model_features.filter(F.col("model_version") == version)
        rows = collect_at_most(
            version_df.select("slot", "feature", "fill_value"),
            encoding.MAX_INDICATORS,
            "model inputs",
        )
        if required and not rows:
            raise LookupError(f"There is no stored model '{version}'.")
        features = tuple(
            Feature.from_name(name, fill_value) for _, name, fill_value in sorted(rows)
        )
        rates = encoding.TargetRates.of(
            version_df.select("feature", F.inline("encodings"))
        )
        return cls(features, rates, fills_infinities=False)


def fit_feature_space(
    train_df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FIELDS,
    derived: Sequence[str] = TEXT_FEATURES,
    one_hot: Sequence[str] = ONE_HOT_FIELDS,
    encoded: Sequence[str] = TARGET_ENCODED_FIELDS,
    label: str = "engaged",
) -> FeatureSpace:
    """Fit medians, categories and target rates. The ``derived`` text features are never missing and need no fitting."""
    counts = storage.checkpointed(
        value_counts(train_df, numeric, [*one_hot, *encoded], positives=F.sum(label))
    )
    return _fit_from_counts(counts, numeric, derived, one_hot, encoded)


def compute_profile_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    label: str = "engaged",
) -> DataFrame:
    """Compute the value counts used by ``fit_feature_space_from_profile``, grouped by ``keys``."""
    return value_counts(
        df, *split_columns_by_type(df.select(*columns)), keys, positives=F.sum(label)
    )


def fit_feature_space_from_profile(
    train_df: DataFrame,
    columns: Sequence[str],
    label: str = "engaged",
    counts: DataFrame | None = None,
) -> FeatureSpace:
    """Fit a feature space, dropping constant and mostly missing columns and one-hot encoding low-cardinality ones.

    Pass ``counts`` from ``compute_profile_counts`` to avoid rescanning the training data.
    """
    numeric, categorical = split_columns_by_type(train_df.select(*columns))
    counts = storage.checkpointed(
        compute_profile_counts(train_df, columns, label=label)
        if counts is None
        else counts
    )
    is_missing = F.col("number").isNull() & F.col("category").isNull()
    profile_df = counts.groupBy("feature").agg(
        (F.sum(F.when(is_missing, F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "missing_share"
        ),
        F.count_if(~is_missing).alias("n_distinct"),
        F.count_distinct(coalesce_unknown("category")).alias("n_categories"),
    )
    usable_df = profile_df.filter(
        (F.col("missing_share") <= MAX_MISSING_SHARE) & (F.col("n_distinct") > 1)
    )
    cardinalities = dict(usable_df.select("feature", "n_categories").collect())
    categorical = [name for name in categorical if name in cardinalities]
    return _fit_from_counts(
        counts,
        numeric=[name for name in numeric if name in cardinalities],
        derived=(),
        one_hot=[name for name in categorical if cardinalities[name] < ONE_HOT_BELOW],
        encoded=[name for name in categorical if cardinalities[name] >= ONE_HOT_BELOW],
    )


def _fit_from_counts(
    counts: DataFrame,
    numeric: Sequence[str],
    derived: Sequence[str],
    one_hot: Sequence[str],
    encoded: Sequence[str],
) -> FeatureSpace:
    medians, categories, (rates, prior) = run_concurrently(
        counts.sparkSession,
        [
            partial(encoding.fit_medians, counts, numeric),
            partial(encoding.fit_categories, counts, one_hot),
            partial(_fit_target_rates, counts, encoded),
        ],
    )
    indicators = encoding.build_indicator_mapping(categories)
    features = [
        Feature(name, FeatureKind.NUMBER, name, fill=medians.get(name, 0.0))
        for name in (*numeric, *derived)
    ]
    features += [
        Feature(name, FeatureKind.INDICATOR, field, category)
        for name, (field, category) in indicators.items()
    ]
    features += [Feature(name, FeatureKind.RATE, name, fill=prior) for name in encoded]
    return FeatureSpace(tuple(features), rates)


def _fit_target_rates(
    counts: DataFrame, fields: Sequence[str]
) -> tuple[encoding.TargetRates | None, float]:
    """Return the target-encoding rates and prior for ``fields``, or ``(None, 0.0)`` if there are no fields."""
    if not fields:
        return None, 0.0
    category_counts = counts.filter(F.col("feature").isin(*fields))
    prior = category_counts.agg(F.sum("positives") / F.sum("n")).first()[0] or 0.0
    return (
        encoding.TargetRates.of(
            storage.checkpointed(encoding.fit_target_encoding(category_counts, prior))
        ),
        prior,
    )
