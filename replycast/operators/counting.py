"""Single-pass value counts for multiple columns, used to fit encoders and measure drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import finite


def value_counts(
    df: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    keys: Sequence[str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Compute the count ``n`` and any extra aggregations, grouped by ``keys``, ``feature`` and value.

    Each value is stored in ``number`` or ``category``. Both are null in the row counting null and non-finite values.
    """

    def build_struct(name: str, number: Column, category: Column) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            number.alias("number"),
            category.alias("category"),
        )

    null_number = F.lit(None).cast("double")
    null_category = F.lit(None).cast("string")
    feature_structs = [
        build_struct(name, finite(name), null_category) for name in numeric
    ]
    feature_structs += [
        build_struct(name, null_number, F.col(name).cast("string"))
        for name in categorical
    ]
    return (
        df.select("*", F.inline(F.array(*feature_structs)))
        .groupBy(*keys, "feature", "number", "category")
        .agg(
            F.count("*").alias("n"),
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
        )
    )
