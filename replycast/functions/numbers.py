"""Numeric helpers that safely handle nulls, NaN, infinities and division by zero."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce_zero(F.try_divide(numerator, denominator))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns, F.lit(0))


def first_match(
    cases: Mapping[str | int, Column], default: str | int | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in cases.items()],
        F.lit(default)
    )


def bucketize_inclusive(
    value: Column | str, bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first bucket with ``value >= bound``, or ``default`` if none match. Nulls are preserved."""
    value = as_column(value)
    return first_match(
        {
            **{bucket: value >= bound for bucket, bound in bounds.items()},
            default: value.isNotNull(),
        }
    )


def bucketize_exclusive(
    value: Column | str, bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first bucket with ``value > bound``, or ``default`` if none match. Nulls are preserved."""
    value = as_column(value)
    return first_match(
        {
            **{bucket: value > bound for bucket, bound in bounds.items()},
            default: value.isNotNull(),
        }
    )
