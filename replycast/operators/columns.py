"""Column utilities that inspect only the schema."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from replycast.fields import (
    LEAD_TYPES,
    COLUMN_ALIASES,
    PERSONAL_COLUMNS,
    TRACKING_COLUMNS,
)
from replycast.functions.numbers import nan_to_null


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be called {', '.join(duplicates)}.")
    return df.toDF(*names)


def drop_identifying_columns(
    contacts: DataFrame, drop_personal: bool = True, drop_tracking: bool = True
) -> DataFrame:
    """Drop personal and campaign-tracking columns, if present."""
    return contacts.drop(
        *(PERSONAL_COLUMNS if drop_personal else ()),
        *(TRACKING_COLUMNS if drop_tracking else ()),
    )


def dropped_columns(before_df: DataFrame, after_df: DataFrame) -> list[str]:
    return [name for name in before_df.columns if name not in after_df.columns]


def split_columns_by_type(
    df: DataFrame, exclude: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names as two lists."""
    fields = df.drop(*exclude).schema.fields
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_columns, [
        field.name for field in fields if field.name not in numeric_columns
    ]


def columns_per_type(df: DataFrame) -> dict[str, int]:
    return dict(Counter(dtype for _, dtype in df.dtypes))


def add_missing_lead_fields(leads: DataFrame) -> DataFrame:
    """Add any missing lead columns as typed nulls."""
    existing_columns = set(map(str.lower, leads.columns))
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LEAD_TYPES.items()
        if name not in existing_columns
    }
    return leads.withColumns(missing_columns) if missing_columns else leads


def resolve_column_aliases(contacts: DataFrame) -> DataFrame:
    """Populate each missing canonical column from its first available alias."""
    for canonical_name, aliases in COLUMN_ALIASES.items():
        if matches := [
            name for name in (canonical_name, *aliases) if name in contacts.columns
        ]:
            contacts = contacts.withColumn(canonical_name, F.col(matches[0]))
    return contacts


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {
            name: nan_to_null(quoted_col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
