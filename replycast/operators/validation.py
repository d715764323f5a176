"""Range and length checks that leads must pass before scoring. Null values pass every check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import flag, sum_columns

VALID_RANGES = {
    "llm_quality": (0, 100),
    "llm_engagement": (0, 1),
    "llm_decision_maker": (0, 1),
    "llm_company_fit": (0, 2),
}
MAX_LENGTHS = {"summary": 10_000, "skills": 5_000, "jobtitle": 500}


def is_valid() -> Column:
    return sum_columns(map(flag, _violation_conditions().values())) == 0


def validate_leads(leads: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``violations``, a comma-separated list of the fields that failed validation."""
    failed_fields = [
        F.when(condition, name)
        for name, condition in sorted(_violation_conditions().items())
    ]
    return leads.withColumns(
        {"is_valid": is_valid(), "violations": F.concat_ws(",", *failed_fields)}
    )


def valid_leads(leads: DataFrame) -> DataFrame:
    return leads.filter(is_valid())


def quarantined(leads: DataFrame) -> DataFrame:
    """Return the leads that failed validation, with their ``violations``."""
    return validate_leads(leads).filter(~F.col("is_valid")).drop("is_valid")


def _violation_conditions() -> dict[str, Column]:
    out_of_range = {
        name: ~F.col(name).between(low, high)
        for name, (low, high) in VALID_RANGES.items()
    }
    # Check the byte length first, which is O(1), so characters are only counted for long strings.
    too_long = {
        name: (F.octet_length(name) > limit) & (F.length(name) > limit)
        for name, limit in MAX_LENGTHS.items()
    }
    return out_of_range | too_long
