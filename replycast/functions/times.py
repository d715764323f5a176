"""UTC date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_DATETIME_SECOND_PATTERN = rf"{_DATETIME_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to the timestamp, rounded down."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_micros(periods_since_epoch(timestamp, HOUR_MICROS) * HOUR_MICROS)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY_MICROS))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    epoch_day = periods_since_epoch(timestamp, DAY_MICROS)
    return F.date_from_unix_date(epoch_day - F.pmod(epoch_day + 3, F.lit(7)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    normalized = (
        F.when(text.rlike(rf"{_DATETIME_SECOND_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATETIME_SECOND_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"{_DATETIME_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, _DATETIME_MINUTE_PATTERN, "$0:00"),
        )
        .when(
            text.rlike(rf"{_DATETIME_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
