"""Text helpers. Whitespace means Unicode whitespace, which Spark's ``trim`` does not handle."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from replycast.fields import UNKNOWN
from replycast.functions.numbers import as_column, coalesce_zero


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind keeps matching linear-time on long runs of internal whitespace.
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def has_content(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise."""
    return F.coalesce(as_column(text).rlike(r"(?U)\S"), F.lit(False))


def count_list_items(text: Column | str) -> Column:
    """Count comma-separated items, including empty ones. Return 0 for null."""
    return coalesce_zero(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    )


def contains_any_term(
    text: Column | str, terms: Iterable[str], whole_words: bool = False
) -> Column:
    """Check whether the text contains any of the terms, ignoring ASCII case."""
    word_boundary = r"\b" if whole_words else ""
    return as_column(text).rlike(
        f"(?i){word_boundary}(?:{'|'.join(map(re.escape, terms))}){word_boundary}"
    )


def coalesce_unknown(category: Column | str) -> Column:
    return F.coalesce(as_column(category), F.lit(UNKNOWN))
