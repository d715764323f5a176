"""Strictly typed access to JSON.

Spark's JSON reader coerces between numbers and strings where it can. These helpers return null on a JSON type
mismatch instead, without affecting the rest of the document.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from replycast.functions.numbers import finite


def parse_json_document(spark: SparkSession, text: Column) -> Column:
    """Parse the text into a variant, returning null unless it is exactly one JSON value.

    Duplicate keys keep their last value. Spark supports this only through a session config, which this function sets.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value, so append a random sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    # Evaluate both elements unconditionally so Spark can reuse a single parse.
    return F.get(
        F.array(F.try_variant_get(wrapped, "$[0]", "variant")),
        F.when(is_single_value, 0),
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def members(value: Column) -> Column:
    """Convert a JSON object to a map, or return null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def record(value: Column, keys: Iterable[str]) -> Column:
    """Extract the given keys of a JSON object into a struct in a single pass, or return null for any other type."""
    return F.try_variant_get(
        value, "$", f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"
    )


def get_json_field(value: Column, key: str) -> Column:
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def cast_json_value(
    value: Column, data_type: str, quoted_numbers: bool = False
) -> Column:
    """Cast a JSON value to ``string``, ``int`` or finite ``double``, returning null on a JSON type mismatch."""
    variant_type = F.schema_of_variant(value)
    type_matches = {
        "string": variant_type == "STRING",
        "int": variant_type == "BIGINT",
        "double": ~variant_type.isin("STRING", "BOOLEAN"),
    }[data_type]
    if quoted_numbers:
        type_matches = type_matches | (variant_type == "STRING")
    converted = F.try_variant_get(value, "$", data_type)
    return F.when(
        type_matches, finite(converted) if data_type == "double" else converted
    )
