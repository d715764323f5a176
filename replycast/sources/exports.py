"""Readers for campaign exports: CSV files whose headers differ from file to file.

Spark's CSV reader uses one header for all files, matches columns by position and pads short records. Each file is
therefore split into records and fields with regular expressions, and its columns are resolved by name. Files in a
directory are read line by line, so task memory does not depend on file size.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replycast.fields import LEAD_FIELDS, NUMERIC_FIELDS
from replycast.functions.numbers import finite, flag, coalesce_zero
from replycast.functions.text import has_content, strip_whitespace
from replycast.sources.outputs import JobOutput
from replycast.sources.raw_files import read_landed_files, read_ordered_lines
from replycast.sources.storage import checkpointed

EXPORT_SCHEMA = {
    "contact_ref": "string",
    "campaign_name": "string",
    "email": "string",
    "firstname": "string",
    "lastname": "string",
    "jobtitle": "string",
    "companyname": "string",
    "companysize": "string",
    "companyfoundedon": "double",
    "location": "string",
    "summary": "string",
    "skills": "string",
    "laststate": "string",
    "status": "string",
}
CONTACT_SCHEMA = EXPORT_SCHEMA | {
    "phone": "string",
    "profileurl": "string",
    "picture": "string",
    "companypicture": "string",
    "tagline": "string",
    "icebreaker": "string",
    "companydescription": "string",
    "companyspecialties": "string",
    "timezone": "string",
    "companytype": "string",
    "industry": "string",
    "companyindustry": "string",
    "languages": "string",
    "companylocation": "string",
    "emailstatus": "string",
}
LEAD_FILE_SCHEMA = EXPORT_SCHEMA | {
    name: "double" if name in NUMERIC_FIELDS else "string" for name in LEAD_FIELDS
}
HEADER_NAMES = {"contact_ref": "_id"}
RECORDS_PER_TASK = 10_000

_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
_NUMBER = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_exports(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    schema: Mapping[str, str] = EXPORT_SCHEMA,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Read exports from ``export_dir``, or from the landing table by default. See ``parse_exports`` for the output."""
    if not export_dir:
        return parse_exports(
            read_landed_files(spark, data_dir, "export"), schema, aliases
        )
    return _parse_records(
        _merge_multiline_records(
            read_ordered_lines(spark, export_dir),
            _parse_header("record", schema, aliases),
        ),
        schema,
    )


def parse_exports(
    files: DataFrame,
    schema: Mapping[str, str] = EXPORT_SCHEMA,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse each file's ``body`` into one typed row per record, with its other columns and a zero-based ``record_no``.

    ``malformed_record`` holds the raw text of a record whose field count differs from its header's, and is null
    otherwise. Empty fields, unparseable numbers, and columns not found by name or any of their ``aliases`` are null.
    """
    body = F.ltrim("body", F.lit(_BYTE_ORDER_MARK))
    records = (
        files.withColumn(
            "records",
            F.filter(F.regexp_extract_all(body, F.lit(_RECORD), 0), has_content),
        )
        .withColumn("header", F.get("records", 0))
        .withColumn("layout", _parse_header("header", schema, aliases))
    )
    indexed_records = F.posexplode(F.slice("records", 2, F.size("records"))).alias(
        "record_no", "record"
    )
    return _parse_records(
        records.select(*files.drop("body").columns, "layout", indexed_records), schema
    )


def quarantine_malformed(
    records: DataFrame, output: JobOutput
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine malformed records with their file metadata, and return the valid records and the quarantine count."""
    records = checkpointed(records)
    is_valid = F.col("malformed_record").isNull()
    malformed = records.filter(~is_valid).select(
        "file_id", "file_name", "landed_at", "record_no", "malformed_record"
    )
    _, quarantine_metrics = output.publish_measured(
        "quarantined_records", malformed, n_quarantined=F.count("*")
    )
    return records.filter(is_valid).drop("malformed_record"), quarantine_metrics


def _parse_header(
    header: str, schema: Mapping[str, str], aliases: Mapping[str, Sequence[str]] | None
) -> Column:
    """Parse a header into a struct of its field count (``width``) and the ``positions`` of the schema's columns."""

    def build_layout(header_names: Column) -> Column:
        def find_position(column: str) -> Column:
            candidate_names = [
                HEADER_NAMES.get(column, column),
                *(aliases or {}).get(column, ()),
            ]
            positions = [
                F.when(
                    F.array_contains(header_names, name),
                    F.array_position(header_names, name),
                )
                for name in candidate_names
            ]
            return F.coalesce(*positions).cast("int") - 1

        return F.struct(
            F.size(header_names).alias("width"),
            F.array(*map(find_position, schema)).alias("positions"),
        )

    normalised_names = F.transform(
        _fields(F.col(header)), lambda field: _normalise_column_name(_unquote(field))
    )
    return F.transform(F.array(normalised_names), build_layout)[0]


def _merge_multiline_records(lines: DataFrame, layout: Column) -> DataFrame:
    """Merge lines spanned by a quoted field into records, each with its ``record_no`` and its file's ``layout``.

    Each line either resets the quote state (its end state is independent of its start state), preserves it or toggles
    it. The state after any line can therefore be derived from the last reset and the number of toggles since.
    """
    file_columns = lines.drop("order", "line").columns
    file_window = (
        Window.partitionBy("file_id")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opens_quote, stays_quoted = (
        flag(F.concat(F.lit(prefix), "line").rlike(_ENDS_IN_QUOTES))
        for prefix in ("", '"')
    )
    reset_state = F.when(
        F.col("opens") == F.col("stays"), F.col("opens") + F.col("flips")
    )
    ends_record = (
        1
        - (
            coalesce_zero(F.last(reset_state, ignorenulls=True).over(file_window))
            + F.col("flips")
        )
        % 2
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("order", "line")))["line"], "\n"
    )
    return (
        lines.withColumns({"opens": opens_quote, "stays": stays_quoted})
        .withColumn(
            "flips", F.count_if(F.col("opens") > F.col("stays")).over(file_window)
        )
        .withColumn("ends_record", ends_record)
        .withColumn(
            "records_before",
            F.sum("ends_record").over(file_window) - F.col("ends_record"),
        )
        .groupBy(*file_columns, "records_before")
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
        .filter(has_content("record"))
        .withColumnRenamed("records_before", "order")
        .withColumn("record_no", F.row_number().over(file_window) - 2)
        .withColumn("layout", F.when(F.col("record_no") < 0, layout))
        .select(
            *file_columns,
            F.first("layout").over(file_window).alias("layout"),
            "record_no",
            "record",
        )
        .filter(F.col("record_no") >= 0)
    )


def _parse_records(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    repartitioned = records.repartition(
        "file_id", F.floor(F.col("record_no") / RECORDS_PER_TASK)
    )
    return repartitioned.withColumn("fields", _fields(F.col("record"))).select(
        *records.drop("layout", "record").columns,
        F.when(F.size("fields") != F.col("layout.width"), F.col("record")).alias(
            "malformed_record"
        ),
        *[
            _cast_field(
                F.get("fields", F.col("layout.positions")[index]), data_type
            ).alias(name)
            for index, (name, data_type) in enumerate(schema.items())
        ],
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _normalise_column_name(name: Column) -> Column:
    return F.translate(
        strip_whitespace(name),
        string.ascii_uppercase + " ",
        string.ascii_lowercase + "_",
    )


def _cast_field(field: Column, data_type: str) -> Column:
    value = F.when(~field.isin("", '""'), _unquote(field))
    # A cast alone would also accept Java numeric literals such as 1999d.
    return (
        finite(F.when(value.rlike(_NUMBER), value).try_cast("double"))
        if data_type == "double"
        else value
    )
