"""DuckDB SQL fragments shared across job queries."""

from collections.abc import Iterable

IS_REPLY = "IN ('networkReplied', 'networkInterested')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def stacked(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def not_nan(value: str) -> str:
    return f"(CASE WHEN NOT isnan(({value})::DOUBLE) THEN {value} END)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def week(timestamp: str) -> str:
    return f"date_trunc('week', {to_utc(timestamp)})::DATE"


def json_text(document: str, path: str) -> str:
    return f"(CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END)"


def json_number(document: str, path: str, sql_type: str = "DOUBLE") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    text = f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN json_extract_string({document}, '{path}') END"
    return f"try_cast({text} AS {sql_type})"


def log_objects(kind: str) -> str:
    """Build SQL that selects ``file_id`` and ``line`` for each JSON object in the landed logs of the given ``kind``."""
    return f"""
        SELECT file_id, line
        FROM (SELECT file_id, unnest(string_split(body, chr(10))) AS line FROM landing_files WHERE kind = '{kind}')
        WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
    """
