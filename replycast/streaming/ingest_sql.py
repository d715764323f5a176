"""DuckDB SQL equivalents of the streaming ingest jobs' final results."""

from replycast.fields import LEAD_TYPES
from replycast.plans.shared_sql import json_number, json_text, log_objects, to_utc

_TIME = json_text("line", "$.timestamp")
_WITH_OFFSET = (
    f"if(regexp_matches({_TIME}, '(Z|[+-][0-9:]+)$'), {_TIME}, {_TIME} || 'Z')"
)
_CREATED_AT = to_utc(f"try_cast({_WITH_OFFSET} AS TIMESTAMPTZ)")
_INPUTS = {
    name: (
        json_text("line", f"$.input.{name}")
        if dtype == "string"
        else json_number("line", f"$.input.{name}", dtype.upper())
    )
    for name, dtype in LEAD_TYPES.items()
}

PREDICTION_LOG_INGEST = f"""
SELECT file_id, {_CREATED_AT} AS created_at, {json_number("line", "$.score")} AS score,
       {json_text("line", "$.label")} AS predicted_label, {json_number("line", "$.inference_ms")} AS inference_ms,
       {json_text("line", "$.model_version")} AS model_version,
       {_INPUTS["jobtitle"]} AS jobtitle, {_INPUTS["industry"]} AS industry, {_INPUTS["llm_quality"]} AS llm_quality,
       {" + ".join(f"({value} IS NOT NULL)::INTEGER" for value in _INPUTS.values())} AS input_fields
FROM ({log_objects("predictions")})
"""

REQUEST_LOG_INGEST = f"""
SELECT file_id, {_CREATED_AT} AS created_at, {json_text("line", "$.method")} AS http_method,
       coalesce({json_text("line", "$.endpoint")}, {json_text("line", "$.path")}) AS endpoint,
       {json_number("line", "$.status_code", "INTEGER")} AS status_code,
       coalesce({json_number("line", "$.response_ms")}, {json_number("line", "$.response_time_ms")}) AS response_ms
FROM ({log_objects("requests")})
"""
