"""DuckDB reference queries for the enrichment jobs."""

from replycast.plans.shared_sql import WHITESPACE_PATTERN, json_number, json_text

_ANSWER_FIELDS = {
    "llm_quality": ("quality_score", "INTEGER"),
    "llm_engagement": ("engagement_score", "DOUBLE"),
    "llm_decision_maker": ("decision_maker_score", "DOUBLE"),
    "llm_company_fit": ("company_fit", "INTEGER"),
    "llm_seniority": ("seniority", "VARCHAR"),
    "llm_industry": ("industry", "VARCHAR"),
    "llm_geography": ("geography", "VARCHAR"),
    "llm_business_type": ("business_type", "VARCHAR"),
}


def _profile_line(label: str, value: str, display_value: str | None = None) -> str:
    is_populated = f"bool_or(NOT regexp_full_match({value}, '{WHITESPACE_PATTERN}*')) OVER (PARTITION BY export_id)"
    return f"CASE WHEN {is_populated} THEN concat('{label}: ', {display_value or value}) END"


def _answer_column(task: str, key: str, sql_type: str) -> str:
    value = text = json_text("item", f"$.{key}")
    if sql_type == "INTEGER":
        text = f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN {text} END"
    if sql_type != "VARCHAR":
        value = f"coalesce({json_number('item', f'$.{key}', sql_type)}, try_cast({text} AS {sql_type}))"
    return f"max({value}) FILTER (task = '{task}') AS {task}"


_CORE_LINES = f"""
    {_profile_line("Name", "concat(firstname, ' ', lastname)")}, {_profile_line("Title", "jobtitle")},
    {_profile_line("Company", "companyname")}, {_profile_line("Industry", "companyindustry")},
    {_profile_line("Company Size", "companysize")}, {_profile_line("Location", "location")}
"""
_EXTRA_LINES = f"""
    {_profile_line("Headline", "tagline")}, {_profile_line("Summary", "summary", "left(summary, 500)")},
    {_profile_line("Skills", "skills")}, {_profile_line("Note", "icebreaker")},
    {_profile_line("Company Info", "companydescription", "left(companydescription, 300)")},
    {_profile_line("Company Focus", "companyspecialties")}
"""

PROFILE_TEXTS = f"""
SELECT record_id,
       coalesce(nullif(concat_ws(chr(10), {_CORE_LINES}), ''), 'No profile data') AS core_text,
       coalesce(nullif(concat_ws(chr(10), {_CORE_LINES}, {_EXTRA_LINES}), ''), 'No profile data') AS extended_text
FROM campaign_contacts
"""

PROMPT_BATCHES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY row_no) - 1 AS place
    FROM campaign_contacts JOIN ({PROFILE_TEXTS}) USING (record_id)
)
SELECT export_id, (place // 10)::INTEGER AS batch_no, min(row_no) AS first_row_no, count(*)::INTEGER AS batch_size,
       string_agg(concat(place % 10, '. ', core_text), chr(10) ORDER BY place) AS batch_data
FROM numbered GROUP BY ALL
"""

ENRICHMENT_COST_ESTIMATE = f"""
WITH volume AS (
    SELECT export_id, count(*) AS n_batches, sum(ceil(length(batch_data) / 4))::BIGINT AS input_tokens,
           300 * count(*) AS output_tokens
    FROM ({PROMPT_BATCHES}) GROUP BY ALL
), priced AS (
    SELECT export_id, unnest(['gpt-4o-mini', 'gpt-4o', 'gpt-4-turbo']) AS llm_model, n_batches, input_tokens,
           output_tokens,
           (input_tokens * unnest([0.15, 5, 10]) + output_tokens * unnest([0.6, 15, 30]))::DOUBLE / 1e6 AS cost_usd
    FROM volume
)
SELECT *, cost_usd <= 10 AS within_budget FROM priced
"""

_CALLS_CTES = """
parsed AS (SELECT *, CASE WHEN json_valid(reply) THEN reply::JSON END AS document FROM enrichment_calls),
listed AS (
    SELECT *, CASE WHEN json_type(document) <> 'OBJECT' THEN document
                   WHEN len(json_keys(document)) = 0 THEN '[]'::JSON
                   WHEN list_contains(json_keys(document), 'results') THEN json_extract(document, '$.results')
                   ELSE json_extract(document, '$.*')[1] END AS items
    FROM parsed
),
calls AS (
    SELECT *, coalesce(json_type(items) = 'ARRAY', false) AS has_list,
           (document IS NOT NULL)::INTEGER * (
               coalesce(prompt_tokens, 0) * CASE llm_model WHEN 'gpt-4o' THEN 5 WHEN 'gpt-4-turbo' THEN 10 ELSE 0.15 END
               + coalesce(completion_tokens, 0)
                 * CASE llm_model WHEN 'gpt-4o' THEN 15 WHEN 'gpt-4-turbo' THEN 30 ELSE 0.6 END
           ) AS micro_usd
    FROM listed
)
"""

_ITEMS_CTES = f"""
{_CALLS_CTES},
unnested AS (
    SELECT *, unnest(json_extract(items, '$[*]')) AS item,
           generate_subscripts(json_extract(items, '$[*]'), 1) AS place
    FROM calls WHERE has_list
),
indexed AS (SELECT *, {json_number("item", "$.index", "BIGINT")} AS item_index FROM unnested),
winners AS (
    SELECT export_id, task, batch_start + item_index AS row_no, item
    FROM indexed WHERE item_index BETWEEN 0 AND batch_size - 1
    QUALIFY row_number() OVER (PARTITION BY export_id, task, row_no ORDER BY call_id DESC, place DESC) = 1
)
"""

APPLY_ENRICHMENT_REPLIES = f"""
WITH {_ITEMS_CTES}
SELECT record_id, {", ".join(_answer_column(task, *field_spec) for task, field_spec in _ANSWER_FIELDS.items())}
FROM campaign_contacts LEFT JOIN winners USING (export_id, row_no) GROUP BY record_id
"""

ENRICHMENT_USAGE_SUMMARY = f"""
WITH {_CALLS_CTES},
marked AS (SELECT *, attempt = max(attempt) OVER (PARTITION BY session_id, batch_start) AS is_last FROM calls)
SELECT task, llm_model, count(*) AS n_attempts, count(document) AS n_calls,
       sum((document IS NOT NULL)::INTEGER * (coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)))::BIGINT
           AS total_tokens,
       sum(micro_usd)::DOUBLE / 1e6 AS cost_usd,
       count(*) FILTER (is_last) AS n_batches,
       count(*) FILTER (is_last AND NOT has_list) AS n_failed_batches,
       coalesce(sum(batch_size) FILTER (is_last AND has_list), 0)::BIGINT AS rows_processed
FROM marked GROUP BY ALL
"""

ENRICHMENT_BUDGET_CUTOFF = f"""
WITH {_CALLS_CTES},
running AS (
    SELECT *, sum(micro_usd) OVER (PARTITION BY session_id ORDER BY call_id) - micro_usd AS spent_before FROM calls
),
limited AS (SELECT *, unnest([1000, 5]) AS limit_cents FROM running),
judged AS (SELECT *, spent_before >= limit_cents * 10000 AS refused FROM limited)
SELECT session_id, limit_cents, count(*) FILTER (NOT refused) AS n_allowed, count(*) FILTER (refused) AS n_refused,
       (sum(micro_usd) FILTER (NOT refused))::DOUBLE / 1e6 AS spent_usd,
       min(call_id) FILTER (refused) AS first_refused_call_id
FROM judged GROUP BY ALL
"""

ENRICHMENT_RESUME_BACKLOG = f"""
WITH {_ITEMS_CTES},
due AS (SELECT record_id, unnest({list(_ANSWER_FIELDS)}) AS task, export_id, row_no FROM campaign_contacts),
owed AS (SELECT * FROM due ANTI JOIN winners USING (export_id, task, row_no))
SELECT owed.*, count(call_id) AS n_attempts, if(count(call_id) = 0, 'never_sent', 'no_answer') AS reason
FROM owed LEFT JOIN enrichment_calls AS sent
    ON sent.export_id = owed.export_id AND sent.task = owed.task
    AND row_no BETWEEN batch_start AND batch_start + batch_size - 1
GROUP BY ALL
"""
