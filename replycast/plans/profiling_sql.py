"""DuckDB SQL reference queries for the profiling jobs."""

from itertools import combinations

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from replycast.plans.shared_sql import WHITESPACE_PATTERN, finite, not_nan, stacked

_NON_TEXT_COLUMNS = "('record_id', 'export_id', 'row_no', 'exported_at', 'lead_id', 'campaign_id', 'companyfoundedon')"
_UNPIVOTED_VALUES = f"""
    SELECT column_name, cell
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE ({not_nan("companyfoundedon")} AS companyfoundedon) FROM campaign_contacts)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
"""
_FEATURE_PAIRS = " UNION ALL ".join(
    f"""SELECT {pair_index} AS pair, '{a}' AS feature_a, '{b}' AS feature_b,
               {finite(a)} + 0 * {finite(b)} AS x, {finite(b)} + 0 * {finite(a)} AS y FROM training_leads"""
    for pair_index, (a, b) in enumerate(combinations(NUMERIC_FIELDS, 2))
)


def _frequencies(alias: str, values_sql: str) -> str:
    return f"""
        SELECT column_name, {alias}, count(*) AS frequency,
               100 * frequency / sum(frequency) OVER (PARTITION BY column_name) AS percentage,
               row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, {alias}) AS place
        FROM ({values_sql}) AS cells(column_name, {alias}) WHERE {alias} IS NOT NULL GROUP BY column_name, {alias}
    """


COLUMN_QUALITY_PROFILE = f"""
WITH counts AS (SELECT column_name, cell, count(*) AS n FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_missing,
       n_missing / sum(n) AS missing_share, count(*) AS n_distinct,
       CASE WHEN column_name NOT IN {_NON_TEXT_COLUMNS} THEN first(cell ORDER BY n DESC, cell NULLS FIRST) END AS top_value,
       max(n) / sum(n) AS top_share, n_distinct <= 1 AS is_constant,
       top_share >= 0.98 AND NOT is_constant AS is_quasi_constant,
       CASE WHEN missing_share >= 0.8 THEN 'high' WHEN missing_share >= 0.4 THEN 'moderate' ELSE 'low' END
           AS missing_level
FROM counts GROUP BY column_name
"""

VALUE_FREQUENCIES = _frequencies(
    "category",
    stacked(
        "SELECT '$', $ FROM campaign_contacts",
        [
            "industry",
            "jobtitle",
            "companysize",
            "companylocation",
            "laststate",
            "status",
        ],
    ),
)

LIST_VALUE_FREQUENCIES = _frequencies(
    "entry",
    stacked(
        rf"""SELECT '$', nullif(regexp_replace(unnest(string_split($, ',')), '\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\z', '', 'g'), '')
             FROM campaign_contacts""",
        ["skills", "languages", "companyspecialties"],
    ),
)

ENGAGEMENT_RATE_BY_CATEGORY = stacked(
    """SELECT '$' AS feature, $ AS category, count(*) AS n, sum(engaged)::BIGINT AS n_engaged,
              avg(engaged) AS engagement_rate
       FROM training_leads WHERE $ IS NOT NULL GROUP BY $""",
    [*CATEGORICAL_FIELDS, "jobtitle"],
)

CORRELATED_FEATURE_PRUNING = f"""
WITH RECURSIVE pairs AS (
    SELECT pair, feature_a, feature_b, count(x) AS n, abs({finite("corr(x, y)")}) AS abs_corr
    FROM ({_FEATURE_PAIRS}) GROUP BY ALL
), weights AS (
    SELECT feature, sum(abs_corr) / (count(abs_corr) + 1) AS weight
    FROM (SELECT unnest([feature_a, feature_b]) AS feature, abs_corr FROM pairs) GROUP BY feature
), strong AS (
    SELECT pair, feature_a, feature_b, row_number() OVER (ORDER BY abs_corr DESC, pair) AS step,
           if(a.weight >= b.weight, feature_a, feature_b) AS heavier
    FROM pairs JOIN weights a ON a.feature = feature_a JOIN weights b ON b.feature = feature_b
    WHERE abs_corr >= 0.8
), visits(step, gone) AS (
    SELECT 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT strong.step, list_append(gone, if(list_has_any(gone, [feature_a, feature_b]), NULL, heavier))
    FROM visits JOIN strong ON strong.step = visits.step + 1
)
SELECT pairs.feature_a, pairs.feature_b, n, abs_corr, gone[-1] AS dropped
FROM pairs LEFT JOIN strong USING (pair) LEFT JOIN visits USING (step)
"""

RANK_CORRELATION_PAIRS = f"""
WITH ranked AS (
    SELECT feature_a, feature_b, x,
           rank() OVER (PARTITION BY pair ORDER BY x) + (count(*) OVER (PARTITION BY pair, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY pair ORDER BY y) + (count(*) OVER (PARTITION BY pair, y) - 1) / 2 AS rank_y
    FROM ({_FEATURE_PAIRS})
)
SELECT feature_a, feature_b, count(x) AS n, {finite("corr(rank_x, rank_y) FILTER (x IS NOT NULL)")} AS rank_corr,
       coalesce(abs(rank_corr) >= 0.8, false) AS is_high
FROM ranked GROUP BY feature_a, feature_b
"""

FEATURE_CLEANUP_PLAN = f"""
SELECT column_name, avg((cell IS NULL)::INTEGER) AS missing_share, count(DISTINCT cell) AS n_distinct,
       CASE WHEN column_name IN ('email', 'firstname', 'lastname', 'phone', 'profileurl', 'picture', 'companypicture')
                THEN 'drop_personal'
            WHEN column_name IN ('emailstatus', 'laststate', 'status') THEN 'drop_tracking'
            WHEN column_name IN ('companyname', 'tagline', 'summary', 'skills', 'companydescription',
                                 'companyspecialties', 'jobtitle', 'location', 'industry', 'companylocation',
                                 'companyindustry', 'languages') THEN 'drop_listed'
            WHEN missing_share > 0.8 THEN 'drop_missing'
            WHEN n_distinct <= 1 THEN 'drop_constant'
            WHEN column_name = 'companyfoundedon' THEN 'numeric'
            WHEN count(DISTINCT coalesce(cell, 'UNKNOWN')) < 10 THEN 'one_hot'
            ELSE 'target_encode' END AS decision
FROM ({_UNPIVOTED_VALUES}) WHERE column_name NOT IN {_NON_TEXT_COLUMNS} OR column_name = 'companyfoundedon'
GROUP BY column_name
"""

_FIELD_QUALITY_COUNTS = " UNION ALL ".join(
    [
        stacked(
            f"""SELECT count(*) - count({not_nan("$")}), count(*) FILTER (isinf($::DOUBLE)),
                       count(DISTINCT {not_nan("$")}) <= 1, count({not_nan("$")}) = 0 FROM training_leads""",
            NUMERIC_FIELDS,
        ),
        stacked(
            "SELECT count(*) - count($), 0, count(DISTINCT $) <= 1, false FROM training_leads",
            CATEGORICAL_FIELDS,
        ),
    ]
)

TRAINING_READINESS_CHECK = f"""
WITH fields(missing, infinite, constant, unfillable) AS ({_FIELD_QUALITY_COUNTS}),
measured AS (
    SELECT count(*) FILTER (engaged = 1) AS n_positive, count(*) FILTER (engaged = 0) AS n_negative,
           greatest(n_positive, n_negative) / nullif(least(n_positive, n_negative), 0) AS imbalance_ratio,
           count(*) / nullif(2 * n_positive, 0) AS weight_positive,
           count(*) / nullif(2 * n_negative, 0) AS weight_negative,
           (SELECT sum(missing) FROM fields)::BIGINT AS n_missing_cells,
           (SELECT sum(infinite) FROM fields)::BIGINT AS n_infinite_cells,
           (SELECT count(*) FROM fields WHERE constant)::INTEGER AS n_constant_fields,
           (SELECT count(*) FROM fields WHERE unfillable)::INTEGER AS n_unfillable_fields
    FROM training_leads
)
SELECT *, n_infinite_cells = 0 AND n_unfillable_fields = 0 AND n_positive > 0 AND n_negative > 0 AS ready FROM measured
"""
