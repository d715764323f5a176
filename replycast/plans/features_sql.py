"""DuckDB SQL reference queries for the feature jobs."""

from replycast.fields import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    ONE_HOT_FIELDS,
    TARGET_ENCODED_FIELDS,
    TEXT_FIELDS,
)
from replycast.functions.lead_features import TEXT_FEATURES
from replycast.plans.shared_sql import expand_template, finite, not_nan, stacked

VIOLATIONS = """concat_ws(',',
    if(length(jobtitle) > 500, 'jobtitle', NULL),
    if(llm_company_fit NOT BETWEEN 0 AND 2, 'llm_company_fit', NULL),
    if(llm_decision_maker NOT BETWEEN 0 AND 1, 'llm_decision_maker', NULL),
    if(llm_engagement NOT BETWEEN 0 AND 1, 'llm_engagement', NULL),
    if(llm_quality NOT BETWEEN 0 AND 100, 'llm_quality', NULL),
    if(length(skills) > 5000, 'skills', NULL),
    if(length(summary) > 10000, 'summary', NULL))"""

_TITLE = "translate(coalesce(jobtitle, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_FEATURES = f"""
    {expand_template("($ IS NOT NULL)::INTEGER AS has_$", TEXT_FIELDS)},
    coalesce(length(summary), 0)::INTEGER AS summary_length,
    coalesce(len(string_split(skills, ',')), 0)::INTEGER AS skills_count,
    coalesce(length(jobtitle), 0)::INTEGER AS jobtitle_length,
    regexp_matches({_TITLE}, 'founder|ceo|cto')::INTEGER AS is_founder,
    regexp_matches({_TITLE}, 'director|vp|vice president')::INTEGER AS is_director,
    regexp_matches({_TITLE}, 'manager|lead|head of')::INTEGER AS is_manager,
    regexp_matches({_TITLE}, 'sales|business development')::INTEGER AS is_sales,
    regexp_matches({_TITLE}, 'marketing|growth|cmo')::INTEGER AS is_marketing,
    regexp_matches({_TITLE}, 'engineer|developer|architect|cto')::INTEGER AS is_tech_role
"""
_MEDIAN = f"(SELECT coalesce(median({finite('$')}), 0) FROM training_leads)"


def _unpivot_categories(table: str, key: str, fields: tuple[str, ...]) -> str:
    return stacked(
        f"SELECT {key}, '$' AS feature, coalesce($, 'UNKNOWN') AS category FROM {table}",
        fields,
    )


def model_inputs(leads: str) -> str:
    """Build a query with one row per lead and feature. ``leads`` needs ``id``, ``model_version`` and the lead fields."""
    rate_lookup = "list_filter(encodings, lambda entry: entry.category = coalesce($, 'UNKNOWN'))[1].encoded"
    return f"""
        SELECT id, slot, feature, CASE
            {expand_template(f"WHEN feature = '$' THEN coalesce({not_nan('$')}, fill_value, 0)", NUMERIC_FIELDS, " ")}
            {expand_template(f"WHEN feature = '$' THEN coalesce({rate_lookup}, fill_value, 0)", TARGET_ENCODED_FIELDS, " ")}
            {expand_template("WHEN feature = '$' THEN $", TEXT_FEATURES, " ")}
            {expand_template("WHEN feature = '$_' || coalesce($, 'UNKNOWN') THEN 1", ONE_HOT_FIELDS, " ")}
            ELSE 0 END::DOUBLE AS input
        FROM (SELECT *, {_TEXT_FEATURES} FROM {leads}) JOIN model_features USING (model_version)
    """


LEAD_VALIDATION = f"SELECT submission_id, {VIOLATIONS} = '' AS is_valid, {VIOLATIONS} AS violations FROM incoming_leads"

TEXT_ROLE_FEATURES = f"SELECT submission_id, {_TEXT_FEATURES} FROM incoming_leads"

COMPANY_FEATURES = f"""
SELECT lead_id,
       list_position(['2-10', '11-50', '51-200', '201-500', '501-1000', '1001-5000', '5001-10000'], companysize)
           AS companysize_ordinal,
       2025 - {finite("companyfoundedon")} AS company_age,
       CASE WHEN company_age <= 3 THEN 'startup' WHEN company_age <= 10 THEN 'growth'
            WHEN company_age <= 20 THEN 'mature' WHEN company_age > 20 THEN 'established' END AS company_maturity,
       if(companylocation IN ('Paris, FR', 'New York, US', 'San Francisco, US', 'London, GB', 'Amsterdam, NL'), 1, 0)
           AS is_major_hub,
       nullif(regexp_extract(companylocation, ', ([A-Z][A-Z])$', 1), '') AS company_country,
       if(company_country = 'FR', 1, 0) AS is_france, if(company_country = 'US', 1, 0) AS is_us,
       if(location = companylocation, 1, 0) AS same_location,
       if(industry IN ('Computer Software', 'Information Technology & Services', 'Internet'), 1, 0) AS is_tech,
       if(industry IN ('Management Consulting', 'Business Consulting'), 1, 0) AS is_consulting
FROM training_leads
"""

PROFILE_INTERACTION_FEATURES = f"""
SELECT lead_id, (languages IS NOT NULL)::INTEGER AS has_languages,
       coalesce(len(string_split(languages, ',')), 0)::INTEGER AS languages_count,
       (has_summary + has_skills + has_jobtitle + has_languages) / 4 AS profile_completeness,
       if(is_tech = 1 AND companysize_ordinal >= 5, 1, 0) AS tech_large_company,
       if(is_tech = 1 AND company_age < 5, 1, 0) AS tech_startup,
       if(is_major_hub = 1 AND companysize_ordinal >= 6, 1, 0) AS hub_large_company,
       if(is_founder = 1 AND company_age < 5, 1, 0) AS founder_in_startup
FROM (SELECT *, {_TEXT_FEATURES} FROM training_leads) JOIN ({COMPANY_FEATURES}) USING (lead_id)
"""

IMPUTE_MISSING_VALUES = f"""
SELECT submission_id, {expand_template(f"coalesce({not_nan('$')}, {_MEDIAN}) AS $", NUMERIC_FIELDS)},
       {expand_template("coalesce($, 'UNKNOWN') AS $", CATEGORICAL_FIELDS)}
FROM incoming_leads
"""

ONE_HOT_ENCODE_LEADS = f"""
WITH known AS (
    SELECT feature, list(DISTINCT category ORDER BY category) AS categories
    FROM ({_unpivot_categories("training_leads", "lead_id", ONE_HOT_FIELDS)}) GROUP BY feature
)
SELECT submission_id,
       flatten(list([(other = category)::INTEGER FOR other IN categories[2:]]
                    ORDER BY list_position({list(ONE_HOT_FIELDS)}, feature))) AS indicators,
       sum(if(list_contains(categories, category), 0, 1))::INTEGER AS n_unseen
FROM ({_unpivot_categories("incoming_leads", "submission_id", ONE_HOT_FIELDS)}) LEFT JOIN known USING (feature)
GROUP BY submission_id
"""

TARGET_ENCODING_FIT = f"""
WITH counted AS (
    SELECT feature, category, count(*) AS n, avg(engaged) AS category_mean,
           (SELECT avg(engaged) FROM training_leads) AS prior
    FROM ({_unpivot_categories("training_leads", "engaged", TARGET_ENCODED_FIELDS)}) GROUP BY feature, category
)
SELECT *, prior + (category_mean - prior) / (1 + exp(-(n - 20) / 2)) AS encoded FROM counted
"""

TARGET_ENCODE_LEADS = f"""
WITH looked_up AS (
    SELECT submission_id, feature, encoded, coalesce(encoded, (SELECT avg(engaged) FROM training_leads)) AS rate
    FROM ({_unpivot_categories("incoming_leads", "submission_id", TARGET_ENCODED_FIELDS)})
    LEFT JOIN ({TARGET_ENCODING_FIT}) USING (feature, category)
)
SELECT submission_id, {expand_template("max(rate) FILTER (feature = '$') AS $", TARGET_ENCODED_FIELDS)},
       (count(*) - count(encoded))::INTEGER AS n_unseen
FROM looked_up GROUP BY submission_id
"""

_IMPUTED = expand_template(f"coalesce({finite('$')}, {_MEDIAN}) AS $", NUMERIC_FIELDS)
_SCALED = "($ - (SELECT avg($) FROM filled)) / (SELECT if(min($) < max($), stddev_pop($), 1) FROM filled) AS $"

STANDARD_SCALE_FEATURES = f"""
WITH filled AS (SELECT {_IMPUTED} FROM training_leads)
SELECT submission_id, {expand_template(_SCALED, NUMERIC_FIELDS)} FROM (SELECT submission_id, {_IMPUTED} FROM incoming_leads)
"""

INFERENCE_FEATURE_MATRIX = f"""
WITH leads AS (SELECT *, submission_id AS id, '0.3.0' AS model_version FROM incoming_leads)
SELECT id AS submission_id, list(input ORDER BY slot) AS features FROM ({model_inputs("leads")}) GROUP BY id
"""
