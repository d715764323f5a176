"""DuckDB SQL reference queries for the preparation jobs."""

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from replycast.plans.enrichment_sql import APPLY_ENRICHMENT_REPLIES
from replycast.plans.shared_sql import IS_REPLY, expand_template, finite, not_nan

LABEL = f"CASE WHEN laststate {IS_REPLY} THEN 1 WHEN status = 'done' THEN 0 END"

_LEAD_FIELDS = f"{expand_template(not_nan('$') + ' AS $', NUMERIC_FIELDS)}, {expand_template('$', CATEGORICAL_FIELDS + TEXT_FIELDS)}"
_FIELD = "nullif(fields[list_position(names, '$')], '')"

CAMPAIGN_EXPORT_INGEST = rf"""
WITH files AS (
    SELECT file_id,
           [[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)]
            FOR record IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') IF trim(record) <> ''] AS records
    FROM landing_files WHERE kind = 'export'
), records AS (
    SELECT file_id, [replace(lower(trim(name)), ' ', '_') FOR name IN records[1]] AS names,
           unnest(records[2:]) AS fields
    FROM files
)
SELECT file_id, {expand_template(_FIELD, ["_id"])} AS contact_ref,
       {expand_template(_FIELD + " AS $", ["campaign_name", "email", "firstname", "lastname", "jobtitle"])},
       {expand_template(_FIELD + " AS $", ["companyname", "companysize"])},
       {expand_template(finite(f"try_cast({_FIELD} AS DOUBLE)") + " AS $", ["companyfoundedon"])},
       {expand_template(_FIELD + " AS $", ["location", "summary", "skills", "laststate", "status"])}
FROM records WHERE len(fields) = len(names)
"""

ENGAGEMENT_LABEL_SUMMARY = f"""
SELECT export_id, count(*) AS n_records,
       count(*) FILTER (engaged = 1) AS n_positive, count(*) FILTER (engaged = 0) AS n_negative,
       count(*) - count(engaged) AS n_filtered, avg(engaged) AS positive_rate,
       coalesce(n_positive / nullif(n_negative, 0), 0) AS imbalance_ratio
FROM (SELECT export_id, {LABEL} AS engaged FROM campaign_contacts) GROUP BY export_id
"""

CAMPAIGN_STATE_TALLIES = f"""
SELECT laststate, status, {LABEL} AS engaged, count(*) AS n_records FROM campaign_contacts GROUP BY ALL
"""

LABELLED_CONTACTS = f"""
SELECT * EXCLUDE (email, firstname, lastname, phone, profileurl, picture, companypicture,
                  emailstatus, laststate, status)
         REPLACE ({not_nan("companyfoundedon")} AS companyfoundedon),
       {LABEL} AS engaged
FROM campaign_contacts WHERE engaged IS NOT NULL
"""

PREPARE_TRAINING_DATASET = f"""
WITH answers AS MATERIALIZED ({APPLY_ENRICHMENT_REPLIES})
SELECT record_id, lead_id, {_LEAD_FIELDS}, {LABEL} AS engaged
FROM campaign_contacts JOIN answers USING (record_id)
WHERE engaged IS NOT NULL
"""

TRAINING_SET_MERGE = f"""
WITH newest AS (
    SELECT prepared.* EXCLUDE (record_id)
    FROM ({PREPARE_TRAINING_DATASET}) AS prepared JOIN campaign_contacts USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY prepared.lead_id ORDER BY exported_at DESC, record_id DESC) = 1
)
SELECT *, if(lead_id IN (SELECT lead_id FROM training_leads), 'updated', 'inserted') AS merge_action FROM newest
UNION ALL
SELECT lead_id, {_LEAD_FIELDS}, engaged, 'kept' FROM training_leads ANTI JOIN newest USING (lead_id)
"""
