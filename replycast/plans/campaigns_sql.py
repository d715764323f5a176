"""DuckDB reference queries for the campaign jobs."""

from replycast.plans.scoring_sql import priority, scored_submissions
from replycast.plans.shared_sql import IS_REPLY, expand_template, to_utc, week


def _latest_per_lead(predictions: str) -> str:
    return f"""
        SELECT * FROM {predictions} WHERE campaign_id IS NOT NULL AND lead_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY campaign_id, lead_id ORDER BY created_at DESC, prediction_id DESC) = 1
    """


def _contacted(keys: str) -> str:
    return f"""
        SELECT {keys}, bool_or(activity {IS_REPLY}) AS responded FROM outreach_events
        WHERE campaign_id IS NOT NULL AND lead_id IS NOT NULL
        GROUP BY {keys}, lead_id HAVING bool_or(activity = 'networkSent')
    """


OUTREACH_LIST_EXPORT = f"""
WITH newest AS (
    SELECT lead_id, submission_id, campaign_id, jobtitle, round_even(probability, 4) AS score
    FROM ({scored_submissions()})
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY received_at DESC, submission_id DESC) = 1
)
SELECT *, {priority("score")} AS priority, row_number() OVER (ORDER BY score DESC, lead_id) AS place
FROM newest WHERE score >= 0.769
"""

TOP_LEADS_PER_CAMPAIGN = f"""
SELECT campaign_id, lead_id, prediction_id, score,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY score DESC, lead_id))::INTEGER AS place,
       place <= 50 AS first_wave
FROM ({_latest_per_lead("prediction_logs")}) QUALIFY place <= 100
"""

PRIORITY_TIER_COVERAGE = f"""
SELECT campaign_id, count(*) AS n_leads,
       count(*) FILTER (score > 0 AND score <= 0.6) AS n_low,
       count(*) FILTER (score > 0.6 AND score <= 0.75) AS n_medium,
       count(*) FILTER (score > 0.75 AND score <= 0.85) AS n_high,
       count(*) FILTER (score > 0.85) AS n_critical,
       count(*) FILTER (score >= 0.769) AS n_selected, n_selected / n_leads AS coverage,
       CASE WHEN coverage < 0.1 THEN 'too_low' WHEN coverage > 0.2 THEN 'too_high' ELSE 'on_target' END AS coverage_band
FROM ({_latest_per_lead("prediction_logs")}) GROUP BY campaign_id
"""

_ARM_METRICS = """
    count(*) FILTER (arm = '$') AS $_contacted, count(*) FILTER (arm = '$' AND responded) AS $_responded,
    $_responded / nullif($_contacted, 0) AS $_precision
"""

AB_TEST_RESULTS = f"""
SELECT campaign_id, {expand_template(_ARM_METRICS, ["model", "random"])}, model_precision / nullif(random_precision, 0) AS lift
FROM ({_contacted("campaign_id, arm")}) WHERE arm IN ('model', 'random') GROUP BY campaign_id
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, count(*) AS n_contacted, count(*) FILTER (responded) AS n_responded,
       n_responded / n_contacted AS actual_precision,
       actual_precision / 0.65 AS vs_expected, actual_precision / 0.4 AS lift,
       CASE WHEN actual_precision >= 0.6 THEN 'continue' WHEN actual_precision >= 0.5 THEN 'recalibrate'
            ELSE 'stop' END AS verdict
FROM ({_contacted("campaign_id")}) GROUP BY campaign_id
"""

LABELLED_PREDICTIONS = f"""
SELECT prediction_id, p.lead_id, p.campaign_id, created_at, score, predicted_label,
       min({to_utc("occurred_at")}) FILTER (activity {IS_REPLY}) AS replied_at,
       max(CASE WHEN activity {IS_REPLY} THEN 1 WHEN activity = 'done' THEN 0 END) AS engaged
FROM prediction_logs p LEFT JOIN outreach_events e
    ON e.lead_id = p.lead_id AND occurred_at BETWEEN created_at AND created_at + INTERVAL 336 HOUR
GROUP BY ALL
"""

DELAYED_OUTCOME_LABELS = f"SELECT prediction_id, lead_id, score, replied_at, engaged FROM ({LABELLED_PREDICTIONS})"

THRESHOLD_RECALIBRATION = f"""
WITH labelled AS (SELECT * FROM ({LABELLED_PREDICTIONS}) WHERE engaged IS NOT NULL),
cut AS (
    SELECT *, count(*) OVER from_top AS k, sum(engaged) OVER from_top / count(*) OVER from_top AS share
    FROM ({_latest_per_lead("labelled")}) WINDOW from_top AS (PARTITION BY campaign_id ORDER BY score DESC)
)
SELECT campaign_id, count(*) AS n_labelled, avg(engaged) FILTER (score >= 0.769) AS current_precision,
       min(score) FILTER (share >= 0.65) AS new_threshold, coalesce(max(k) FILTER (share >= 0.65), 0) AS new_k,
       arg_max(share, k) FILTER (share >= 0.65) AS new_precision
FROM cut GROUP BY campaign_id
"""

CONCEPT_DRIFT_WEEKLY = f"""
SELECT {week("created_at")} AS week_start, count(*) AS n_predictions, count(engaged) AS n_labelled,
       avg(score) FILTER (engaged IS NOT NULL) AS mean_score,
       avg(if(predicted_label = 'engaged', 1, 0)) FILTER (engaged IS NOT NULL) AS predicted_rate,
       avg(engaged) AS actual_rate, mean_score - actual_rate AS calibration_gap,
       avg(engaged) FILTER (predicted_label = 'engaged') AS "precision"
FROM ({LABELLED_PREDICTIONS}) GROUP BY week_start
"""
