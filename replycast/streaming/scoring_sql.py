"""DuckDB SQL equivalents of the streaming scoring jobs' final results."""

from replycast.plans.scoring_sql import BATCH_SCORE_LEADS
from replycast.plans.shared_sql import IS_REPLY, to_utc

STREAM_SCORE_LEADS = f"""
SELECT lead_id, submission_id, {to_utc("received_at")} AS received_at, score, predicted_label, confidence,
       count(*) OVER (PARTITION BY lead_id) AS n_scored
FROM ({BATCH_SCORE_LEADS}) JOIN incoming_leads USING (submission_id, lead_id)
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY received_at DESC, submission_id DESC) = 1
"""

STREAM_OUTCOME_MATCHING = f"""
SELECT DISTINCT prediction_id, event_id, lead_id, score, activity,
       (epoch_us(occurred_at) - epoch_us(created_at)) // 1000000 AS delay_seconds
FROM prediction_logs JOIN outreach_events USING (lead_id)
WHERE activity {IS_REPLY} AND occurred_at BETWEEN created_at AND created_at + INTERVAL 336 HOUR
"""
