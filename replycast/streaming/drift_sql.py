"""DuckDB SQL reference queries for the final results of the streaming drift jobs."""

from replycast.plans.drift_sql import drifted_features, score_ks_tests
from replycast.plans.shared_sql import to_utc, week

_DAY = f"{to_utc('created_at')}::DATE"

STREAM_FEATURE_DRIFT = f"""
SELECT period AS log_date, n, drifted_features, drift_share, drift_share >= 0.5 AS drift_detected
FROM ({drifted_features(_DAY)})
JOIN (SELECT {_DAY} AS period, count(*) AS n FROM prediction_logs GROUP BY period) USING (period)
"""

_DAILY_SAMPLES = f"""
WITH scores AS (
    SELECT {_DAY} AS own_date, score, {week("created_at")} = min({week("created_at")}) OVER () AS in_baseline
    FROM prediction_logs
)
SELECT own_date AS log_date, score, in_baseline FROM scores WHERE NOT in_baseline
UNION ALL
SELECT unnest((SELECT list(DISTINCT own_date) FROM scores WHERE NOT in_baseline)), score, in_baseline
FROM scores WHERE in_baseline
"""

STREAM_SUSTAINED_ALERTS = f"""
WITH RECURSIVE days AS MATERIALIZED ({score_ks_tests(_DAILY_SAMPLES, "log_date")}),
streaks(log_date, length) AS (
    SELECT log_date, 1 FROM days WHERE p_value < 0.01
    UNION ALL
    SELECT days.log_date, length + 1 FROM streaks JOIN days ON days.log_date = streaks.log_date + 1 AND p_value < 0.01
)
SELECT log_date, m AS n, p_value, coalesce(max(length), 0) AS streak_days, streak_days >= 2 AS sustained
FROM days LEFT JOIN streaks USING (log_date) GROUP BY log_date, m, p_value
"""
