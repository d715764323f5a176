"""DuckDB SQL reference queries for the final results of the streaming alert jobs."""

from replycast.plans.shared_sql import expand_template, to_utc

STREAM_ERROR_RATE_ALERTS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, {to_utc("created_at")}) AS window_start, count(*) AS n_requests,
       count(*) - count(*) FILTER (status_code BETWEEN 200 AND 299) AS n_errors, n_errors / n_requests AS error_rate
FROM api_requests GROUP BY window_start HAVING 20 * n_errors > n_requests
"""

STREAM_API_DOWN_ALERTS = f"""
WITH failed AS (
    SELECT DISTINCT request_id, {to_utc("created_at")} AS failed_at, unnest(range(5)) AS minutes_back
    FROM api_requests WHERE endpoint = '/health' AND status_code IS DISTINCT FROM 200
)
SELECT date_trunc('minute', failed_at) - to_minutes(minutes_back) AS window_start, count(*) AS n_failures,
       min(failed_at) AS first_failure, max(failed_at) AS last_failure
FROM failed GROUP BY window_start HAVING n_failures >= 3
"""

STREAM_SCORE_STATS = f"""
SELECT date_trunc('hour', {to_utc("created_at")}) AS window_start, count(*) AS n, avg(score) AS mean_score,
       {expand_template("quantile_cont(score, 0.$) AS score_p$", ["25", "50", "75"])},
       count(*) FILTER (predicted_label = 'engaged') / count(*) AS engagement_rate,
       engagement_rate < 0.1 AS low_engagement
FROM prediction_logs GROUP BY window_start
"""
