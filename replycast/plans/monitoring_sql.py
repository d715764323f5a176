"""DuckDB SQL reference queries for the monitoring jobs."""

from replycast.plans.shared_sql import (
    expand_template,
    finite,
    json_number,
    json_text,
    log_objects,
    stacked,
    to_utc,
)

MONITORING_SNAPSHOT = f"""
WITH predictions AS (
    SELECT {json_text("line", "$.label")} AS label, {json_number("line", "$.score")} AS score,
           {json_number("line", "$.inference_ms")} AS ms
    FROM ({log_objects("predictions")})
), requests AS (
    SELECT count(*) AS size,
           coalesce(avg(if({json_number("line", "$.status_code", "INTEGER")} BETWEEN 200 AND 299, 1, 0)), 1) AS rate
    FROM ({log_objects("requests")})
)
SELECT count(*) AS total_predictions, count(*) FILTER (label = 'engaged') AS n_engaged,
       count(*) FILTER (label = 'not_engaged') AS n_not_engaged,
       coalesce(avg(if(label = 'engaged', 1, 0)), 0) AS engagement_rate, coalesce(avg(score), 0) AS mean_score,
       {expand_template("coalesce(quantile_cont(score, 0.$), 0) AS score_p$", ["25", "50", "75"])},
       coalesce(avg(ms), 0) AS mean_ms, {expand_template("coalesce(quantile_cont(ms, 0.$), 0) AS p$_ms", ["50", "95", "99"])},
       coalesce(min(ms), 0) AS min_ms, coalesce(max(ms), 0) AS max_ms,
       (SELECT size FROM requests) AS total_requests, (SELECT rate FROM requests) AS success_rate,
       (SELECT 1 - rate FROM requests) AS error_rate
FROM predictions
"""

DAILY_HEALTH_CHECKS = f"""
WITH requests AS (
    SELECT {to_utc("created_at")}::DATE AS log_date, count(*) AS n_requests,
           avg(if(status_code BETWEEN 200 AND 299, 1, 0)) AS success_rate
    FROM api_requests GROUP BY ALL
), predictions AS (
    SELECT {to_utc("created_at")}::DATE AS log_date, count(*) AS n_predictions,
           count(*) FILTER (predicted_label = 'engaged') / count(*) AS engagement_rate,
           quantile_cont(score, 0.5) AS score_p50, quantile_cont(score, 0.95) AS score_p95,
           quantile_cont(inference_ms, 0.95) AS p95_ms, quantile_cont(inference_ms, 0.99) AS p99_ms
    FROM prediction_logs GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM (SELECT log_date FROM requests UNION ALL SELECT log_date FROM predictions)
), days AS (
    SELECT log_date, coalesce(success_rate, 1) AS success_rate,
           coalesce(COLUMNS(* EXCLUDE (log_date, success_rate)), 0)
    FROM (SELECT * FROM calendar LEFT JOIN requests USING (log_date) LEFT JOIN predictions USING (log_date))
)
SELECT log_date, n_requests, success_rate,
       CASE WHEN success_rate >= 0.99 THEN 'green' WHEN success_rate >= 0.95 THEN 'yellow' ELSE 'red' END
           AS uptime_band,
       n_predictions, engagement_rate, score_p50, score_p95, p95_ms, p99_ms, n_predictions = 0 AS no_traffic,
       engagement_rate BETWEEN 0.15 AND 0.4 AND score_p50 BETWEEN 0.3 AND 0.7 AND score_p95 BETWEEN 0.7 AND 1
           AS scores_healthy,
       p95_ms > 50 OR p99_ms > 100 AS latency_alert
FROM days
"""

ENDPOINT_LOAD_SUMMARY = f"""
SELECT {to_utc("created_at")}::DATE AS log_date, endpoint, count(*) AS n_requests,
       count(*) - count(*) FILTER (status_code BETWEEN 200 AND 299) AS n_errors,
       1e6 * count(*) / nullif(epoch_us(max(created_at)) - epoch_us(min(created_at)), 0) AS requests_per_second,
       avg(ms) AS mean_ms, {expand_template("quantile_cont(ms, 0.$) AS p$_ms", ["50", "95", "99"])}
FROM (SELECT *, {finite("response_ms")} AS ms FROM api_requests) GROUP BY log_date, endpoint
"""

SCORE_LATENCY_HISTOGRAMS = f"""
WITH measures AS ({stacked("SELECT '$' AS metric, $ AS x FROM prediction_logs", ["score", "inference_ms"])}),
spans AS (SELECT metric, min(x) AS low, max(x) AS high, count(*) AS size FROM measures GROUP BY metric),
binned AS (
    SELECT metric, x, if(high = low, 1, least(greatest(ceil(20 * (x - low) / (high - low)), 1), 20))::INTEGER AS bin
    FROM measures JOIN spans USING (metric)
)
SELECT metric, bin, low + bin * (high - low) / 20 AS upper_edge, count(x) AS n, count(x) / max(size) AS share
FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin FROM spans) LEFT JOIN binned USING (metric, bin)
GROUP BY ALL
"""

RECENT_PREDICTIONS = f"""
SELECT prediction_id, (row_number() OVER (ORDER BY created_at DESC, prediction_id DESC))::INTEGER AS place,
       {to_utc("created_at")} AS created_at, score, predicted_label, inference_ms, model_version,
       place <= 20 AND score BETWEEN 0.4 AND 0.6 AS shown
FROM (SELECT DISTINCT * EXCLUDE (input_features) FROM prediction_logs) QUALIFY place <= 100
"""

MODEL_VERSION_STATS = f"""
SELECT model_version, count(*) AS n_predictions, count(*) FILTER (predicted_label = 'engaged') AS n_engaged,
       count(*) FILTER (predicted_label = 'not_engaged') AS n_not_engaged, n_engaged / count(*) AS engagement_rate,
       avg(score) AS mean_score, {expand_template("quantile_cont(score, 0.$) AS score_p$", ["25", "50", "75", "95"])},
       avg(inference_ms) AS mean_ms, {expand_template("quantile_cont(inference_ms, 0.$) AS p$_ms", ["50", "95", "99"])},
       min(inference_ms) AS min_ms, max(inference_ms) AS max_ms
FROM prediction_logs GROUP BY model_version
"""
