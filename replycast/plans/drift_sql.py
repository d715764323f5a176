"""DuckDB reference queries for the drift jobs, using the standard statistical formulas."""

from replycast.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from replycast.plans.campaigns_sql import LABELLED_PREDICTIONS
from replycast.plans.features_sql import model_inputs
from replycast.plans.preparation_sql import LABEL
from replycast.plans.shared_sql import finite, not_nan, stacked, week

_WEEK = week("created_at")


def ks_p_value(statistic: str, n: str, m: str) -> str:
    x_squared = f"({statistic} * {statistic} * {n} * {m} / ({n} + {m}))"
    series = f"2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * {x_squared}) FOR k IN range(1, 500)])"
    return f"CASE WHEN {x_squared} < 1e-4 THEN 1 WHEN {statistic} > 0 THEN least(greatest({series}, 1e-9), 1) END"


def score_ks_tests(samples: str, keys: str) -> str:
    """Build SQL for a per-group two-sample Kolmogorov-Smirnov test on ``score``, split by ``in_baseline``."""
    return f"""
        WITH shares AS (
            SELECT {keys}, in_baseline,
                   count(*) FILTER (in_baseline) OVER up_to / count(*) FILTER (in_baseline) OVER whole
                   - count(*) FILTER (NOT in_baseline) OVER up_to / count(*) FILTER (NOT in_baseline) OVER whole AS gap
            FROM ({samples}) WINDOW whole AS (PARTITION BY {keys}), up_to AS (PARTITION BY {keys} ORDER BY score)
        ), tests AS (
            SELECT {keys}, count(*) FILTER (in_baseline) AS n, count(*) FILTER (NOT in_baseline) AS m,
                   max(abs(gap)) AS statistic
            FROM shares GROUP BY {keys} HAVING n > 0
        )
        SELECT *, {ks_p_value("statistic", "n", "m")} AS p_value FROM tests
    """


def _unpivot_features(source: str, period: str) -> str:
    numeric_sql = f"SELECT {period} AS period, '$' AS feature, {finite('$')} AS number, NULL AS category FROM {source}"
    categorical_sql = f"SELECT {period}, '$', NULL, $ FROM {source}"
    return f"{stacked(numeric_sql, NUMERIC_FIELDS)} UNION ALL {stacked(categorical_sql, CATEGORICAL_FIELDS)}"


def _cells(period: str) -> str:
    logged_features = "(SELECT created_at, input_features.* FROM prediction_logs)"
    return _paired_value_counts(
        _unpivot_features("training_leads", "NULL"),
        _unpivot_features(logged_features, period),
    )


def _paired_value_counts(reference: str, production: str) -> str:
    """Build CTEs with reference and production value counts (r, p) and sample sizes (n, m) per period and feature."""
    return f"""
        production AS MATERIALIZED ({production}),
        reference AS MATERIALIZED ({reference}),
        grid AS (SELECT DISTINCT period, feature FROM production),
        cells AS (
            SELECT period, feature, number, category, sum(side) AS r, sum(1 - side) AS p,
                   sum(r) OVER (PARTITION BY period, feature) AS n, sum(p) OVER (PARTITION BY period, feature) AS m
            FROM (
                SELECT *, 0 AS side FROM production
                UNION ALL
                SELECT grid.period, feature, number, category, 1 FROM reference JOIN grid USING (feature)
            )
            WHERE number IS NOT NULL OR category IS NOT NULL GROUP BY period, feature, number, category
        )
    """


_NUMERIC_TESTS = f"""
steps AS (
    SELECT *, abs(sum(r) OVER rising / nullif(n, 0) - sum(p) OVER rising / nullif(m, 0)) AS gap,
           coalesce(lead(number) OVER rising - number, 0) AS width
    FROM cells WHERE number IS NOT NULL WINDOW rising AS (PARTITION BY period, feature ORDER BY number)
),
deviations AS (SELECT feature, greatest(stddev_pop(number), 0.001) AS deviation FROM reference GROUP BY feature),
gaps AS (
    SELECT period, feature, coalesce(max(n), 0)::BIGINT AS n_reference, coalesce(max(m), 0)::BIGINT AS n_production,
           max(gap) AS ks_statistic, sum(gap * width) / max(deviation) AS wasserstein
    FROM grid LEFT JOIN steps USING (period, feature) LEFT JOIN deviations USING (feature)
    GROUP BY period, feature
),
numeric_tests AS (SELECT *, {ks_p_value("ks_statistic", "n_reference", "n_production")} AS p_value FROM gaps)
"""

_CATEGORICAL_TESTS = f"""
expectations AS (
    SELECT *, m * if(r > 0, r / n, 0.0001) AS expected, (r + p) / (n + m) AS pooled, (r / n + p / m) / 2 AS middle,
           n > 0 AND m > 0 AS is_testable
    FROM cells WHERE category IS NOT NULL
),
statistics AS (
    SELECT period, feature, coalesce(max(n), 0)::BIGINT AS n_reference, coalesce(max(m), 0)::BIGINT AS n_production,
           count(category) AS n_categories, (n_categories - 1) / 2 AS a,
           sum(pow(p - expected, 2) / expected) FILTER (is_testable) AS chi2,
           sqrt(sum((pow(r - pooled * n, 2) / n + pow(p - pooled * m, 2) / m) / pooled / (n + m)) FILTER (is_testable))
               AS cramers_v,
           sqrt(abs(sum(if(r > 0, r / n * ln(r / n / middle), 0) + if(p > 0, p / m * ln(p / m / middle), 0))
                    FILTER (is_testable)) / 2) AS jensen_shannon
    FROM grid LEFT JOIN expectations USING (period, feature)
    WHERE feature IN {CATEGORICAL_FIELDS} GROUP BY period, feature
),
categorical_tests AS (
    SELECT *, CASE WHEN chi2 * a = 0 THEN 1
                   WHEN chi2 > 2 * a + 20 * sqrt(a) + 50 THEN 1e-9
                   WHEN chi2 > 0 THEN greatest(1e-9, 1 - list_sum(
                       [exp((a + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(a + k + 1)) FOR k IN range(3000)]))
              END AS p_value
    FROM statistics
)
"""

_BUCKETS = """
deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(number ORDER BY number) AS sorted FROM reference WHERE number IS NOT NULL GROUP BY ALL)
),
buckets AS (
    SELECT period, feature, coalesce(category, len([e FOR e IN edges IF e < number])::VARCHAR, '0') AS bucket,
           sum(r)::BIGINT AS n_reference, sum(p)::BIGINT AS n_production,
           sum(r) / nullif(max(n), 0) AS reference_share, sum(p) / nullif(max(m), 0) AS production_share
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY period, feature, bucket
)
"""


def verdicts(period: str) -> str:
    return f"""
        WITH {_cells(period)}, {_NUMERIC_TESTS}, {_CATEGORICAL_TESTS},
        tests(period, feature, n_reference, n_production, small_test, p_value, large_test, distance) AS (
            SELECT period, feature, n_reference, n_production, 'ks', p_value, 'wasserstein', wasserstein
            FROM numeric_tests WHERE feature IN {NUMERIC_FIELDS}
            UNION ALL
            SELECT period, feature, n_reference, n_production, 'chi2', p_value, 'jensen_shannon', jensen_shannon
            FROM categorical_tests
        )
        SELECT period, feature, n_reference, n_production, if(n_reference < 1000, small_test, large_test) AS test,
               if(n_reference < 1000, p_value, distance) AS measure,
               coalesce(if(n_reference < 1000, p_value < 0.05, distance >= 0.1), false) AS drifted
        FROM tests
    """


def drifted_features(period: str) -> str:
    return f"""
        SELECT period, coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (drifted), '') AS drifted_features,
               count(*) FILTER (drifted) / 16 AS drift_share
        FROM ({verdicts(period)}) GROUP BY period
    """


DATA_DRIFT_REPORT = f"""
SELECT * EXCLUDE (period), count(*) FILTER (drifted) OVER () / 16 AS drift_share, drift_share >= 0.5 AS drift_detected
FROM ({verdicts("0")})
"""


def _engineered_inputs(leads: str) -> str:
    features_sql = model_inputs(
        f"(SELECT *, 0 AS id, '0.3.0' AS model_version FROM {leads})"
    )
    return f"SELECT 0 AS period, feature, {finite('input')} AS number, NULL AS category FROM ({features_sql})"


MODEL_INPUT_DRIFT = f"""
WITH {_paired_value_counts(_engineered_inputs("training_leads"), _engineered_inputs("(SELECT input_features.* FROM prediction_logs)"))}, {_NUMERIC_TESTS}
SELECT feature, n_reference, n_production, if(n_reference < 1000, 'ks', 'wasserstein') AS test,
       if(n_reference < 1000, p_value, wasserstein) AS measure,
       coalesce(if(n_reference < 1000, p_value < 0.05, wasserstein >= 0.1), false) AS drifted
FROM numeric_tests
"""

NUMERIC_FEATURE_DRIFT = f"""
WITH {_cells(_WEEK)}, {_NUMERIC_TESTS}
SELECT period AS week_start, feature, n_reference, n_production, ks_statistic, p_value, wasserstein
FROM numeric_tests WHERE feature IN {NUMERIC_FIELDS}
"""

CATEGORICAL_FEATURE_DRIFT = f"""
WITH {_cells(_WEEK)}, {_CATEGORICAL_TESTS}
SELECT period AS week_start, feature, n_categories, chi2, p_value, cramers_v, jensen_shannon FROM categorical_tests
"""

POPULATION_STABILITY_INDEX = f"""
WITH {_cells(_WEEK)}, {_BUCKETS},
floored AS (
    SELECT period, feature, greatest(reference_share, 0.0001) AS r, greatest(production_share, 0.0001) AS p
    FROM buckets WHERE reference_share + production_share IS NOT NULL
)
SELECT period AS week_start, feature, sum((p - r) * ln(p / r)) AS psi,
       CASE WHEN psi >= 0.25 THEN 'significant' WHEN psi >= 0.1 THEN 'moderate' WHEN psi < 0.1 THEN 'stable' END AS band
FROM grid LEFT JOIN floored USING (period, feature) GROUP BY period, feature
"""

DRIFT_DISTRIBUTION_TABLE = (
    f"WITH {_cells('0')}, {_BUCKETS} SELECT * EXCLUDE (period) FROM buckets"
)


def _missing_rates(source: str, period: str) -> str:
    numeric_sql = f"SELECT {period} AS week_start, '$' AS feature, {not_nan('$')} IS NULL AS missing FROM {source}"
    string_sql = f"SELECT {period}, '$', $ IS NULL FROM {source}"
    return f"""
        SELECT week_start, feature, count(*) FILTER (missing) AS n_missing, avg(missing::INTEGER) AS rate
        FROM ({stacked(numeric_sql, NUMERIC_FIELDS)} UNION ALL {stacked(string_sql, CATEGORICAL_FIELDS + TEXT_FIELDS)})
        GROUP BY ALL
    """


MISSING_RATE_CHANGE = f"""
WITH logged AS (SELECT created_at, input_features.* FROM prediction_logs)
SELECT p.week_start, feature, p.n_missing, r.rate AS reference_rate, p.rate AS production_rate,
       p.rate - r.rate AS rate_change, p.rate / nullif(r.rate, 0) AS rate_ratio
FROM ({_missing_rates("logged", _WEEK)}) AS p LEFT JOIN ({_missing_rates("training_leads", "0")}) AS r USING (feature)
"""

_WEEKLY_SAMPLES = f"""
WITH scores AS (SELECT {_WEEK} AS own_week, score FROM prediction_logs),
weeks AS (SELECT week_start, unnest(['fixed', 'sliding', 'expanding']) AS baseline
          FROM (SELECT DISTINCT own_week AS week_start FROM scores))
SELECT week_start, baseline, score, own_week < week_start AS in_baseline
FROM weeks JOIN scores ON own_week <= week_start
WHERE own_week = week_start OR baseline = 'expanding'
   OR baseline = 'sliding' AND own_week >= week_start - 28
   OR baseline = 'fixed' AND own_week = (SELECT min(own_week) FROM scores)
"""

PREDICTION_DRIFT_WEEKLY = f"""
SELECT week_start, baseline, n AS n_baseline, m AS n_week, statistic, p_value,
       p_value < 0.05 AS drift_detected, p_value < 0.01 AS alert
FROM ({score_ks_tests(_WEEKLY_SAMPLES, "week_start, baseline")})
"""

DRIFT_RESPONSE_LEVELS = f"""
WITH judged AS (
    SELECT period AS week_start, drifted_features, drift_share, p_value AS score_p_value,
           drift_share >= 0.5 OR p_value < 0.01 AS in_alert
    FROM ({drifted_features(_WEEK)})
    LEFT JOIN ({PREDICTION_DRIFT_WEEKLY}) AS scores ON scores.week_start = period AND baseline = 'fixed'
)
SELECT * EXCLUDE (in_alert),
       CASE WHEN in_alert AND week_start - 7 IN (SELECT week_start FROM judged WHERE in_alert) THEN 4
            WHEN in_alert THEN 3 WHEN drift_share >= 0.2 THEN 2 ELSE 1 END AS response_level
FROM judged
"""

RETRAIN_TRIGGERS = f"""
WITH latest AS (SELECT * FROM ({DRIFT_RESPONSE_LEVELS}) ORDER BY week_start DESC LIMIT 1),
labelled AS ({LABELLED_PREDICTIONS}),
dates AS (
    SELECT (SELECT max(epoch_us(trained_at)) FROM model_trees WHERE model_version = '0.3.0') AS trained,
           (SELECT max(epoch_us(created_at)) FROM prediction_logs) AS used
),
rules(rule, measure, fires) AS (
    SELECT 'data_drift', max(drift_share), max(drift_share) >= 0.5 FROM latest
    UNION ALL SELECT 'score_drift', max(score_p_value), max(score_p_value) < 0.01 FROM latest
    UNION ALL SELECT 'low_engagement', avg(engaged), avg(engaged) < 0.1 FROM labelled
    UNION ALL SELECT 'low_precision', avg(engaged), avg(engaged) < 0.5 FROM labelled WHERE score >= 0.769
    UNION ALL
    SELECT 'model_age', (used - trained) / 86400e6, make_timestamp(used) > make_timestamp(trained) + INTERVAL 3 MONTH
    FROM dates
    UNION ALL
    SELECT 'new_labels', count(DISTINCT lead_id), count(DISTINCT lead_id) > 500
    FROM campaign_contacts ANTI JOIN training_leads USING (lead_id) WHERE {LABEL} IS NOT NULL
)
SELECT rule, measure, coalesce(fires, false) AS fired, bool_or(fires) OVER () AS retrain FROM rules
"""
