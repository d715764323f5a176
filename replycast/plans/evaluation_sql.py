"""DuckDB reference queries for the evaluation jobs."""

from replycast.plans.shared_sql import expand_template, finite, not_nan

# Exclude NaN explicitly: Parquet min/max statistics ignore it, so DuckDB may optimise away the range filter.
_IS_PROBABILITY = "score BETWEEN 0 AND 1 AND NOT isnan(score)"
_TEST_SCORES_CTE = f"tested AS (SELECT * FROM validation_scores WHERE side = 'test' AND {_IS_PROBABILITY})"
_CURVE_POINTS_CTES = f"""
{_TEST_SCORES_CTE},
points AS (
    SELECT *, (sum(engaged) OVER from_top)::BIGINT AS hits, count(*) OVER from_top AS selected,
           hits / selected AS share, sum(engaged) OVER run AS positives, count(*) OVER run AS size,
           size - selected + (count(*) OVER (PARTITION BY run_id, score) + 1) / 2 AS mean_rank
    FROM tested WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY score DESC)
)
"""
_EVALUATED_RUNS_CTE = (
    "measured AS (SELECT * FROM experiment_runs WHERE isfinite(test_f1))"
)
_BEST_RUN_ORDER = "ORDER BY test_f1 DESC, started_at DESC, run_id DESC"

RUN_TEST_METRICS = f"""
WITH {_CURVE_POINTS_CTES}
SELECT run_id,
       count(*) FILTER (score >= 0.5 AND engaged = 1) AS tp, count(*) FILTER (score >= 0.5 AND engaged = 0) AS fp,
       count(*) FILTER (score < 0.5 AND engaged = 1) AS fn, count(*) FILTER (score < 0.5 AND engaged = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (avg(mean_rank) FILTER (engaged = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
       avg(share) FILTER (engaged = 1) AS average_precision
FROM points GROUP BY run_id
"""

CLASSIFICATION_REPORT = f"""
WITH {_TEST_SCORES_CTE},
classes AS (
    SELECT run_id, class::VARCHAR AS entry,
           coalesce(avg((engaged = class)::INTEGER) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INTEGER) FILTER (engaged = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (engaged = class) AS support
    FROM (SELECT *, (score >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM tested) GROUP BY run_id, class
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

ROC_PR_CURVES = f"""
WITH {_CURVE_POINTS_CTES}
SELECT DISTINCT run_id, score AS threshold, hits AS tp, selected - hits AS fp, share AS "precision",
       hits / nullif(positives, 0) AS recall, (selected - hits) / nullif(size - positives, 0) AS false_positive_rate
FROM points
"""

PRECISION_AT_K = f"""
WITH {_TEST_SCORES_CTE}
SELECT run_id, (row_number() OVER best_first)::INTEGER AS k, (sum(engaged) OVER best_first)::BIGINT AS hits,
       hits / k AS "precision", 100 * k / count(*) OVER run AS k_percent,
       hits / k / nullif(avg(engaged) OVER run, 0) AS lift,
       CASE WHEN hits / k >= 0.65 THEN 'target' WHEN hits / k >= 0.55 THEN 'close' ELSE 'below' END AS band
FROM tested
WINDOW run AS (PARTITION BY run_id), best_first AS (PARTITION BY run_id ORDER BY score DESC, score_id)
QUALIFY k IN (5, 10, 15, 20, 30, 40, 50, 75, 100, 150)
"""

THRESHOLD_FOR_TARGET_PRECISION = f"""
WITH {_CURVE_POINTS_CTES}
SELECT run_id, share >= 0.65 AS reached, score AS threshold, selected AS n_selected, hits AS n_hits,
       share AS "precision", hits / nullif(positives, 0) AS recall, selected / size AS coverage
FROM points
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY reached DESC, if(reached, recall, share) DESC, score) = 1
"""

_SPLIT_F1_STATS = "avg(f1) FILTER (side = '$') AS $_f1_mean, stddev_pop(f1) FILTER (side = '$') AS $_f1_std"

FOLD_OVERFIT_SUMMARY = f"""
WITH folds AS (
    SELECT run_id, fold, side,
           coalesce(2 * sum(engaged) FILTER (score >= 0.5) / (sum(engaged) + count(*) FILTER (score >= 0.5)), 0) AS f1
    FROM validation_scores WHERE {_IS_PROBABILITY} GROUP BY ALL
)
SELECT run_id, (count(*) FILTER (side = 'test'))::INTEGER AS n_folds, {expand_template(_SPLIT_F1_STATS, ["train", "test"])},
       train_f1_mean - test_f1_mean AS gap,
       CASE WHEN round(gap, 9) > 0.15 THEN 'high' WHEN round(gap, 9) > 0.08 THEN 'moderate'
            WHEN gap IS NOT NULL THEN 'acceptable' END AS overfit
FROM folds GROUP BY run_id HAVING n_folds > 0
"""

FEATURE_SET_LEADERBOARD = f"""
WITH {_EVALUATED_RUNS_CTE}
SELECT experiment_id, feature_set, count(*) AS n_runs,
       avg(test_f1) AS f1_mean, max(test_f1) AS f1_max, stddev_samp(test_f1) AS f1_std,
       {expand_template(f"avg({finite('test_$')}) AS $_mean", ["precision", "recall", "roc_auc"])},
       first(run_id {_BEST_RUN_ORDER}) AS best_run_id, first(model_type {_BEST_RUN_ORDER}) AS best_model,
       try_cast(regexp_extract(first(n_features {_BEST_RUN_ORDER}), '^ *[+-]?[0-9]+ *$') AS INTEGER) AS n_features
FROM measured WHERE feature_set IS NOT NULL GROUP BY experiment_id, feature_set
"""

FEATURE_SET_COMPARISON = f"""
WITH {_EVALUATED_RUNS_CTE},
sets AS (
    SELECT experiment_id,
           avg(test_f1) FILTER (feature_set = 'classical_only') AS classical_f1,
           avg(test_f1) FILTER (feature_set = 'llm_only') AS llm_f1,
           max(test_f1) FILTER (feature_set = 'classical_only') AS classical,
           max(test_f1) FILTER (feature_set = 'lasso_selected') AS lasso
    FROM measured GROUP BY experiment_id
)
SELECT experiment_id, classical_f1, llm_f1, round(classical_f1 - llm_f1, 9) AS f1_margin,
       CASE WHEN f1_margin > 0 THEN 'classical' WHEN f1_margin <= 0 THEN 'llm' END AS winner,
       round(100 * (lasso - classical) / nullif(classical, 0), 6) AS lasso_change_percent,
       CASE WHEN lasso_change_percent > 5 THEN 'improved' WHEN lasso_change_percent < -5 THEN 'hurt'
            WHEN lasso_change_percent IS NOT NULL THEN 'minimal' END AS lasso_effect
FROM sets WHERE classical IS NOT NULL
"""

REGISTER_BEST_RUNS = f"""
WITH {_EVALUATED_RUNS_CTE}
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_candidates, run_id, run_name, feature_set,
       test_f1, {expand_template(f"{not_nan('test_$')} AS test_$", ["precision", "recall", "roc_auc"])}
FROM measured WHERE {expand_template("contains(run_name, '$_')", ["tree", "baseline", "tuned"], " OR ")}
QUALIFY row_number() OVER (PARTITION BY experiment_id {_BEST_RUN_ORDER}) = 1
"""
