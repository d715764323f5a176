"""DuckDB SQL equivalents of the scoring jobs."""

from replycast.plans.features_sql import VIOLATIONS, model_inputs


def priority(score: str) -> str:
    return f"""CASE WHEN {score} > 0.85 THEN 'Critical' WHEN {score} > 0.75 THEN 'High'
                    WHEN {score} > 0.6 THEN 'Medium' ELSE 'Low' END"""


def with_probability(leads: str) -> str:
    """Build SQL that adds ``probability`` by traversing each tree. ``leads`` must have ``id`` and ``model_version``."""
    return f"""
        WITH RECURSIVE leads AS MATERIALIZED ({leads}),
        inputs AS MATERIALIZED ({model_inputs("leads")}),
        tree_nodes AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM model_trees
        ),
        walk(id, tree_id, node) AS (
            SELECT id, tree_id, 0 FROM leads JOIN model_trees USING (model_version)
            UNION ALL
            SELECT id, tree_id, if(coalesce(input, 0) < threshold, yes_node, no_node)
            FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN inputs USING (id, feature)
            WHERE leaf IS NULL
        ),
        scores AS (
            SELECT id, 1 / (1 + exp(-sum(leaf))) AS probability
            FROM walk JOIN tree_nodes USING (tree_id, node) GROUP BY id
        )
        SELECT * FROM leads LEFT JOIN scores USING (id)
    """


def scored_submissions(version: str = "0.3.0") -> str:
    return with_probability(
        f"SELECT *, submission_id AS id, '{version}' AS model_version FROM incoming_leads WHERE {VIOLATIONS} = ''"
    )


BATCH_SCORE_LEADS = f"""
SELECT submission_id, lead_id, round_even(probability, 4) AS score,
       if(probability >= 0.5, 'engaged', 'not_engaged') AS predicted_label,
       CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.4 THEN 'medium' ELSE 'low' END AS confidence,
       model_version
FROM ({scored_submissions()})
"""

BATCH_REQUEST_SUMMARY = f"""
SELECT batch_id, count(probability) AS total_count, count(*) - count(probability) AS n_rejected,
       round_even(avg(probability), 4) AS avg_score, count(*) FILTER (probability >= 0.5) AS high_engagement_count
FROM incoming_leads LEFT JOIN ({scored_submissions()}) USING (submission_id, batch_id) GROUP BY batch_id
"""

SHADOW_MODEL_COMPARISON = f"""
SELECT {priority("deployed.probability")} AS old_priority, {priority("candidate.probability")} AS new_priority,
       count(*) AS n, avg(deployed.probability) AS old_mean, avg(candidate.probability) AS new_mean,
       count(*) FILTER ((deployed.probability >= 0.5) <> (candidate.probability >= 0.5)) AS n_label_changes
FROM ({scored_submissions()}) AS deployed JOIN ({scored_submissions("0.4.0")}) AS candidate USING (id)
GROUP BY ALL
"""

_LOGGED_PREDICTIONS = "SELECT DISTINCT prediction_id AS id, model_version, score, input_features.* FROM prediction_logs"

SCORE_PARITY_CHECK = f"""
SELECT id AS prediction_id, model_version, score AS logged_score, probability AS local_score,
       CASE WHEN probability IS NULL THEN 'SKIP' WHEN abs(score - probability) <= 0.0001 THEN 'OK' ELSE 'FAIL' END
           AS verdict
FROM ({with_probability(_LOGGED_PREDICTIONS)})
"""
