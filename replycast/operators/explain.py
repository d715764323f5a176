"""Model explainability: per-lead Shapley values and global permutation importance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.functions.draws import draw
from replycast.operators.matrices import matrix_to_arrow
from replycast.operators.metrics import compute_classification_metrics
from replycast.operators.models import SCORE_DECIMALS, TreeModel
from replycast.operators.trees import Tree
from replycast.policy import SEED
from replycast.sources.tables import create_local_dataframe

PERMUTATION_BLOCK_ROWS = 4096


class PathCondition(NamedTuple):
    """Bounds on one feature along a decision path, and the fraction of training weight that satisfies them."""

    at_least: float = -np.inf
    below: float | None = None
    share: float = 1.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        meets_lower_bound = values >= self.at_least
        return (
            meets_lower_bound
            if self.below is None
            else meets_lower_bound & (values < self.below)
        )


def attributions(leads: DataFrame, model: TreeModel, key_col: str) -> DataFrame:
    """Compute exact Shapley values for each lead and each ``feature`` the model uses.

    Each ``contribution`` is in log-odds, relative to ``base_value``.
    """
    ensemble = model.ensemble
    feature_names = model.space.names
    used_features = model.ensemble.features
    leaves = [leaf for tree in ensemble.trees for leaf in _iter_leaf_paths(tree, 0, {})]
    base_value = float(
        sum(
            leaf_value * np.prod([condition.share for condition in path.values()])
            for leaf_value, path in leaves
        )
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        inputs = ensemble.inputs(features, feature_names)
        totals = np.zeros((len(used_features), len(features)))
        totals_by_feature = dict(zip(used_features, totals, strict=True))
        for leaf_value, path in leaves:
            if path:
                conditions_met = np.array(
                    [condition.holds(inputs[name]) for name, condition in path.items()]
                )
                cover_fractions = np.array(
                    [condition.share for condition in path.values()]
                )
                for name, contribution in zip(
                    path,
                    _compute_leaf_shapley_values(
                        leaf_value, cover_fractions, conditions_met
                    ),
                    strict=True,
                ):
                    totals_by_feature[name] += contribution
        return matrix_to_arrow(totals.T)

    contributions = model.space.transform(leads).select(
        key_col, compute_contributions("features").alias("contributions")
    )
    return contributions.select(
        key_col, F.posexplode(F.slice("contributions", 1, len(used_features)))
    ).select(
        key_col,
        F.lit(used_features).cast("array<string>")[F.col("pos")].alias("feature"),
        F.col("col").alias("contribution"),
        F.lit(base_value).alias("base_value"),
    )


def permutation_importance(
    leads: DataFrame, model: TreeModel, key_col: str = "lead_id", seed: int = SEED
) -> DataFrame:
    """Compute the ROC-AUC before and after permuting each input feature across leads.

    Leads are randomly assigned to small blocks and permuted within each block, so every other lead is equally likely
    to supply the replacement value. All features share one permutation, and only the trees that use a feature are
    re-evaluated.
    """
    ensemble = model.ensemble
    feature_names = model.space.names
    permuted_features = [name for name in ensemble.features if name in feature_names]

    def score_permutations(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        inputs = ensemble.inputs(block["features"].combine_chunks(), feature_names)
        baseline = ensemble.log_odds(inputs, len(block))
        permuted_log_odds = {name: baseline.copy() for name in permuted_features}
        for tree in ensemble.trees:
            tree_baseline = tree.log_odds(inputs)
            for name in permuted_log_odds.keys() & tree.feature:
                permuted_log_odds[name] += (
                    tree.log_odds({**inputs, name: np.roll(inputs[name], 1)})
                    - tree_baseline
                )
        log_odds = np.concatenate([baseline, *permuted_log_odds.values()])
        return pa.table(
            {
                "variant": np.repeat(np.arange(len(permuted_features) + 1), len(block)),
                "score": np.round(1 / (1 + np.exp(-log_odds)), SCORE_DECIMALS),
                "engaged": np.tile(
                    block["engaged"].to_numpy(), len(permuted_features) + 1
                ),
            }
        )

    n_blocks = leads.count() // PERMUTATION_BLOCK_ROWS + 1
    scores = (
        model.space.transform(leads)
        .select("features", "engaged", draw(key_col, "permutation", seed).alias("draw"))
        .groupBy(F.pmod("draw", F.lit(n_blocks)))
        .applyInArrow(score_permutations, "variant bigint, score double, engaged int")
    )
    auc_by_variant = dict(
        compute_classification_metrics(scores, ["variant"])
        .select("variant", "roc_auc")
        .collect()
    )
    variant_by_feature = {
        name: variant for variant, name in enumerate(permuted_features, start=1)
    }
    return create_local_dataframe(
        leads.sparkSession,
        [
            (
                name,
                auc_by_variant.get(0),
                auc_by_variant.get(variant_by_feature.get(name, 0)),
            )
            for name in feature_names
        ],
        "feature string, baseline_auc double, shuffled_auc double",
    ).withColumn("auc_drop", F.col("baseline_auc") - F.col("shuffled_auc"))


def _iter_leaf_paths(
    tree: Tree, node: int, path: dict[str, PathCondition]
) -> Iterator[tuple[float, dict[str, PathCondition]]]:
    """Yield the value and decision path conditions of each leaf under ``node``."""
    feature = tree.feature[node]
    if feature is None:
        yield tree.leaf[node], path
        return
    threshold = tree.threshold[node]
    yes_node = tree.yes_node[node]
    no_node = tree.no_node[node]
    lower, upper, cover_fraction = path.get(feature, PathCondition())
    cover_fraction /= tree.cover[yes_node] + tree.cover[no_node]
    new_upper = threshold if upper is None else min(upper, threshold)
    yield from _iter_leaf_paths(
        tree,
        yes_node,
        {
            **path,
            feature: PathCondition(
                lower, new_upper, cover_fraction * tree.cover[yes_node]
            ),
        },
    )
    yield from _iter_leaf_paths(
        tree,
        no_node,
        {
            **path,
            feature: PathCondition(
                max(lower, threshold), upper, cover_fraction * tree.cover[no_node]
            ),
        },
    )


def _compute_leaf_shapley_values(
    leaf_value: float, cover_fractions: np.ndarray, conditions_met: np.ndarray
) -> np.ndarray:
    """Compute a leaf's Shapley contribution for each path feature (rows of ``conditions_met``) and lead (columns).

    The leaf's value function is a product with one factor per feature: an indicator of its condition if the feature
    is in the coalition, otherwise its cover fraction. By Owen's multilinear extension, the Shapley value is the
    integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly with a few points.
    """
    n_features, n_leads = conditions_met.shape
    if 2**n_features < n_leads:
        bit_positions = np.arange(n_features)[:, None]
        lookup_table = _compute_leaf_shapley_values(
            leaf_value, cover_fractions, np.arange(2**n_features) >> bit_positions & 1
        )
        return lookup_table.take((conditions_met << bit_positions).sum(axis=0), axis=1)
    deltas = conditions_met - cover_fractions[:, None]
    integral = 0.0
    for point, weight in zip(
        *np.polynomial.legendre.leggauss((n_features + 1) // 2), strict=True
    ):
        factors = cover_fractions[:, None] + deltas * (point + 1) / 2
        integral = integral + weight / 2 * factors.prod(axis=0) / factors
    return leaf_value * deltas * integral
