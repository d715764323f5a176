"""Array-based gradient-boosted trees for vectorised scoring of Arrow batches."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.operators.matrices import arrow_to_matrix
from replycast.sources.tables import collect_at_most, create_local_dataframe

# Size limit enforced at load time, because the ensemble is sent to every Spark task.
MAX_NODES = 1_000_000

NODE_TYPE = "struct<feature: string, threshold: double, yes_node: int, no_node: int, leaf: double, cover: double>"


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node, with the root at index 0.

    ``feature`` is None for leaves. Values below ``threshold`` follow the ``yes_node`` branch.
    """

    feature: tuple[str | None, ...]
    threshold: tuple[float | None, ...]
    yes_node: tuple[int | None, ...]
    no_node: tuple[int | None, ...]
    leaf: np.ndarray
    cover: tuple[float, ...]

    def log_odds(self, inputs: dict[str, np.ndarray]) -> np.ndarray:
        """Return the leaf value for each input row."""
        return self.leaf.take(self._reached(inputs, 0))

    def _reached(self, inputs: dict[str, np.ndarray], node: int) -> np.ndarray:
        if self.feature[node] is None:
            return np.int32(node)
        yes_leaves = self._reached(inputs, self.yes_node[node])
        no_leaves = self._reached(inputs, self.no_node[node])
        # Use arithmetic instead of np.where to avoid CPU branch mispredictions.
        return no_leaves + (inputs[self.feature[node]] < self.threshold[node]) * (
            yes_leaves - no_leaves
        )


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values sum to the log-odds of a reply."""

    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Ensemble":
        """Load an ensemble from a DataFrame with the ``model_trees`` columns ``tree_id`` and ``nodes``."""
        nodes = trees.select("tree_id", F.posexplode("nodes"))
        return cls._from_nodes(
            nodes.select("tree_id", "pos", *[f"col.{name}" for name in Tree._fields])
        )

    @classmethod
    def from_spark_ml(
        cls,
        saved_nodes: DataFrame,
        weights: Sequence[float],
        feature_names: Sequence[str],
    ) -> "Ensemble":
        """Convert the saved nodes of a ``GBTClassificationModel`` with the given tree weights and feature names."""
        nodes = saved_nodes.select("treeID", "nodeData.*").select(
            "treeID",
            "id",
            F.get(F.lit(list(feature_names)), F.col("split.featureIndex")),
            F.get("split.leftCategoriesOrThreshold", 0),
            F.nullif(F.col("leftChild"), F.lit(-1)),
            F.nullif(F.col("rightChild"), F.lit(-1)),
            F.when(F.col("leftChild") < 0, F.col("prediction")),
            F.get("impurityStats", 0),
        )
        # Spark ML trees sum to half the log-odds and split on <=, so double the leaves and raise thresholds by one ULP.
        trees = [
            tree._replace(
                leaf=2 * weight * tree.leaf,
                threshold=tuple(
                    None if value is None else math.nextafter(value, math.inf)
                    for value in tree.threshold
                ),
            )
            for tree, weight in zip(cls._from_nodes(nodes).trees, weights, strict=True)
        ]
        return cls(tuple(trees))

    @classmethod
    def _from_nodes(cls, nodes: DataFrame) -> "Ensemble":
        """Build an ensemble from rows of tree ID, node ID and the ``Tree`` fields, in that order."""
        trees = []
        for _, rows in groupby(
            sorted(collect_at_most(nodes, MAX_NODES, "tree nodes")), key=itemgetter(0)
        ):
            tree = Tree(*zip(*[row[2:] for row in rows], strict=True))
            trees.append(tree._replace(leaf=np.array(tree.leaf, dtype=float)))
        return cls(tuple(trees))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the ensemble to a DataFrame that ``from_table`` can load."""
        rows = []
        for tree_id, tree in enumerate(self.trees):
            leaves = [
                None if math.isnan(value) else value for value in tree.leaf.tolist()
            ]
            rows.append((tree_id, list(zip(*tree._replace(leaf=leaves), strict=True))))
        return create_local_dataframe(
            spark, rows, f"tree_id bigint, nodes array<{NODE_TYPE}>"
        )

    @property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted(
            {name for tree in self.trees for name in tree.feature if name is not None}
        )

    def inputs(
        self, features: pa.Array, feature_names: Sequence[str]
    ) -> dict[str, np.ndarray]:
        """Convert a batch of feature vectors to one array per used feature. Missing features default to 0."""
        columns = dict(
            zip(
                feature_names,
                arrow_to_matrix(features, len(feature_names)).T.copy(),
                strict=True,
            )
        )
        zeros = np.zeros(len(features))
        return {name: columns.get(name, zeros) for name in self.features}

    def log_odds(self, inputs: dict[str, np.ndarray], num_rows: int) -> np.ndarray:
        total = np.zeros(num_rows)
        for tree in self.trees:
            total += tree.log_odds(inputs)
        return total
