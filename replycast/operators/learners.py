"""Trainable classifiers. Each learner holds hyperparameters, and its ``fit`` returns a Spark ML pipeline model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from statistics import median
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero
from replycast.operators.binning import ROW_SCHEMA, BinnedRows, binned
from replycast.operators.ensembles import BoostedTrees, BoostingPlan, ForestTrees, boost
from replycast.operators.growing import GrowingTree, Growth, grow
from replycast.operators.matrices import (
    arrow_to_matrix,
    compress_batches,
    decompressed,
    sum_over_batches,
)
from replycast.policy import SEED
from replycast.session import run_concurrently
from replycast.sources.storage import checkpointed

# Training makes hundreds of passes, so partitions should be large enough to amortize task overhead, yet fit in memory.
PARTITION_ROWS = (5_000, 500_000)

# Upper bound on the log loss Hessian per unit of weight. Used to convert Hessian thresholds into row thresholds.
MAX_CURVATURE = 0.25

# Number of trees trained together in the same passes over the data.
TREES_PER_PASS = 12

# Probabilities that a row appears 0, 1, 2, ... times in a bootstrap sample (Poisson with a mean of 1).
BOOTSTRAP = tuple(1 / (math.e * math.factorial(k)) for k in range(9))

COLUMNS = {"featuresCol": "inputs", "labelCol": "label", "weightCol": "weight"}


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``label``, ``features`` and ``vector``), their statistics, and the feature ``slots`` to train on.

    The data is checkpointed as compressed Arrow ``batches``, which all learners read without converting the rows again.
    """

    rows: DataFrame
    batches: DataFrame
    all_names: Sequence[str]
    slots: Sequence[int]
    means: np.ndarray
    deviations: np.ndarray
    n_positive: int
    n_negative: int

    @classmethod
    def of(
        cls,
        encoded: DataFrame,
        names: Sequence[str],
        key: Sequence[str] = ("lead_id",),
        label: str = "engaged",
    ) -> "TrainingSet":
        """Checkpoint encoded rows, partitioned and sorted by ``key``. Learners that do not sample need no key.

        Trees sample per partition. The partition count depends only on the row count, so seeds work across clusters.
        """
        if not names or encoded.isEmpty():
            raise ValueError("There is nothing to train on.")
        if key:
            n_rows, (min_rows, max_rows) = encoded.count(), PARTITION_ROWS
            n_partitions = max(
                math.ceil(math.sqrt(n_rows / min_rows)), math.ceil(n_rows / max_rows)
            )
            encoded = encoded.repartition(n_partitions, *key).sortWithinPartitions(*key)
        columns = F.col(label).cast("int").alias("label"), F.col("features").cast(
            "array<double>"
        )
        batches = checkpointed(compress_batches(encoded.select(*columns)))
        rows = batches.mapInArrow(decompressed, ROW_SCHEMA).withColumn(
            "vector", array_to_vector(F.col("features"))
        )
        return cls(
            rows,
            batches,
            names,
            range(len(names)),
            *_compute_feature_stats(batches, names),
        )

    @property
    def size(self) -> int:
        return self.n_positive + self.n_negative

    @property
    def names(self) -> list[str]:
        return [self.all_names[slot] for slot in self.slots]

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """The ``balanced_weight`` values for the negative and positive class, in that order."""
        return tuple(
            self.size / (2 * max(n, 1)) for n in (self.n_negative, self.n_positive)
        )

    def only(self, names: Sequence[str]) -> "TrainingSet":
        """Return a training set restricted to the named features, sharing the same checkpointed data."""
        return replace(self, slots=[self.all_names.index(name) for name in names])

    def slicer(self, output_col: str = "inputs") -> Transformer:
        return VectorSlicer(
            inputCol="vector", outputCol=output_col, indices=list(self.slots)
        )

    def balanced_weight(self, label: str = "label") -> Column:
        """Return a sample weight column that gives both classes the same total weight."""
        return self.size / (
            2.0 * F.when(F.col(label) == 1, self.n_positive).otherwise(self.n_negative)
        )


class Learner(Protocol):
    def fit(self, data: TrainingSet) -> PipelineModel: ...


@dataclass(frozen=True)
class MostFrequentBaseline:
    """Always predicts the majority class."""

    def fit(self, data: TrainingSet) -> PipelineModel:
        return _build_sql_scoring_model(f"{data.n_positive} > {data.n_negative}")


@dataclass(frozen=True)
class StratifiedRandomBaseline:
    """Predicts at random from the training class distribution. Identical features get the same prediction."""

    seed: int = SEED

    def fit(self, data: TrainingSet) -> PipelineModel:
        return _build_sql_scoring_model(
            f"pmod(xxhash64('guess', {self.seed}, features), {data.size}) < {data.n_positive}"
        )


class LinearTerm(NamedTuple):
    slot: int
    coefficient: float
    mean: float
    deviation: float


class LinearModel(NamedTuple):
    """A linear model of the log-odds over standardised features."""

    intercept: float
    terms: Sequence[LinearTerm]

    def pipeline(self) -> PipelineModel:
        """Build a pipeline that scores with a SQL expression, so it stays in codegen and saves like any other model."""
        sql_terms = [
            f"{coef}D * (features[{slot}] - {mean}D) / {stddev}D"
            for slot, coef, mean, stddev in self.terms
        ]
        return _build_sql_scoring_model(
            f"1 / (1 + exp(-({self.intercept}D + {' + '.join(sql_terms)})))"
        )


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression on standardised features, with an L2 penalty of ``0.5 * ||w||^2``."""

    tolerance: float = 1e-7
    max_passes: int = 50

    def solve(self, data: TrainingSet) -> LinearModel:
        """Fit with Newton's method, which reaches the exact optimum in a tenth of the passes of Spark ML's L-BFGS."""
        slots = list(data.slots)
        n_features = len(data.all_names)
        means = data.means[slots]
        stddevs = data.deviations[slots]
        class_weights = np.array(data.balanced_weights)

        def compute_derivatives(coefs: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
            standardized = (
                arrow_to_matrix(batch["features"], n_features).take(slots, axis=1)
                - means
            ) / stddevs
            inputs = np.column_stack([np.ones(len(batch)), standardized])
            labels = batch["label"].to_numpy()
            weighted_inputs = inputs.T * class_weights.take(labels == 1)
            scores = (1 + np.tanh(inputs @ coefs / 2)) / 2
            gradient = weighted_inputs @ (scores - labels)
            return np.vstack(
                [gradient, weighted_inputs * (scores * (1 - scores)) @ inputs]
            )

        coefs, penalty = np.zeros(len(slots) + 1), np.diag([0.0] + [1.0] * len(slots))
        for _ in range(self.max_passes):
            sums = sum_over_batches(
                data.batches,
                partial(compute_derivatives, coefs),
                (len(coefs) + 1, len(coefs)),
            )
            step, *_ = np.linalg.lstsq(sums[1:] + penalty, sums[0] + penalty @ coefs)
            coefs = coefs - step
            if np.abs(step).max() < self.tolerance:
                return LinearModel(
                    coefs[0], list(map(LinearTerm, slots, coefs[1:], means, stddevs))
                )
        raise ArithmeticError(
            f"Logistic regression did not converge in {self.max_passes} passes."
        )

    def fit(self, data: TrainingSet) -> PipelineModel:
        return self.solve(data).pipeline()


@dataclass(frozen=True)
class RandomForestLearner:
    """A class-balanced random forest."""

    n_trees: int = 100
    max_depth: int = 10
    seed: int = SEED

    def fit(self, data: TrainingSet) -> PipelineModel:
        return self.pipeline(self.grown(data), data)

    def grown(self, data: TrainingSet) -> ForestTrees:
        if self.n_trees < 1 or self.max_depth < 0:
            raise ValueError(
                f"There must be a tree, and the depth must not be negative in {self}."
            )
        class_weights = data.balanced_weights
        features_per_node = (
            math.ceil(math.sqrt(len(data.slots)))
            if self.n_trees > 1
            else len(data.slots)
        )
        with binned(
            data.batches, [data.slots], class_weights[1] / class_weights[0]
        ) as rows:
            tree_params = Growth(
                0,
                rows.bins[0],
                self.max_depth,
                features_per_node,
                class_weights,
                BOOTSTRAP,
                self.seed,
            )
            trees = [GrowingTree(tree_params, index) for index in range(self.n_trees)]
            for group in _split_into_passes(trees):
                grow(rows.dealt_for(len(group)), group)
        return ForestTrees(trees)

    def pipeline(self, model: ForestTrees, data: TrainingSet) -> PipelineModel:
        forest = model.classifier(
            data.rows.sparkSession, COLUMNS | {"numTrees": self.n_trees}
        )
        return PipelineModel([data.slicer(), forest])


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees.

    Hyperparameters follow second-order boosting conventions and are converted, since the trees are fitted to gradients
    only: ``min_child_weight`` is the minimum Hessian sum in a child, and ``min_gain`` a split's minimum total gain.
    """

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_child_weight: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    min_gain: float = 0.0
    positive_weight: float = 1.0
    seed: int = SEED

    def fit(self, data: TrainingSet) -> PipelineModel:
        return self.pipeline(self.grown(data), data)

    def grown(self, data: TrainingSet) -> BoostedTrees:
        (model,) = fit_boosted_models([(self, data)])
        return model

    def row_draws(self) -> list[Column]:
        """Return a row sampling mask per tree, selecting the rows that Spark ML would sample with the same seed."""
        tree_indices = range(self.n_trees if self.row_share < 1 else 0)
        return [
            F.rand(self.seed + index + 1) < self.row_share for index in tree_indices
        ]

    def plan(
        self, data: TrainingSet, rows: BinnedRows, feature_set: int, flagged: bool
    ) -> BoostingPlan:
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                f"The learning rate and both shares must be above 0 and at most 1 in {self}."
            )
        if min(self.n_trees, self.min_child_weight) <= 0:
            raise ValueError(
                f"The number of trees and the child weight must be above 0 in {self}."
            )
        if min(self.max_depth, self.min_gain, self.positive_weight) < 0:
            raise ValueError(
                f"The depth, the gain and the positive weight must not be negative in {self}."
            )
        total_weight = data.n_negative + self.positive_weight * data.n_positive
        tree_params = Growth(
            feature_set,
            rows.bins[feature_set],
            self.max_depth,
            features_per_node=math.ceil(self.column_share * len(data.slots)),
            class_weights=(1.0, self.positive_weight),
            copy_chances=(
                (1 - self.row_share, self.row_share) if self.row_share < 1 else None
            ),
            seed=self.seed,
            min_rows=math.ceil(
                self.min_child_weight / MAX_CURVATURE * data.size / total_weight
            ),
            min_gain=self.min_gain / (MAX_CURVATURE * total_weight * self.row_share),
            flagged=flagged,
        )
        return BoostingPlan(tree_params, self.n_trees, float(self.learning_rate))

    def pipeline(self, model: BoostedTrees, data: TrainingSet) -> PipelineModel:
        params = {
            "maxIter": self.n_trees,
            "stepSize": float(self.learning_rate),
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.column_share)),
        }
        return PipelineModel(
            [data.slicer(), model.classifier(data.rows.sparkSession, COLUMNS | params)]
        )


def fit_boosted_models(
    specs: Sequence[tuple[GradientBoostingLearner, TrainingSet]],
) -> list[BoostedTrees]:
    """Fit boosted models on feature subsets of the same checkpointed data. Models of similar depth share passes.

    Rows are binned once, using the median positive weight. Sampling masks are stored with the rows if all models have
    the same hyperparameters; otherwise the masks would be larger than the data, so tasks generate them in each pass.
    """
    if not specs:
        return []
    batches = specs[0][1].batches
    if any(data.batches is not batches for _, data in specs):
        raise ValueError("Models that are fitted together must share their rows.")
    slot_sets = list(dict.fromkeys(tuple(data.slots) for _, data in specs))
    order = sorted(
        range(len(specs)),
        key=lambda index: (-specs[index][0].max_depth, specs[index][0].n_trees),
    )
    masks = (
        specs[0][0].row_draws() if len({learner for learner, _ in specs}) == 1 else []
    )
    with binned(
        batches,
        slot_sets,
        median(learner.positive_weight for learner, _ in specs),
        masks,
    ) as rows:
        plans = [
            learner.plan(data, rows, slot_sets.index(tuple(data.slots)), bool(masks))
            for learner, data in specs
        ]
        jobs = [
            partial(boost, rows, [plans[index] for index in group])
            for group in _split_into_passes(order)
        ]
        models = dict(
            zip(
                order,
                chain.from_iterable(run_concurrently(batches.sparkSession, jobs)),
                strict=True,
            )
        )
    return [models[index] for index in range(len(specs))]


def with_score(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """Add a fitted classifier's ``score`` to rows that have the ``features`` it was trained on."""
    predictions = model.transform(
        encoded.withColumn("vector", array_to_vector(F.col("features")))
    )
    if "score" not in predictions.columns:
        predictions = predictions.withColumn(
            "score", coalesce_zero(F.get(vector_to_array(F.col("probability")), 1))
        )
    return predictions.select(*encoded.columns, "score")


def _compute_feature_stats(
    batches: DataFrame, names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Return feature means, standard deviations (1 for constant features), and the positive and negative counts."""
    n_features = len(names)

    def compute_totals(batch: pa.RecordBatch) -> np.ndarray:
        values = (
            batch["features"].flatten().to_numpy(False).reshape(len(batch), n_features)
        )
        return np.append(
            values.sum(axis=0), [np.nansum(batch["label"].to_numpy(False)), len(batch)]
        )

    sums = sum_over_batches(batches, compute_totals, (n_features + 2,))
    means = sums[:n_features] / sums[-1]
    n_positive = int(sums[-2])
    n_rows = int(sums[-1])
    if invalid_features := [
        name for name, mean in zip(names, means, strict=True) if not math.isfinite(mean)
    ]:
        raise ValueError(
            f"Cannot train on missing or infinite values in {', '.join(invalid_features)}."
        )

    def compute_residual_sums(batch: pa.RecordBatch) -> np.ndarray:
        residuals = arrow_to_matrix(batch["features"], n_features) - means
        return np.stack(
            [residuals.sum(axis=0), np.einsum("ij,ij->j", residuals, residuals)]
        )

    # The mean residual corrects the first pass's rounding error, so constant features get zero variance.
    mean_residuals, mean_squares = (
        sum_over_batches(batches, compute_residual_sums, (2, n_features)) / n_rows
    )
    variances = mean_squares - mean_residuals**2
    return (
        means + mean_residuals,
        np.sqrt(np.where(variances > 0, variances, 1.0)),
        n_positive,
        n_rows - n_positive,
    )


def _split_into_passes(items: Sequence) -> list[Sequence]:
    return [
        items[start : start + TREES_PER_PASS]
        for start in range(0, len(items), TREES_PER_PASS)
    ]


def _build_sql_scoring_model(score: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, double({score}) AS score FROM __THIS__")]
    )
