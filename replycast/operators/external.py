"""Scoring with a classifier and a category encoder that were trained outside Spark."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.functions.text import coalesce_unknown
from replycast.operators.feature_space import Feature, FeatureSpace, FeatureKind
from replycast.operators.matrices import arrow_to_matrix

MAX_MODEL_BYTES = 512 * 2**20


class Classifier(Protocol):
    def predict_proba(self, inputs: pd.DataFrame) -> np.ndarray:
        """Return one row per lead with the probabilities of class 0 and class 1, as in scikit-learn."""


class Encoder(Protocol):
    def transform(self, categories: pd.DataFrame) -> pd.DataFrame:
        """Return the same columns with each category encoded as a number."""


@dataclass
class OnnxClassifier:
    """An ONNX classifier that takes a single float matrix and returns class probabilities as its last output."""

    model: bytes

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )

    def predict_proba(self, inputs: pd.DataFrame) -> np.ndarray:
        outputs = self._session.run(
            None, {self._session.get_inputs()[0].name: inputs.to_numpy(np.float32)}
        )
        return pd.DataFrame(outputs[-1]).to_numpy()


def score_with_external_model(
    leads: DataFrame,
    space: FeatureSpace,
    classifier: Classifier,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Add a ``probability`` column. The classifier is deserialized once per task and scores whole Arrow batches.

    Spark computes the features defined by ``space``. If an encoder is provided, it overrides the feature space's
    own rates for the target-encoded fields.
    """
    serialized_model = cloudpickle.dumps((classifier, encoder))
    if len(serialized_model) > MAX_MODEL_BYTES:
        raise ValueError(
            "The model is too large to broadcast; pass objects that load it from shared storage."
        )
    broadcast_model = leads.sparkSession.sparkContext.broadcast(serialized_model)
    names = space.names
    encoder_cols = [
        feature.name
        for feature in space.features
        if feature.kind == FeatureKind.RATE and encoder is not None
    ]

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_classifier, task_encoder = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            inputs = pd.DataFrame(
                arrow_to_matrix(batch.field("features"), len(names)),
                columns=names,
                copy=True,
            )
            if encoder_cols:
                categories = pd.DataFrame(
                    {name: batch.field(name).to_pandas() for name in encoder_cols}
                )
                inputs[encoder_cols] = np.asarray(
                    task_encoder.transform(categories), dtype=float
                )
            yield pa.array(
                np.asarray(task_classifier.predict_proba(inputs), dtype=float)[:, 1]
            )

    udf_input = F.struct(
        "features", *[coalesce_unknown(name).alias(name) for name in encoder_cols]
    )
    return (
        _drop_features(space, encoder_cols)
        .transform(leads)
        .select(*leads.columns, predict(udf_input).alias("probability"))
    )


def _drop_features(space: FeatureSpace, names: Sequence[str]) -> FeatureSpace:
    features = [
        Feature(feature.name, FeatureKind.ABSENT) if feature.name in names else feature
        for feature in space.features
    ]
    return replace(space, features=tuple(features))
