"""Convert between Arrow batches and NumPy matrices, and sum small matrices across a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**24


def arrow_to_matrix(list_array: pa.Array, n_cols: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), n_cols)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def compress_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into one compressed row, to reduce storage and avoid repeated Arrow conversion."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(compress, "batch binary")


def decompressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the output of ``compress_batches`` one batch at a time. Other batches pass through unchanged."""
    for batch in batches:
        if batch.schema.names == ["batch"]:
            for payload in batch["batch"]:
                yield from pa.ipc.open_stream(
                    payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
                )
        else:
            yield batch


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape results of ``batch_fn`` element-wise, first within each partition, then across partitions."""
    if math.prod(shape) > MAX_CELLS:
        raise ValueError(f"Sums of shape {shape} are too large; use fewer features.")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(batch_fn, decompressed(batches)), np.zeros(shape)).ravel()
        (nonzero_indices,) = sums.nonzero()
        yield pa.record_batch({"cell": nonzero_indices, "part": sums[nonzero_indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, part double")
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("sum")).toArrow()
    total = np.zeros(math.prod(shape))
    total[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy()
    return total.reshape(shape)
