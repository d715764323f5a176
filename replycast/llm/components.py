"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Before each pair of steps, every task contracts its bounded partition of edges locally, which avoids most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replycast.sources.storage import checkpointed, stored

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest ID in its component. Roots are omitted."""
    edges = stored(_canonicalize_edges(edges))
    while n_edges := edges.count():
        partitioned_edges = edges.repartition(
            math.ceil(n_edges / edges_per_task), "node", "root"
        )
        edges = stored(
            partitioned_edges.mapInArrow(
                _contract_local_components, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            break
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(F.col, edges.columns)
    oriented = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return oriented.distinct()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with union-find, linking larger roots to smaller ones."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = nodes != nodes[parents]
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parents][non_root_mask]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return not degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum ID in its neighbourhood."""
    min_neighbours = checkpointed(
        edges.groupBy(F.col("node").alias("id")).agg(F.min("root").alias("smallest"))
    )
    joined = edges.join(min_neighbours, F.col("root") == F.col("id"), "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum ID among them."""
    min_neighbours = checkpointed(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    return _canonicalize_edges(
        edges.join(min_neighbours, "node")
        .select("root", "smallest")
        .union(min_neighbours)
    )
