"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ledger_metrics.operators.keyed import lookup
from ledger_metrics.sources.files import IterationMaterializer, materialize

# Target partition size for the initial local contraction, which uses about 100 MB per task.
EDGES_PER_TASK = 1_000_000


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to its local component's minimum node."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )


def _lowest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(edges, _lowest_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _lowest_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(
    pairs: DataFrame, src_col: str, dst_col: str, parent_dir: str | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Root nodes have no output row.

    Nodes are 64-bit integers, and ``pairs`` is scanned twice. The edge count never increases, and the number of
    iterations grows with the logarithm of a component's size, not with its diameter. Each iteration's
    intermediate table is deleted once the next one is written.
    """
    edges = pairs.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    partitioned_edges = edges.repartition(1 + pairs.count() // EDGES_PER_TASK)
    with closing(IterationMaterializer()) as materializer:
        edges = materializer.hand_on(
            partitioned_edges.mapInArrow(_local_stars, "high long, low long")
        )
        while not _is_star_forest(edges):
            edges = materializer.hand_on(_small_star(_large_star(edges)))
        return materialize(
            edges.select(col("high").alias("node"), col("low").alias("root")),
            parent_dir,
        )
