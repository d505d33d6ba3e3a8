"""Connected components of a graph of any size or diameter."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, xxhash64

from trustlake.limits import TASK_ROWS
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize, materialize_counted


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of the same type. Edges are split into partitions of bounded size, and each task
    contracts its partition into local components. A node shared by several local components links them, giving a
    smaller graph for the next iteration. A node's edges mostly share a partition, so even a chain shrinks by a
    constant factor per iteration.
    """
    levels, node_type = [], edges_df.dtypes[0][1]
    edges_df, num_edges = materialize_counted(edges_df.toDF("a", "b"))
    while True:
        num_partitions = max(ceil(num_edges / TASK_ROWS.of(edges_df)), 1)
        local_roots_df = materialize(
            _partition_edges(edges_df, num_partitions, len(levels)).mapInArrow(
                _contract_partition, f"node {node_type}, root {node_type}"
            )
        )
        if num_partitions == 1:
            break
        min_roots_df = materialize(
            local_roots_df.groupBy("node").agg(F.min("root").alias("piece"))
        )
        levels.append(min_roots_df)
        links_df = (
            local_roots_df.join(min_roots_df, "node")
            .filter("root != piece")
            .select("root", "piece")
            .distinct()
        )
        edges_df, num_edges = materialize_counted(links_df.toDF("a", "b"))

    roots_df = local_roots_df
    for level_df in reversed(levels):
        joined_df = salted_join(
            level_df, roots_df.withColumnRenamed("node", "piece"), ["piece"], "left"
        )
        roots_df = materialize(
            joined_df.select("node", coalesce("root", "piece").alias("root"))
        )
    return roots_df


def _partition_edges(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Range-partition edges by their lower endpoint hash.

    Unlike hash partitioning, this can also split the edges of a high-degree node.
    """
    if num_partitions == 1:
        return edges_df.coalesce(1)
    endpoint_hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")]
    return edges_df.repartitionByRange(
        num_partitions, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node connected to it within the partition."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])
