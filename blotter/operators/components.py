"""Connected components by iterative graph contraction.

Edges are range-partitioned into partitions of bounded size. Each task contracts its local components,
leaving only cross-partition edges for the next, much smaller iteration. A long chain therefore takes
a few iterations rather than one per hop, and a high-degree node is split across partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store
from blotter.plans.settings import TASK_EDGES


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with ``component``, its smallest reachable node.

    Nodes are 64-bit integers. An isolated node is included if it has a self-loop.
    """
    spark = edges.sparkSession
    stored = store(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    if not stored.rows:
        return stored.frame.toDF("node", "component")
    num_partitions = math.ceil(stored.rows / TASK_EDGES.of(spark))
    local_components = _find_partition_components(
        stored.frame.repartitionByRange(num_partitions, "a", "b")
    )
    if num_partitions == 1:
        return local_components

    # A node has one row per partition it appears in; its local roots all belong to the same component.
    node_roots = checkpoint(
        local_components.withColumn(
            "root", F.min("component").over(Window.partitionBy("node"))
        )
    )
    root_edges = node_roots.filter(F.col("component") != F.col("root")).selectExpr(
        "component AS a", "root AS b"
    )
    root_components = connected_components(root_edges).withColumnRenamed("node", "root")
    nodes = node_roots.select("node", "root").distinct()
    return lookup_join(nodes, root_components, ["root"], "left").select(
        "node", F.coalesce("component", "root").alias("component")
    )


def _find_partition_components(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each root to its smallest adjacent root and compress paths until no edge spans two components."""
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            a, b = parent[a], parent[b]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(
        union_find, "node bigint, component bigint"
    )
