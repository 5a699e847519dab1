"""Label propagation from seed nodes along the shortest paths of a weighted graph.

Edges are range-partitioned into subgraphs of bounded size, and each task propagates labels to convergence
within its partition. A path therefore takes one iteration per partition crossing rather than one per edge,
and partitions with no incoming updates are skipped. High-degree nodes are split across partitions.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.scratch import checkpoint, store
from blotter.plans.settings import TASK_EDGES

_NO_PARTITION = -1


def propagate_labels(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    max_cost: float = math.inf,
    locality: Sequence[str] = (),
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` from any seed and the smallest ``label`` at that cost.

    Edges run from ``node`` to ``neighbour`` with a positive integer weight ``step``. Seeds have ``node`` and a
    non-null ``label``. Nodes that cost more than ``max_cost`` to reach are excluded. Fewer iterations are needed
    if sorting by the ``locality`` columns co-locates nearby edges.
    """
    stored_edges = store(edges_df)
    num_partitions = max(
        math.ceil(stored_edges.rows / TASK_EDGES.of(edges_df.sparkSession)), 1
    )
    partitioned_df = stored_edges.frame.repartitionByRange(
        num_partitions, *locality, "node", "neighbour"
    )
    graph_df = checkpoint(
        partitioned_df.select(
            "node", "neighbour", "step", F.spark_partition_id().alias("piece")
        )
    )
    node_partitions_df = checkpoint(graph_df.select("node", "piece").distinct())

    # ``found_in`` is the partition that just improved a node; it is null once the others have received the update.
    candidates_df = seeds_df.select(
        "node",
        F.lit(0).cast("long").alias("cost"),
        "label",
        F.lit(_NO_PARTITION).alias("found_in"),
    )
    while True:
        best = F.min(F.struct("cost", "label", "found_in")).alias("best")
        reached_df = checkpoint(
            candidates_df.groupBy("node").agg(best).select("node", "best.*")
        )
        updates_df = reached_df.join(node_partitions_df, "node").filter(
            F.col("found_in") != F.col("piece")
        )
        frontier = store(updates_df, pieces=F.collect_set("piece"))
        if not frontier.rows:
            return reached_df.drop("found_in")
        active_edges_df = graph_df.filter(
            F.col("piece").isin(frontier.totals["pieces"])
        )
        propagated_df = _propagate_within_partitions(
            active_edges_df, frontier.frame, max_cost
        )
        candidates_df = reached_df.drop("found_in").unionByName(
            propagated_df, allowMissingColumns=True
        )


def _propagate_within_partitions(
    graph_df: DataFrame, frontier_df: DataFrame, max_cost: float
) -> DataFrame:
    def run_bellman_ford(edges: pa.Table, frontier: pa.Table) -> pa.Table:
        """Run Bellman-Ford with each node's state packed into one integer that sorts by cost, then label."""
        node_ids = pa.chunked_array(
            [
                *edges["node"].chunks,
                *edges["neighbour"].chunks,
                *frontier["node"].chunks,
            ]
        )
        nodes = node_ids.combine_chunks().dictionary_encode()
        source_idx, target_idx, frontier_idx = np.split(
            nodes.indices.to_numpy(), [len(edges), 2 * len(edges)]
        )
        labels, rank = np.unique(frontier["label"].to_numpy(), return_inverse=True)
        weights = edges["step"].to_numpy().astype(np.int64) * len(labels)

        unreached = np.iinfo(np.int64).max
        best = np.full(len(nodes.dictionary), unreached)
        best[frontier_idx] = frontier["cost"].to_numpy() * len(labels) + rank
        improved = best < unreached
        while improved.any():
            is_active = improved[source_idx]
            previous_best = best.copy()
            tentative = best[source_idx[is_active]] + weights[is_active]
            np.minimum.at(
                best,
                target_idx[is_active],
                np.where(tentative // len(labels) <= max_cost, tentative, unreached),
            )
            improved = best < previous_best

        cost, rank = np.divmod(best, len(labels))
        partition_ids = pa.repeat(frontier["entered"][0], len(best))
        result = pa.table(
            {
                "node": nodes.dictionary,
                "cost": cost,
                "label": labels[rank],
                "found_in": partition_ids,
            }
        )
        return result.filter(best < unreached)

    cogrouped = graph_df.groupBy("piece").cogroup(
        frontier_df.withColumnRenamed("piece", "entered").groupBy("entered")
    )
    return cogrouped.applyInArrow(
        run_bellman_ford, frontier_df.drop("piece").schema.toNullable()
    )
