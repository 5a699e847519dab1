"""Spatial partitioning into load-balanced territories, one around each owner.

Each place is assigned to the owner that minimizes distance plus a per-owner weight (an additively weighted Voronoi
diagram). Each territory is star-shaped around its owner, so it is contiguous and contains the owner. The weights
balance the loads, and no balanced assignment has a smaller mean distance (Aurenhammer, Hoffmann and Aronov, 1998).

Places are aggregated into quadtree cells, finer where load is high, and the weights are fitted on those cells. Where
water or a high-load cell disconnects or unbalances a territory, its border cells are reassigned. The number of cells
scales with the number of owners, not the number of places.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.territory_borders import adjust_borders
from blotter.plans.joins import lookup_join
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import checkpoint, store

# The quadtree starts at 2**6 cells per side and subdivides to at most 2**20 per side.
_FIRST_LEVEL, _LAST_LEVEL = 6, 20
# Split a cell while it exceeds this fraction of the target load per owner or contains multiple homes.
_MAX_CELL_LOAD_FRACTION = 1 / 200
# Stop balancing after this many consecutive iterations without improvement.
_MAX_STALLED_ITERATIONS = 25
# A territory's neighbours can block it from growing, so try several distance exponents.
_DISTANCE_EXPONENTS = (1.0, 1.1, 0.9, 1.3)


def assign_territories(
    places_df: DataFrame, owners_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Assign an ``owner`` to each place, forming contiguous territories of similar load around the owners.

    ``places_df`` has a numeric ID ``place``, ``lat``, ``lon`` and a positive ``load``, and is scanned several times.
    Edges (``a``, ``b``) connect adjacent places. Owners have ``owner``, ``lat``, ``lon`` and a nullable ``home``:
    a place pinned to that owner unless another owner shares it. The result is empty if there are no owners.
    """
    owner_rows = sorted(owners_df.select("owner", "lat", "lon", "home").collect())
    south, north, west, east, total_load = places_df.selectExpr(
        "min(lat)", "max(lat)", "min(lon)", "max(lon)", "sum(load)"
    ).first()
    if not owner_rows or total_load is None:
        return places_df.limit(0).withColumn("owner", F.lit(None).cast("string"))
    lon_scale = math.cos(math.radians((south + north) / 2))
    extent = max(north - south, (east - west) * lon_scale, 1e-9) * 1.001
    is_home = F.col("place").isin(
        [row.home for row in owner_rows if row.home is not None]
    )
    scaled_df = places_df.withColumns(
        {
            "_x": (F.col("lon") - west) * lon_scale / extent,
            "_y": (F.col("lat") - south) / extent,
            "_is_home": is_home,
        }
    )

    cells = store(
        _build_quadtree_cells(
            scaled_df, total_load / len(owner_rows) * _MAX_CELL_LOAD_FRACTION
        )
    )
    cell_lookup = cells.narrowed(cells.frame.select("_cell"))
    indexed_df = checkpoint(
        lookup_join(
            _explode_to_cell_levels(scaled_df), cell_lookup, ["_cell"], "left_semi"
        )
    )
    cell_ids, x, y, loads, home_places = zip(
        *sorted(cells.frame.collect()), strict=True
    )
    positions = np.array(
        [
            complex((row.lon - west) * lon_scale, row.lat - south) / extent
            for row in owner_rows
        ]
    )
    # Add deterministic jitter so that co-located owners are each offset in a different direction.
    positions += 1e-5 * np.exp(2.4j * np.arange(len(owner_rows)))
    distances, loads = np.abs(
        np.array(x) + 1j * np.array(y) - positions[:, None]
    ), np.array(loads)

    owner_by_home = {row.home: index for index, row in enumerate(owner_rows)}
    home_cells = {
        cell: owner_by_home[place]
        for cell, place in enumerate(home_places)
        if place is not None
    }
    neighbours = _build_cell_adjacency(indexed_df, edges_df, cell_ids)
    candidates = (
        adjust_borders(
            _balance_assignments(distances**exponent, loads),
            distances,
            loads,
            neighbours,
            home_cells,
        )
        for exponent in _DISTANCE_EXPONENTS
    )
    best_assignment = min(
        candidates,
        key=lambda assignment: round(
            np.ptp(np.bincount(assignment, loads)) / total_load * len(owner_rows), 1
        ),
    )
    rows = [
        (cell_id, owner_rows[index].owner)
        for cell_id, index in zip(cell_ids, best_assignment, strict=True)
    ]
    cell_owners_df = create_literal_table(
        places_df.sparkSession, rows, "_cell bigint, owner string"
    )
    return lookup_join(indexed_df, cell_owners_df, ["_cell"]).select(
        *places_df.columns, "owner"
    )


def _build_cell_adjacency(
    indexed_df: DataFrame, edges_df: DataFrame, cell_ids: Sequence[int]
) -> list[list[int]]:
    """Build the cell adjacency list. Two cells are adjacent if an edge connects their places."""
    a_df, b_df = (
        indexed_df.selectExpr(f"place AS {endpoint}", f"_cell AS cell_{endpoint}")
        for endpoint in ("a", "b")
    )
    cell_edges_df = (
        edges_df.join(a_df, "a")
        .join(b_df, "b")
        .select("cell_a", "cell_b")
        .filter("cell_a != cell_b")
        .distinct()
    )
    index_by_id = {cell_id: index for index, cell_id in enumerate(cell_ids)}
    neighbours = [[] for _ in cell_ids]
    for a, b in sorted(cell_edges_df.collect()):
        neighbours[index_by_id[a]].append(index_by_id[b])
        neighbours[index_by_id[b]].append(index_by_id[a])
    return neighbours


def _explode_to_cell_levels(scaled_df: DataFrame) -> DataFrame:
    """Explode each place into one row per quadtree level, with its ``_cell`` and that cell's ``_parent``."""

    def get_cell_id(level: int) -> Column:
        return F.expr(
            f"{1 << 2 * level}L + floor(_x * {1 << level}) * {1 << level} + floor(_y * {1 << level})"
        )

    path = [
        F.lit(0).cast("long"),
        *map(get_cell_id, range(_FIRST_LEVEL, _LAST_LEVEL + 1)),
    ]
    cell_pairs = (
        F.struct(parent.alias("_parent"), child.alias("_cell"))
        for parent, child in zip(path, path[1:], strict=False)
    )
    return scaled_df.select("*", F.inline(F.array(*cell_pairs)))


def _build_quadtree_cells(scaled_df: DataFrame, max_load: float) -> DataFrame:
    """Return the ID, load-weighted centroid, total load and home (if any) of each quadtree leaf cell."""
    centroid = (
        F.round(F.sum(F.col(axis) * F.col("load")) / F.sum("load"), 9)
        for axis in ("_x", "_y")
    )
    cell_stats_df = (
        _explode_to_cell_levels(scaled_df)
        .groupBy("_parent", "_cell")
        .agg(
            *centroid,
            F.round(F.sum("load"), 6).alias("load"),
            F.min(F.when(F.col("_is_home"), F.col("place"))).alias("home"),
            F.count_if("_is_home").alias("homes"),
        )
    )
    should_split = ((F.col("load") > max_load) | (F.col("homes") > 1)) & (
        F.col("_cell") < 1 << 2 * _LAST_LEVEL
    )
    parents_df = (
        cell_stats_df.filter(should_split)
        .select("_cell")
        .union(scaled_df.sparkSession.range(1))
        .toDF("_parent")
    )
    return lookup_join(
        cell_stats_df.filter(~should_split), parents_df, ["_parent"], "left_semi"
    ).drop("_parent", "homes")


def _balance_assignments(distances: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the owner of each cell, tuning each owner's additive weight in turn to approach the target load."""
    weights = np.zeros(len(distances))
    target_load = loads.sum() / len(distances)
    best_assignment = distances.argmin(axis=0)
    min_imbalance = math.inf
    stalled_iterations = 0
    while len(distances) > 1 and stalled_iterations < _MAX_STALLED_ITERATIONS:
        costs = distances + weights[:, None]
        suffix_min = np.minimum.accumulate(costs[::-1])[::-1]
        prefix_min = np.full(len(loads), np.inf)
        for owner, owner_distances in enumerate(distances):
            margins = (
                np.minimum(
                    prefix_min,
                    suffix_min[owner + 1] if owner + 1 < len(suffix_min) else np.inf,
                )
                - owner_distances
            )
            order = np.argsort(-margins)
            cutoff = max(
                1,
                np.searchsorted(
                    np.cumsum(loads[order]) - loads[order] / 2, target_load
                ),
            )
            weights[owner] = margins[order[cutoff - 1 : cutoff + 1]].mean()
            prefix_min = np.minimum(prefix_min, owner_distances + weights[owner])
        assignment = (distances + weights[:, None]).argmin(axis=0)
        imbalance = np.square(
            np.bincount(assignment, loads, len(distances)) - target_load
        ).sum()
        stalled_iterations += 1
        if imbalance < 0.99 * min_imbalance:
            best_assignment = assignment
            min_imbalance = imbalance
            stalled_iterations = 0
    return best_assignment
