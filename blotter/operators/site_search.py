"""Exact nearest-neighbour search for sites as numerous as the points, such as census block centres.

A single grid join against nearby sites resolves most points. The rest (remote points and points next to
dense clusters of sites) fall back to a top-down search of the tile hierarchy, which expands only the tiles
that can still contain a match. No step cross joins points with all sites.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import MILES_PER_DEGREE, miles_to_site, normalize_lat_lon
from blotter.operators import tiles
from blotter.operators.cells import CellGrid
from blotter.operators.ranking import top_n_per_group
from blotter.operators.tiles import (
    CHILD_COLUMN,
    RADIUS_COLUMN,
    SIZE_COLUMN,
    TILE_COLUMN,
)
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import store
from blotter.plans.settings import CELL_SITES

_LEVELS = range(tiles.MAX_LEVEL + 1)
# The tile search starts at the finest level with at most this many non-empty tiles.
_START_TILES = 8
_MIN_SEARCH_RADIUS_MILES = 1e-4


def find_nearest_by_search(
    points_df: DataFrame,
    sites_df: DataFrame,
    k: int = 1,
    keys: Sequence[str] = (),
    slack_miles: float = 0.0,
) -> DataFrame:
    """Add the ``nearest`` column described in `blotter.operators.nearest.with_nearest_sites`.

    ``points_df`` must have distinct rows, with ``lat`` and ``lon`` in range. ``sites_df`` has ``label``,
    ``site_lat`` and ``site_lon``. A point is matched only with sites that share its ``keys``.
    """
    lat, lon = normalize_lat_lon("site_lat", "site_lon")
    distinct_df = sites_df.select(
        *keys, "label", lat.alias("site_lat"), lon.alias("site_lon")
    ).distinct()
    # Only the k smallest labels at any one location can appear in the result.
    eligible_df = top_n_per_group(
        distinct_df, [*keys, "site_lat", "site_lon"], [F.asc_nulls_last("label")], k
    )
    tile_count_exprs = {
        str(level): F.approx_count_distinct(tiles.get_site_tile_id(level), 0.1)
        for level in _LEVELS
    }
    stored_sites = store(eligible_df.drop("ranking"), **tile_count_exprs)
    tile_counts = {level: stored_sites.totals[str(level)] for level in _LEVELS}

    radius_miles = _estimate_site_spacing(stored_sites.rows, tile_counts) * math.sqrt(k)
    nearby_df = _aggregate_k_nearest(
        _join_nearby_sites(points_df, stored_sites.frame, keys, radius_miles),
        points_df.columns,
        k,
    )
    distances = F.col("nearest.distance_miles")
    # Sites missed by the grid join lie outside the radius, so they cannot be closer by more than slack_miles.
    within_tolerance = F.get(distances, k - 1) <= radius_miles + slack_miles
    is_resolved = F.coalesce(
        (F.get(distances, 0) >= 0) & within_tolerance, F.lit(False)
    )
    grid_matches = store(nearby_df, unsettled=F.count_if(~is_resolved))
    if not (grid_matches.totals["unsettled"] and stored_sites.rows):
        return grid_matches.frame.filter(is_resolved)

    start_level = max(
        level
        for level in _LEVELS[:-1]
        if level == 0 or tile_counts[level] <= _START_TILES
    )
    candidates_df = _walk_down(
        grid_matches.frame.filter(~is_resolved).drop("nearest"),
        stored_sites.frame,
        keys,
        k,
        start_level,
    )
    return grid_matches.frame.filter(is_resolved).unionByName(
        _aggregate_k_nearest(candidates_df, points_df.columns, k)
    )


def _estimate_site_spacing(site_count: int, tile_counts: Mapping[int, int]) -> float:
    """Estimate the miles between neighbouring sites, using the finest level averaging at least three per tile."""
    level = max(
        level for level in _LEVELS if level == 0 or site_count >= 3 * tile_counts[level]
    )
    sites_per_tile = max(site_count, 1) / max(tile_counts[level], 1)
    return max(
        tiles.tile_degrees(level) * MILES_PER_DEGREE / math.sqrt(sites_per_tile),
        _MIN_SEARCH_RADIUS_MILES,
    )


def _join_nearby_sites(
    points_df: DataFrame, sites_df: DataFrame, keys: Sequence[str], radius_miles: float
) -> DataFrame:
    """Left join each point to all sites within ``radius_miles``, and possibly some beyond it.

    A cell over the site limit emits a sentinel distance of -1, which routes its points to the tile search.
    """
    grid = CellGrid(radius_miles)
    max_sites = CELL_SITES.of(points_df.sparkSession)
    site_cells_df = grid.with_cells_near(
        sites_df, "site_lat", "site_lon", radius_miles, "_cell"
    )
    capped_df = top_n_per_group(
        site_cells_df,
        [*keys, "_cell"],
        ["site_lat", "site_lon", "label"],
        max_sites + 1,
        "_place",
    )
    indexed_df = points_df.withColumn("_cell", grid.cell_of("lat", "lon"))
    joined_df = lookup_join(
        indexed_df, capped_df, [*keys, "_cell"], "left", costly_facts=True
    )
    return joined_df.withColumn(
        "distance_miles",
        F.when(F.col("_place") > max_sites, -1.0).otherwise(miles_to_site()),
    )


def _walk_down(
    points_df: DataFrame, sites_df: DataFrame, keys: Sequence[str], k: int, level: int
) -> DataFrame:
    """Descend the tile hierarchy to pair each point with candidate sites for its ``k`` nearest labels."""
    start_tiles = sites_df.select(F.collect_set(tiles.get_site_tile_id(level))).first()[
        0
    ]
    frontier_df = points_df.withColumn(
        TILE_COLUMN, F.explode(F.lit(start_tiles).cast("array<bigint>"))
    )
    while True:
        children_df = tiles.summarize_child_tiles(
            sites_df, keys, level, F.min("label").alias("label")
        )
        candidates_df = lookup_join(
            frontier_df, children_df, [*keys, TILE_COLUMN]
        ).select(
            *points_df.columns,
            F.col(CHILD_COLUMN).alias(TILE_COLUMN),
            SIZE_COLUMN,
            RADIUS_COLUMN,
            "label",
            miles_to_site().alias("_miles")
        )
        remaining_tiles = store(
            _prune_distant_tiles(candidates_df, points_df.columns, k),
            largest=F.max(SIZE_COLUMN),
        )
        frontier_df = remaining_tiles.frame.drop(SIZE_COLUMN)
        max_tile_sites = remaining_tiles.totals["largest"] or 1
        level = level + 1
        if (
            max_tile_sites <= CELL_SITES.of(points_df.sparkSession)
            or level == tiles.MAX_LEVEL
        ):
            tile_sites_df = tiles.get_sites_in_small_tiles(
                sites_df, keys, level, max_tile_sites
            )
            return lookup_join(
                frontier_df, tile_sites_df, [*keys, TILE_COLUMN]
            ).withColumn("distance_miles", miles_to_site())


def _prune_distant_tiles(
    candidates_df: DataFrame, point_cols: Sequence[str], k: int
) -> DataFrame:
    """Drop tiles whose minimum distance exceeds the upper bound for the ``k``-th nearest distinct label."""
    min_distance = F.col("_miles") - F.col(RADIUS_COLUMN)
    max_distance = F.col("_miles") + F.col(RADIUS_COLUMN)
    point_window = Window.partitionBy(*point_cols)
    if k == 1:
        upper_bound = F.min(max_distance).over(point_window)
    else:
        candidates_df = candidates_df.withColumn(
            "_first",
            F.row_number().over(
                Window.partitionBy(*point_cols, "label").orderBy(max_distance)
            )
            == 1,
        )
        unbounded_window = point_window.orderBy(max_distance).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        upper_bound = F.nth_value(
            F.when(F.col("_first"), max_distance), k, ignoreNulls=True
        ).over(unbounded_window)
    bounded_df = candidates_df.withColumn(
        "_bound", F.coalesce(upper_bound, F.lit(math.inf))
    )
    return bounded_df.filter(min_distance <= F.col("_bound")).select(
        *point_cols, TILE_COLUMN, SIZE_COLUMN
    )


def _aggregate_k_nearest(
    pairs_df: DataFrame, point_cols: Sequence[str], k: int
) -> DataFrame:
    """Aggregate point-site pairs into an array of the ``k`` nearest labels per point."""
    if k == 1:
        return pairs_df.groupBy(*point_cols).agg(
            F.array(F.min(_build_match_struct())).alias("nearest")
        )
    per_label_df = pairs_df.groupBy(*point_cols, "label").agg(
        F.min("distance_miles").alias("distance_miles")
    )
    top_k_df = top_n_per_group(
        per_label_df, point_cols, [_build_match_struct()], k, "_place"
    )
    return top_k_df.groupBy(*point_cols).agg(
        F.sort_array(F.collect_list(_build_match_struct())).alias("nearest")
    )


def _build_match_struct() -> Column:
    return F.struct(
        "distance_miles", F.col("label").isNull().cast("int").alias("tie"), "label"
    )
