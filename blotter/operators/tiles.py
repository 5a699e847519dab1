"""A hierarchical tile index that aggregates sites, so a search can accept or prune whole tiles.

Level 0 has eight 90-degree tiles, and each subsequent level splits a tile into 8 x 8 children.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import MILES_PER_DEGREE
from blotter.operators.ranking import top_n_per_group

# Tiles at the finest level are about three inches wide.
MAX_LEVEL = 9
SPLIT_FACTOR = 8

TILE_COLUMN = "_tile"
CHILD_COLUMN = "_child"
SIZE_COLUMN = "_size"
RADIUS_COLUMN = "_radius"

# Added to every radius so that bounds stay conservative despite rounding error.
_MARGIN_MILES = 1e-7


def tile_degrees(level: int) -> float:
    """Return the side length in degrees of a tile at ``level``."""
    return 90 / SPLIT_FACTOR**level


def get_site_tile_id(level: int) -> Column:
    """Return the ID of the tile containing ``site_lat``, ``site_lon``."""
    degrees = tile_degrees(level)
    return F.floor(F.col("site_lat") / degrees) * (1 << 32) + F.floor(
        F.col("site_lon") / degrees
    )


def compute_bounding_circles(
    sites_df: DataFrame, group_cols: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Return each group's site count and bounding circle (``site_lat``, ``site_lon`` and radius)."""
    south, north, west, east = (
        agg_func(axis)
        for axis in ("site_lat", "site_lon")
        for agg_func in (F.min, F.max)
    )
    min_abs_lat = F.greatest(south, -north, F.lit(0.0))
    diagonal = (
        F.hypot(north - south, (east - west) * F.cos(F.radians(min_abs_lat)))
        * MILES_PER_DEGREE
    )
    return sites_df.groupBy(*group_cols).agg(
        F.count("*").alias(SIZE_COLUMN),
        (diagonal / 2 + _MARGIN_MILES).alias(RADIUS_COLUMN),
        ((south + north) / 2).alias("site_lat"),
        ((west + east) / 2).alias("site_lon"),
        *aggregates,
    )


def summarize_child_tiles(
    sites_df: DataFrame, keys: Sequence[str], level: int, *aggregates: Column
) -> DataFrame:
    """Return bounding circles for the non-empty children of each tile at ``level``."""
    tile_cols = get_site_tile_id(level).alias(TILE_COLUMN), get_site_tile_id(
        level + 1
    ).alias(CHILD_COLUMN)
    return compute_bounding_circles(sites_df, [*keys, *tile_cols], *aggregates)


def get_sites_in_small_tiles(
    sites_df: DataFrame, keys: Sequence[str], level: int, max_tile_sites: int
) -> DataFrame:
    """Return sites with their tile IDs, truncated to ``max_tile_sites`` per tile.

    Call this once the search has pruned all larger tiles, which would only be hot keys in the join.
    """
    tiled_df = sites_df.withColumn(TILE_COLUMN, get_site_tile_id(level))
    return top_n_per_group(
        tiled_df,
        [*keys, TILE_COLUMN],
        ["site_lat", "site_lon"],
        max_tile_sites,
        "_place",
    ).drop("_place")
