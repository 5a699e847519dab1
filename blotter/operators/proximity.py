"""Distance joins that match points to sites within a given radius.

Points have ``lat`` and ``lon``; sites have ``site_lat`` and ``site_lon``.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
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
from blotter.plans.scratch import Stored, checkpoint, store
from blotter.plans.settings import CELL_SITES


def join_within_distance(
    points: DataFrame,
    sites: DataFrame,
    radius_miles: float,
    cell_miles: float | None = None,
) -> DataFrame:
    """Join each point to every site at most ``radius_miles`` away and add ``distance_miles``.

    Points may be skewed, but sites should be sparse within any circle of this radius. The join key is a grid
    cell as wide as the radius; a larger ``cell_miles`` replicates each site less but compares more pairs.
    """
    grid = CellGrid(cell_miles or radius_miles)
    lat, lon = normalize_lat_lon("site_lat", "site_lon")
    site_cells = grid.with_cells_near(
        sites.withColumns({"_lat": lat, "_lon": lon}),
        "_lat",
        "_lon",
        radius_miles,
        "_cell",
    )
    point_cells = points.withColumn("_cell", grid.cell_of("lat", "lon"))
    joined = lookup_join(
        point_cells,
        site_cells.drop("_lat", "_lon"),
        ["_cell"],
        condition=miles_to_site() <= radius_miles,
    )
    return joined.drop("_cell").withColumn("distance_miles", miles_to_site())


class SiteGroups:
    """Sites in spatial groups, such as map cells, for checking whether a group has any site near a point.

    Each point is compared with a bounded sample of a group's sites. If that is inconclusive, the
    group is searched through a tile hierarchy. The result is exact, and dense points next to dense
    sites never produce a Cartesian product.
    """

    def __init__(self, sites: Stored, keys: Sequence[str]) -> None:
        self._sites, self._keys = sites, list(keys)
        self._limit = CELL_SITES.of(sites.frame.sparkSession)
        self._crowds = store(
            sites.frame.groupBy(*keys)
            .count()
            .filter(F.col("count") > self._limit)
            .drop("count")
        )

    @property
    def crowded(self) -> bool:
        """Whether any group exceeds the site limit for pairwise comparison."""
        return self._crowds.rows > 0

    @cached_property
    def representatives(self) -> DataFrame:
        """All sites of the small groups, plus a hash-based sample of each dense group."""
        if not self.crowded:
            return self._sites.frame
        return lookup_join(
            self._sites.frame, self._crowds, self._keys, "left_anti"
        ).unionByName(self._scouts.frame)

    def reached_by(
        self, points: DataFrame, radius_miles: float, condition: Column | None = None
    ) -> DataFrame:
        """Return the points within ``radius_miles`` of a site that matches on the keys and satisfies ``condition``.

        The result may contain duplicates.
        """
        join_condition = (
            miles_to_site() <= radius_miles
            if condition is None
            else condition & (miles_to_site() <= radius_miles)
        )
        matches = lookup_join(
            points,
            self._sites.narrowed(self.representatives),
            self._keys,
            "left_semi",
            condition=join_condition,
        )
        if not self.crowded:
            return matches
        dense_group_points = lookup_join(points, self._crowds, self._keys, "left_semi")
        unresolved = store(
            lookup_join(
                dense_group_points,
                self._scouts,
                self._keys,
                "left_anti",
                condition=join_condition,
            )
        )
        if not unresolved.rows:
            return matches
        return reduce(
            DataFrame.unionByName,
            self._search(unresolved.frame, radius_miles, condition),
            matches,
        )

    @cached_property
    def _in_crowds(self) -> DataFrame:
        return checkpoint(
            lookup_join(self._sites.frame, self._crowds, self._keys, "left_semi")
        )

    @cached_property
    def _scouts(self) -> Stored:
        hash_order = [F.xxhash64(*self._in_crowds.columns), *self._in_crowds.columns]
        return store(
            top_n_per_group(self._in_crowds, self._keys, hash_order, self._limit).drop(
                "ranking"
            )
        )

    def _search(
        self, points: DataFrame, radius_miles: float, condition: Column | None
    ) -> list[DataFrame]:
        """Accept tiles fully inside the radius, prune those fully outside it, and subdivide the rest."""
        attribute_cols = [
            name
            for name in self._in_crowds.columns
            if name not in ("site_lat", "site_lon")
        ]
        level = next(
            (
                level
                for level in range(tiles.MAX_LEVEL)
                if tiles.tile_degrees(level) * MILES_PER_DEGREE <= 2 * radius_miles
            ),
            tiles.MAX_LEVEL,
        )
        circles = tiles.compute_bounding_circles(
            self._in_crowds,
            [*attribute_cols, tiles.get_site_tile_id(level).alias(CHILD_COLUMN)],
        )
        candidates = lookup_join(points, circles, self._keys, condition=condition)
        passthrough_cols = list(dict.fromkeys([*points.columns, *attribute_cols]))
        matches = []
        while True:
            overlapping = candidates.filter(
                miles_to_site() - F.col(RADIUS_COLUMN) <= radius_miles
            ).select(
                *passthrough_cols,
                F.col(CHILD_COLUMN).alias(TILE_COLUMN),
                SIZE_COLUMN,
                (miles_to_site() + F.col(RADIUS_COLUMN) <= radius_miles).alias(
                    "_inside"
                ),
            )
            classified = store(
                overlapping,
                largest=F.max(F.when(~F.col("_inside"), F.col(SIZE_COLUMN))),
            )
            matched_points = (
                classified.frame.filter("_inside").select(*points.columns).distinct()
            )
            matches.append(matched_points)
            if (max_tile_sites := classified.totals["largest"]) is None:
                return matches
            unresolved = classified.frame.filter(~F.col("_inside")).join(
                matched_points, points.columns, "left_anti"
            )
            unresolved = unresolved.drop(SIZE_COLUMN, "_inside")
            if max_tile_sites <= self._limit or level == tiles.MAX_LEVEL:
                tile_sites = tiles.get_sites_in_small_tiles(
                    self._in_crowds, attribute_cols, level, max_tile_sites
                )
                leaf_matches = lookup_join(
                    unresolved,
                    tile_sites,
                    [*attribute_cols, TILE_COLUMN],
                    "left_semi",
                    condition=miles_to_site() <= radius_miles,
                )
                return [*matches, leaf_matches.select(*points.columns)]
            candidates = lookup_join(
                unresolved,
                tiles.summarize_child_tiles(self._in_crowds, attribute_cols, level),
                [*attribute_cols, TILE_COLUMN],
            )
            level += 1
