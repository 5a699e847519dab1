"""Nearest-neighbour lookup using a grid index, for a small set of sites such as police stations.

The globe is divided into a bounded number of cells, fine where sites are dense and progressively coarser
away from them. Each cell lists the few candidate sites that can be nearest to a point inside it. Each point
then needs one equi-join on its cell and a few distance calculations, with no cross join or shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import (
    EARTH_RADIUS_MILES,
    haversine_sql,
    haversine_to_miles,
    is_lat_lon_in_range,
)
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored

# Steps per axis scale with the square root of the site count, clamped to a minimum and maximum.
_STEPS_PER_ROOT = 5
_FEWEST_STEPS = 16
_MOST_STEPS = 96
# Fallback cell for points with out-of-range coordinates. It lists every site as a candidate.
_OFF_GRID = -1
_SMALLEST_SCALE_DEGREES = 0.01
_ROUNDING_TOLERANCE = 1e-12
# Spark interprets lambdas instead of generating code for them, so unroll up to this many candidates.
_MAX_CODEGEN_CANDIDATES = 8


class Site(NamedTuple):
    """A labelled location. Several sites may share a label."""

    label: str | int | None
    lat: float
    lon: float


@dataclass(frozen=True)
class _Axis:
    """A grid axis from ``-limit`` to ``limit`` degrees, with steps that widen beyond ``scale`` from ``centre``."""

    centre: float
    scale: float
    limit: float
    steps: int

    @classmethod
    def around(cls, degrees: np.ndarray, limit: float) -> "_Axis":
        clipped = degrees.clip(-limit, limit)
        centre = float(np.median(clipped))
        scale = max(
            float(np.quantile(np.abs(clipped - centre), 0.2)), _SMALLEST_SCALE_DEGREES
        )
        steps = int(
            np.clip(
                _STEPS_PER_ROOT * math.sqrt(len(degrees)), _FEWEST_STEPS, _MOST_STEPS
            )
        )
        return cls(centre, scale, limit, steps)

    def borders(self) -> np.ndarray:
        return self.centre + self.scale * np.sinh(
            np.linspace(*self._ends(), self.steps + 1)
        )

    def step_of(self, degrees: Column) -> Column:
        low, high = self._ends()
        position = (F.asinh((degrees - self.centre) / self.scale) - low) * (
            self.steps / (high - low)
        )
        return F.least(position.cast("int"), F.lit(self.steps - 1))

    def _ends(self) -> tuple[float, float]:
        low, high = (
            math.asinh((bound - self.centre) / self.scale)
            for bound in (-self.limit, self.limit)
        )
        return low, high


def find_nearest_by_grid(
    points_df: DataFrame,
    sites: Sequence[Site],
    k: int = 1,
    slack_miles: float = 0.0,
    strategy: str = "auto",
) -> DataFrame:
    """Add the ``nearest`` column for a small set of sites. See `blotter.operators.nearest.with_nearest_sites`."""
    labels, lats, lons = zip(
        *sorted(sites, key=lambda site: (site.label is None, site.label)), strict=True
    )
    rank_by_label = {label: rank for rank, label in enumerate(dict.fromkeys(labels))}
    lats = np.array(lats)
    lons = np.array(lons)
    ranks = np.array([rank_by_label[label] for label in labels], dtype=np.int32)
    lat_axis = _Axis.around(lats, 90)
    lon_axis = _Axis.around(lons, 180)

    candidate_mask = _compute_candidate_mask(
        lat_axis, lon_axis, _to_unit_vectors(lats, lons), ranks, k, slack_miles
    )
    candidate_table = _build_candidate_table(
        points_df.sparkSession,
        candidate_mask,
        {"lat": lats, "lon": lons, "tie": ranks, "label": labels},
    )

    cell_id = lat_axis.step_of(F.col("lat")) * lon_axis.steps + lon_axis.step_of(
        F.col("lon")
    )
    indexed_df = points_df.withColumn(
        "_cell", F.when(is_lat_lon_in_range("lat", "lon"), cell_id).otherwise(_OFF_GRID)
    )
    distances_df = lookup_join(
        indexed_df, candidate_table, ["_cell"], strategy=strategy
    ).withColumn("_haversines", _compute_candidate_haversines())
    nearest_df = (
        _with_closest(distances_df) if k == 1 else _with_closest_labels(distances_df, k)
    )
    return nearest_df.select(*points_df.columns, "nearest")


def _compute_candidate_haversines() -> Column:
    """Return the haversines from the point to its ``_candidates``, possibly padded with trailing nulls."""

    def build_haversine_sql(site: str) -> str:
        return haversine_sql("lat", "lon", f"{site}.lat", f"{site}.lon")

    unrolled_sql = ", ".join(
        build_haversine_sql(f"get(_candidates, {index})")
        for index in range(_MAX_CODEGEN_CANDIDATES)
    )
    can_unroll = F.size("_candidates") <= _MAX_CODEGEN_CANDIDATES
    return F.when(can_unroll, F.expr(f"array({unrolled_sql})")).otherwise(
        F.expr(f"transform(_candidates, s -> {build_haversine_sql('s')})")
    )


def _with_closest(distances_df: DataFrame) -> DataFrame:
    """Add the nearest candidate. Candidates are sorted by label, so ties resolve to the smallest label."""
    site = F.expr(
        "element_at(_candidates, int(array_position(_haversines, array_min(_haversines))))"
    )
    closest_df = with_computed(
        distances_df, _site=site, _haversine=F.array_min("_haversines")
    )
    return closest_df.withColumn(
        "nearest", F.array(_build_match_struct("_haversine", "_site"))
    )


def _with_closest_labels(distances_df: DataFrame, k: int) -> DataFrame:
    """Add the closest candidate for each of the ``k`` nearest distinct labels."""
    zipped = F.arrays_zip(
        F.col("_haversines").alias("haversine"), "_candidates.tie", "_candidates.label"
    )
    sorted_df = distances_df.withColumn(
        "_sorted", F.sort_array(F.slice(zipped, 1, F.size("_candidates")))
    )
    ranked_df = sorted_df.withColumn("_ties", F.array_distinct("_sorted.tie"))
    top_k_columns = {
        f"_pick_{index}": F.expr(
            f"element_at(_sorted, int(array_position(_sorted.tie, get(_ties, {index}))))"
        )
        for index in range(k)
    }
    matches = F.array(
        *(_build_match_struct(f"{name}.haversine", name) for name in top_k_columns)
    )
    return with_computed(
        ranked_df.withColumns(top_k_columns),
        nearest=F.slice(matches, 1, F.size("_ties")),
    )


def _build_match_struct(haversine_col: str, site_col: str) -> Column:
    return F.struct(
        haversine_to_miles(F.col(haversine_col)).alias("distance_miles"),
        f"{site_col}.tie",
        f"{site_col}.label",
    )


def _compute_candidate_mask(
    lat_axis: _Axis,
    lon_axis: _Axis,
    site_vectors: np.ndarray,
    ranks: np.ndarray,
    k: int,
    slack_miles: float,
) -> np.ndarray:
    """Return a cell-by-site mask of the sites that can be among the ``k`` nearest to a point in each cell.

    On the unit sphere, t is nearer to p than s if dot(t - s, p) > 0. This holds throughout a cell with
    centre c and radius r if dot(t - s, c) > r * |t - s|. A site is pruned when each of the centre's
    ``k`` nearest labels dominates it in this way.
    """
    centres, radii = _compute_cell_bounding_circles(
        lat_axis.borders(), lon_axis.borders()
    )
    cosines = np.einsum("cx,sx->cs", centres, site_vectors)
    chord_lengths = np.linalg.norm(site_vectors[:, None] - site_vectors, axis=2)
    candidate_mask = np.zeros(cosines.shape, dtype=bool)
    remaining_cosines = cosines.copy()
    cells = np.arange(len(centres))
    for _ in range(min(k, ranks.max() + 1)):
        nearest = remaining_cosines.argmax(axis=1)
        margin = cosines[cells, nearest, None] - cosines
        is_candidate = (
            margin <= radii[:, None] * chord_lengths[nearest] + _ROUNDING_TOLERANCE
        )
        if slack_miles:
            arcs = np.arccos(cosines.clip(-1, 1))
            max_improvement = 2 * radii[:, None] - (arcs - arcs[cells, nearest, None])
            is_candidate &= max_improvement * EARTH_RADIUS_MILES > slack_miles
            is_candidate[cells, nearest] = True
        candidate_mask |= is_candidate
        remaining_cosines[ranks[nearest, None] == ranks] = -np.inf
    return np.vstack([np.ones(len(site_vectors), dtype=bool), candidate_mask])


def _compute_cell_bounding_circles(
    lat_borders: np.ndarray, lon_borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's centre as a unit vector and its bounding radius in radians."""
    south, west = (
        side.ravel()
        for side in np.meshgrid(lat_borders[:-1], lon_borders[:-1], indexing="ij")
    )
    north, east = (
        side.ravel()
        for side in np.meshgrid(lat_borders[1:], lon_borders[1:], indexing="ij")
    )
    max_lon_scale = np.cos(np.radians(np.maximum(south, -north).clip(min=0)))
    radii = np.radians(np.hypot(north - south, (east - west) * max_lon_scale)) / 2
    return _to_unit_vectors((south + north) / 2, (west + east) / 2), radii * 1.0001


def _to_unit_vectors(lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(lats)
    lon_rad = np.radians(lons)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _build_candidate_table(
    spark: SparkSession, candidate_mask: np.ndarray, fields: dict[str, Sequence]
) -> Stored:
    """Build a lookup table with one array of candidate sites per cell, starting with the fallback cell."""
    arrays = [pa.array(values) for values in fields.values()]
    typed_arrays = [
        array.cast(pa.string()) if pa.types.is_null(array.type) else array
        for array in arrays
    ]
    candidates = pa.StructArray.from_arrays(typed_arrays, names=list(fields)).take(
        candidate_mask.nonzero()[1]
    )
    offsets = np.concatenate([[0], candidate_mask.sum(axis=1).cumsum()]).astype(
        np.int32
    )
    cell_ids = np.arange(len(candidate_mask), dtype=np.int32) + _OFF_GRID
    table = pa.table(
        {
            "_cell": cell_ids,
            "_candidates": pa.ListArray.from_arrays(offsets, candidates),
        }
    )
    return Stored(spark.createDataFrame(table), table.num_rows, table.nbytes)
