"""Point-in-polygon join.

Each polygon is indexed at a grid level just coarse enough that it overlaps at most four cells, so a
huge polygon costs no more than a small one. Each point probes its cell at every level in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.polygons import bounding_box
from blotter.operators.edges import explode_edges
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import store

# Grid cells are 4 ** level degrees wide.
_FINEST_LEVEL = -10
_CELL_KEYS = ["_level", "_row", "_column"]
# Tolerance in degrees for double-precision rounding when testing whether a point lies on an edge.
_EDGE_TOLERANCE = 1e-13


def join_points_to_polygons(
    points: DataFrame, shapes: DataFrame, *, few_points: bool = False
) -> DataFrame:
    """Join each point (``lat``, ``lon``) to the attributes of every shape whose ``polygons`` cover it.

    Boundaries are included and holes are excluded. A shape appears once per polygon that covers the point.
    The rows of ``points`` must be distinct. The join tolerates points skewed towards one cell; with
    ``few_points`` it tolerates skewed shapes instead.
    """
    attribute_cols = [name for name in shapes.columns if name != "polygons"]
    polygon_index = store(
        _explode_polygons_to_cells(shapes, attribute_cols),
        levels=F.collect_set("_level"),
    )
    cell_width = F.pow(F.lit(4.0), "_level")
    levels = F.lit(sorted(polygon_index.totals["levels"])).cast("array<int>")
    probes = points.withColumn("_level", F.explode(levels)).withColumns(
        {
            "_row": F.floor(F.col("lat") / cell_width),
            "_column": F.floor(F.col("lon") / cell_width),
        }
    )
    facts, lookup = (
        (polygon_index.frame, probes) if few_points else (probes, polygon_index)
    )
    in_bbox = F.expr("lat BETWEEN south AND north AND lon BETWEEN west AND east")
    candidates = lookup_join(
        facts, lookup, _CELL_KEYS, condition=in_bbox, costly_facts=not few_points
    )
    return _filter_point_in_polygon(
        candidates, [*points.columns, *attribute_cols, "_polygon"]
    ).drop("_polygon")


def _filter_point_in_polygon(candidates: DataFrame, pair_cols: list[str]) -> DataFrame:
    """Keep the candidate pairs whose polygon covers the point, using ray casting.

    A ray cast east from the point crosses a ring an odd number of times if it starts inside. Each
    crossing of a hole XORs in that hole's hash, so the result is zero unless the point lies in a hole.
    """
    rings = candidates.select(
        *pair_cols, F.posexplode("_rings").alias("_ring_no", "ring")
    )
    edges = explode_edges(rings).filter(
        "lat BETWEEN least(y1, y2) AND greatest(y1, y2) AND lon <= greatest(x1, x2)"
    )
    cross_product = F.expr("(x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)")
    on_edge = F.expr("lon >= least(x1, x2)") & (
        F.abs(cross_product) <= F.expr("abs(x2 - x1) + abs(y2 - y1)") * _EDGE_TOLERANCE
    )
    ray_crosses = F.expr("(y1 > lat) != (y2 > lat)") & (
        (cross_product > 0) == F.expr("y2 > y1")
    )
    is_exterior = F.col("_ring_no") == 0
    within_exterior = F.bool_or(is_exterior & on_edge) | (
        F.count_if(is_exterior & ray_crosses) % 2 == 1
    )
    hole_xor = F.bit_xor(
        F.when(~is_exterior & ray_crosses, F.xxhash64("_ring_no")).otherwise(0)
    )
    outside_holes = F.bool_or(~is_exterior & on_edge) | (hole_xor == 0)
    return (
        edges.groupBy(*pair_cols)
        .agg((within_exterior & outside_holes).alias("_covers"))
        .filter("_covers")
        .drop("_covers")
    )


def _explode_polygons_to_cells(
    shapes: DataFrame, attribute_cols: list[str]
) -> DataFrame:
    """Return one row per polygon and cell that its bounding box overlaps."""
    polygons = shapes.select(*attribute_cols, F.explode("polygons").alias("_rings"))
    polygons_with_id = polygons.withColumn("_polygon", F.monotonically_increasing_id())
    polygons_with_bbox = with_computed(
        polygons_with_id, **bounding_box(F.get("_rings", 0))
    )
    south, north, west, east = map(F.col, ("south", "north", "west", "east"))
    extent = F.greatest(north - south, east - west, F.lit(4.0**_FINEST_LEVEL))
    cell_width = F.pow(F.lit(4.0), "_level")

    def explode_cell_range(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(low / cell_width), F.floor(high / cell_width))
        )

    return (
        polygons_with_bbox.filter((north - south) + (east - west) < float("inf"))
        .withColumn("_level", F.ceil(F.log(4.0, extent)).cast("int"))
        .withColumn("_row", explode_cell_range(south, north))
        .withColumn("_column", explode_cell_range(west, east))
    )
