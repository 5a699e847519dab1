"""Operators that represent polygon rings as one row per edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.evaluation import with_computed

# The longitude and latitude of an edge's start point, then of its end point.
ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]


def explode_edges(rings: DataFrame, close: bool = True) -> DataFrame:
    """Explode ``ring`` into one row of `ENDPOINT_COLUMNS` per edge; ``close`` connects the last vertex to the first.

    Exploding to rows supports whole-stage codegen, unlike a higher-order function over the array.
    """
    vertices = rings.select("*", F.posexplode("ring").alias("_index", "_start"))
    if not close:
        vertices = vertices.filter("_index < size(ring) - 1")
    edges = vertices.withColumn("_end", F.expr("ring[(_index + 1) % size(ring)]"))
    coordinates = (
        F.expr(f"get({point}, {axis})")
        for point in ("_start", "_end")
        for axis in (0, 1)
    )
    return with_computed(
        edges, **dict(zip(ENDPOINT_COLUMNS, coordinates, strict=True))
    ).drop("ring", "_index", "_start", "_end")


def normalize_edge_direction(edges: DataFrame) -> DataFrame:
    """Return the edges of non-zero length with the smaller endpoint first; ``reversed`` flags those swapped."""
    valid_edges = edges.dropna(subset=ENDPOINT_COLUMNS).filter("x1 != x2 OR y1 != y2")
    swapped_cols = dict(zip(ENDPOINT_COLUMNS, ("x2", "y2", "x1", "y1"), strict=True))
    return valid_edges.withColumn(
        "reversed", F.expr("x1 > x2 OR (x1 = x2 AND y1 > y2)")
    ).withColumns(
        {
            name: F.expr(f"if(reversed, {other}, {name})")
            for name, other in swapped_cols.items()
        }
    )
