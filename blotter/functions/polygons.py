"""Planar geometry on GeoJSON coordinate arrays.

A point is ``[lon, lat]``, a ring is an array of points, and a polygon is an exterior ring followed by
its holes. Unclosed rings are treated as closed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def x_of(point: Column) -> Column:
    """Return the longitude of a point."""
    return F.get(point, 0)


def y_of(point: Column) -> Column:
    """Return the latitude of a point."""
    return F.get(point, 1)


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the ``south``, ``north``, ``west`` and ``east`` bounds of a point array, each null if it is empty."""
    lats = F.transform(points, y_of)
    lons = F.transform(points, x_of)
    return {
        "south": F.array_min(lats),
        "north": F.array_max(lats),
        "west": F.array_min(lons),
        "east": F.array_max(lons),
    }


def signed_ring_area(ring: Column) -> Column:
    """Return a ring's signed area in square degrees, positive if the ring is counter-clockwise.

    Uses fan triangulation from the first vertex. Multiplying absolute coordinates would lose most of
    the precision of a small block's area to catastrophic cancellation.
    """
    x0 = x_of(F.get(ring, 0))
    y0 = y_of(F.get(ring, 0))

    def cross_product(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        return (x_of(start) - x0) * (y_of(end) - y0) - (x_of(end) - x0) * (
            y_of(start) - y0
        )

    return (
        F.aggregate(
            F.transform(ring, cross_product), F.lit(0.0), lambda acc, term: acc + term
        )
        / 2
    )


def multipolygon_area(polygons: Column | str) -> Column:
    """Return the total area of the exterior rings minus the holes, in square degrees."""

    def ring_contribution(ring: Column, index: Column) -> Column:
        return F.abs(signed_ring_area(ring)) * F.when(index == 0, 1).otherwise(-1)

    ring_areas = F.flatten(
        F.transform(
            F.array_compact(polygons),
            lambda rings: F.transform(rings, ring_contribution),
        )
    )
    return F.aggregate(
        ring_areas, F.lit(0.0), lambda acc, area: acc + F.coalesce(area, F.lit(0.0))
    )
