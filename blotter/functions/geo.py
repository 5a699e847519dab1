"""Distances and directions on a spherical Earth. Angles are in degrees and distances in miles.

Coordinates are given as column names or SQL expressions.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius, used for all reported distances.
EARTH_RADIUS_MILES = 3958.8
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180


def haversine_sql(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    """Build SQL for the haversine of the arc between two points, a cheaper monotonic proxy for distance."""
    lat_term, lon_term = (
        f"pow(sin(radians(({end}) - ({start})) / 2), 2)"
        for start, end in ((lat, to_lat), (lon, to_lon))
    )
    return (
        f"abs({lat_term} + cos(radians({lat})) * cos(radians({to_lat})) * {lon_term})"
    )


def haversine_to_miles(haversine: Column) -> Column:
    """Convert a haversine to miles, avoiding NaN when rounding pushes it above 1 near the antipode."""
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_MILES
    )


def great_circle_miles(lat: str, lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the great-circle distance between two points. Coordinates must be finite or null."""
    return haversine_to_miles(F.expr(haversine_sql(lat, lon, to_lat, to_lon)))


def miles_to_site() -> Column:
    """Return the distance between the spatial join columns (``lat``, ``lon``) and (``site_lat``, ``site_lon``)."""
    return great_circle_miles("lat", "lon", "site_lat", "site_lon")


def unit_vector(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian x, y and z on the unit sphere."""
    lat_rad = f"radians({lat})"
    lon_rad = f"radians({lon})"
    return (
        F.expr(f"cos({lat_rad}) * cos({lon_rad})"),
        F.expr(f"cos({lat_rad}) * sin({lon_rad})"),
        F.expr(f"sin({lat_rad})"),
    )


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def is_lat_lon_in_range(lat: str, lon: str) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return F.expr(f"abs({lat}) <= 90 AND abs({lon}) <= 180")


def normalize_lat_lon(lat: str, lon: str) -> tuple[Column, Column]:
    """Wrap a point's coordinates into the valid range. Points already in range keep their exact values."""
    in_range = is_lat_lon_in_range(lat, lon)
    wrapped_lat, wrapped_lon = vector_to_lat_lon(*unit_vector(lat, lon))
    return F.when(in_range, F.expr(lat)).otherwise(wrapped_lat), F.when(
        in_range, F.expr(lon)
    ).otherwise(wrapped_lon)


def max_longitude_delta(lat: str, radius_miles: float) -> Column:
    """Return how many degrees east or west a circle of this radius extends, or 180 if it contains a pole."""
    sin_radius = math.sin(min(radius_miles / EARTH_RADIUS_MILES, math.pi / 2))
    cos_lat = F.expr(f"cos(radians({lat}))")
    return F.when(
        cos_lat > sin_radius, F.degrees(F.asin(sin_radius / cos_lat))
    ).otherwise(180.0)
