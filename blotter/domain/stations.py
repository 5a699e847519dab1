"""Transformations of raw police station data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import parse_number
from blotter.operators.nearest import with_nearest_site


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Return ``division``, ``site_lat`` and ``site_lon`` for stations with parseable coordinates."""
    sites = stations.select(
        "division",
        parse_number("y").alias("site_lat"),
        parse_number("x").alias("site_lon"),
    )
    return sites.dropna(subset=["site_lat", "site_lon"])


def get_division_sites(stations: DataFrame) -> DataFrame:
    """Return station sites with a non-null ``division``. A division may have multiple sites."""
    return get_station_sites(stations).filter(F.col("division").isNotNull())


def with_nearest_division(
    points: DataFrame, stations: DataFrame, slack_miles: float = 0.0
) -> DataFrame:
    """Add each point's nearest ``division`` and ``distance_miles``, breaking ties by ascending division name."""
    return with_nearest_site(
        points, get_division_sites(stations), "division", slack_miles=slack_miles
    )
