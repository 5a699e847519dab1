"""Impact of invalid coordinates on the nearest-station report, which accepts any parseable coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    has_valid_coordinates,
    incident_weighted_mean,
    sum_counts,
    with_coordinates,
)
from blotter.domain.stations import with_nearest_division
from blotter.functions.geo import is_lat_lon_in_range
from blotter.sources import tables


def measure_coordinate_error_impact(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the row count and mean distance per nearest ``division`` and ``position`` category.

    The category is ``usable``, ``zero`` for the (0, 0) placeholder of an unknown location, ``swapped`` if the
    point is in range only with latitude and longitude exchanged, or otherwise ``out_of_range``.
    """
    parsed = with_coordinates(incidents).dropna(subset=["lat", "lon"])
    points = parsed.groupBy("lat", "lon").agg(F.count("*").alias("crime_count"))
    coordinate_status = (
        F.when(has_valid_coordinates(), "usable")
        .when(is_lat_lon_in_range("lat", "lon"), "zero")
        .when(is_lat_lon_in_range("lon", "lat"), "swapped")
        .otherwise("out_of_range")
    )
    return (
        with_nearest_division(points, stations)
        .groupBy("division", coordinate_status.alias("position"))
        .agg(
            *sum_counts("crime_count"),
            incident_weighted_mean("distance_miles").alias("average_distance")
        )
    )


def coordinate_fault_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how zero, swapped and out-of-range coordinates affect each division's counts and distances."""
    return measure_coordinate_error_impact(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )
