"""Approximate distances between incidents and police divisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_coordinates,
    count_incidents_per_location,
)
from blotter.domain.stations import with_nearest_division
from blotter.sources import tables

_PERCENTILES = (50, 90, 99)
# The relative rank error of an estimate is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def estimate_distance_quantiles(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Count incidents and estimate the p50, p90 and p99 distance per nearest division."""
    estimates = F.percentile_approx(
        "distance_miles",
        [percentile / 100 for percentile in _PERCENTILES],
        _RANK_ACCURACY,
    )
    percentile_columns = (
        estimates[index].alias(f"p{percentile}_miles")
        for index, percentile in enumerate(_PERCENTILES)
    )
    matched = with_nearest_division(
        with_valid_coordinates(incidents).select("lat", "lon"), stations
    )
    return matched.groupBy("division").agg(
        F.count("*").alias("crime_count"), *percentile_columns
    )


def find_approx_nearest_divisions(
    incidents: DataFrame, stations: DataFrame, slack_miles: float = 0.1
) -> DataFrame:
    """Match each location to a division at most ``slack_miles`` farther than the nearest, with its exact distance.

    The tolerance prunes the candidate stations for each location, usually to one.
    """
    matched = with_nearest_division(
        count_incidents_per_location(incidents), stations, slack_miles
    )
    return matched.select("lat", "lon", "crime_count", "division", "distance_miles")


def approx_station_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail distances between incidents and their nearest police division."""
    return estimate_distance_quantiles(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def approx_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Match each incident location to its nearest police division, with a tolerance of 0.1 miles."""
    return find_approx_nearest_divisions(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )
