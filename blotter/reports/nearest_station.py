"""Each incident's nearest police station, and the count and mean distance per division.

Incidents are deduplicated by report number, keeping the row with the smallest distance. All rows without
a number count as a single incident. Any parseable coordinates are accepted, including (0, 0).

``blotter nearest-station`` runs the report from the extracts and the station file; see `blotter.jobs.cli`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_coordinates
from blotter.domain.stations import get_station_sites
from blotter.functions.text import empty_to_null
from blotter.operators.nearest import with_nearest_site
from blotter.sources import tables
from blotter.sources.sinks import Destination, WriteResult, publish_report


def build_match_struct() -> Column:
    """Build a struct that sorts matches by distance, then by division with nulls last."""
    return F.struct("distance_miles", F.isnull("division").alias("unnamed"), "division")


def closest_per_incident(matches: DataFrame) -> DataFrame:
    """Keep the closest match for each ``crime_id``."""
    closest = matches.groupBy("crime_id").agg(
        F.min(build_match_struct()).alias("match")
    )
    return closest.select("crime_id", "match.division", "match.distance_miles")


def find_nearest_stations(
    incidents: DataFrame, stations: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Return ``crime_id``, the nearest ``division`` and ``distance_miles`` for each incident."""
    projected = incidents.select(empty_to_null("dr_no").alias("crime_id"), "lat", "lon")
    points = with_coordinates(projected).dropna(subset=["lat", "lon"])
    sites = get_station_sites(stations).withColumn(
        "division", empty_to_null("division")
    )
    return closest_per_incident(
        with_nearest_site(points, sites, "division", strategy=strategy)
    )


def summarize_stations(
    incidents: DataFrame, stations: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Return ``crime_count`` and ``average_distance`` for each ``division`` that is nearest to an incident."""
    return (
        find_nearest_stations(incidents, stations, strategy)
        .groupBy("division")
        .agg(
            F.count("*").alias("crime_count"),
            F.round(F.avg("distance_miles"), 3).alias("average_distance"),
        )
    )


def write_station_summary(
    incidents: DataFrame,
    stations: DataFrame,
    destination: Destination,
    strategy: str = "auto",
    explain: bool = False,
) -> WriteResult:
    """Write the report sorted by incident count, descending."""
    sort_order = [F.desc("crime_count"), F.asc_nulls_last("division")]
    path = destination.folder(incidents.sparkSession, "nearest_station_summary")
    return publish_report(
        lambda: summarize_stations(incidents, stations, strategy),
        sort_order,
        path,
        explain,
    )


def incident_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident with its nearest police division and the distance to it."""
    return find_nearest_stations(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def nearest_station_summary(
    spark: SparkSession, folder: str, strategy: str = "auto"
) -> DataFrame:
    """Report the incident count and average distance by nearest police division."""
    incidents = tables.incidents(spark, folder)
    stations = tables.stations(spark, folder)
    return write_station_summary(
        incidents, stations, Destination.scratch(spark), strategy
    ).rows
