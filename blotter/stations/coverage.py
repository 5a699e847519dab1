"""Station coverage: backup divisions, closure impact, radius counts, and booked versus nearest division."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_coordinates,
    count_incidents_per_location,
    incident_weighted_mean,
    sum_counts,
)
from blotter.domain.stations import get_division_sites, with_nearest_division
from blotter.operators.nearest import with_miles_to_label, with_nearest_sites
from blotter.operators.proximity import join_within_distance
from blotter.sources import tables


def find_nearest_divisions(
    incidents: DataFrame, stations: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest divisions to each incident location, ranked from 1."""
    matched = with_nearest_sites(
        count_incidents_per_location(incidents),
        get_division_sites(stations),
        "division",
        k,
    )
    return matched.select("*", F.posexplode("nearest").alias("index", "match")).select(
        "lat",
        "lon",
        (F.col("index") + 1).alias("ranking"),
        F.col("match.label").alias("division"),
        "match.distance_miles",
        "crime_count",
    )


def compute_closure_impact(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the backups that would take over each division's incidents, with distances before and after closure."""
    matched = with_nearest_sites(
        count_incidents_per_location(incidents),
        get_division_sites(stations),
        "division",
        2,
    )
    closed = F.get("nearest", 0)
    backup = F.get("nearest", 1)
    pair_stats = matched.groupBy(
        closed["label"].alias("closed_division"),
        backup["label"].alias("backup_division"),
    ).agg(
        *sum_counts("crime_count"),
        incident_weighted_mean(closed["distance_miles"]).alias("miles_before"),
        incident_weighted_mean(backup["distance_miles"]).alias("miles_after"),
        F.max(backup["distance_miles"]).alias("worst_miles"),
    )
    return pair_stats.dropna(subset="worst_miles")


def compare_booked_to_nearest(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate incidents by booking and nearest division, with the mean distance to each."""
    by_location_and_division = with_valid_coordinates(incidents).groupBy(
        "lat", "lon", F.col("area_name").alias("division")
    )
    booked_distances = with_miles_to_label(
        by_location_and_division.agg(F.count("*").alias("crime_count")),
        get_division_sites(stations),
        "division",
    ).withColumnsRenamed(
        {"division": "booked_division", "distance_miles": "booked_miles"}
    )
    return (
        with_nearest_division(booked_distances, stations)
        .groupBy("booked_division", F.col("division").alias("nearest_division"))
        .agg(
            *sum_counts("crime_count"),
            incident_weighted_mean("distance_miles").alias("nearest_miles"),
            incident_weighted_mean("booked_miles").alias("booked_miles"),
        )
    )


def count_incidents_by_radius(
    incidents: DataFrame, stations: DataFrame, radii: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Count the incidents covered per division and radius, and those covered by no other division."""
    sites = get_division_sites(stations).distinct()
    distances = (
        join_within_distance(count_incidents_per_location(incidents), sites, max(radii))
        .groupBy("lat", "lon", "crime_count", "division")
        .agg(F.min("distance_miles").alias("miles"))
    )
    window = Window.partitionBy("lat", "lon").orderBy("miles")
    second_nearest_miles = F.nth_value("miles", 2).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    exploded_radii = F.explode(F.lit(list(radii))).alias("radius_miles")
    radius = F.col("radius_miles")
    within_radius = (
        distances.withColumn("second_miles", second_nearest_miles)
        .select("*", exploded_radii)
        .filter(F.col("miles") <= radius)
        .withColumn(
            "sole_count",
            F.when(F.col("second_miles") <= radius, 0).otherwise(F.col("crime_count")),
        )
    )
    return (
        within_radius.unionByName(
            sites.select("division", exploded_radii), allowMissingColumns=True
        )
        .groupBy("division", "radius_miles")
        .agg(*sum_counts("crime_count", "sole_count"))
    )


def location_three_nearest_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the three nearest police divisions to each incident location: the primary and two backups."""
    return find_nearest_divisions(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def station_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each division's incidents would be reassigned if it closed, and the effect on distance."""
    return compute_closure_impact(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def booked_versus_nearest_division(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the distances from incidents to their booking division and to their nearest division."""
    return compare_booked_to_nearest(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def station_radius_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incidents within 1, 2 and 5 miles of each division, and those it covers exclusively."""
    return count_incidents_by_radius(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )
