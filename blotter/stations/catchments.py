"""Incident statistics by catchment: the area closer to a division than to any other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.blocks import with_bbox_centre, block_population
from blotter.domain.incidents import (
    with_valid_date,
    with_valid_period,
    with_valid_coordinates,
    count_incidents_per_location,
    street_count_aggs,
    sum_counts,
)
from blotter.domain.stations import get_division_sites, with_nearest_division
from blotter.functions.arithmetic import per_thousand, percent
from blotter.reports.top_months import rank_months, extract_year_and_month
from blotter.sources import tables


def compute_catchment_street_share(
    incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the percentage of street crimes by nearest ``division`` and ``period``."""
    points = with_valid_period(with_valid_coordinates(incidents)).select(
        "lat", "lon", "period", "premis_desc"
    )
    counts = (
        with_nearest_division(points, stations)
        .groupBy("division", "period")
        .agg(*street_count_aggs())
    )
    return counts.withColumn("street_pct", percent("street_crimes", "total_crimes"))


def rank_catchment_months(
    incidents: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top months by incident count per nearest ``division`` and year, with the mean distance."""
    points = with_valid_date(with_valid_coordinates(incidents)).select(
        "lat", "lon", *extract_year_and_month()
    )
    monthly_stats = (
        with_nearest_division(points, stations)
        .groupBy("division", "year", "month")
        .agg(
            F.count("*").alias("crime_total"),
            F.avg("distance_miles").alias("average_distance"),
        )
    )
    return rank_months(monthly_stats, top_n, within=["division", "year"])


def compute_catchment_population(
    incidents: DataFrame, blocks: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count the incidents, block centres and residents in every division's catchment."""
    centres = with_bbox_centre(blocks).select(
        "lat", "lon", F.lit(1).alias("block_count"), block_population()
    )
    points = count_incidents_per_location(incidents).unionByName(
        centres, allowMissingColumns=True
    )
    return (
        with_nearest_division(points, stations)
        .unionByName(
            get_division_sites(stations).select("division"), allowMissingColumns=True
        )
        .groupBy("division")
        .agg(*sum_counts("crime_count", "block_count", "population"))
        .withColumn("crimes_per_1000", per_thousand("crime_count", "population"))
    )


def station_street_share_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Report the percentage of street crimes in each division's catchment by period of the day."""
    return compute_catchment_street_share(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def station_top_months(spark: SparkSession, folder: str) -> DataFrame:
    """Report the three busiest months of each year in each division's catchment."""
    return rank_catchment_months(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def station_catchment_population(spark: SparkSession, folder: str) -> DataFrame:
    """Report the incidents per 1,000 residents in each division's catchment."""
    return compute_catchment_population(
        tables.incidents(spark, folder),
        tables.blocks(spark, folder),
        tables.stations(spark, folder),
    )
