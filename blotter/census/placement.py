"""Spatial joins between incidents and census blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.blocks import (
    with_bbox_centre,
    join_points_to_blocks,
    count_incidents_per_block,
    block_population,
)
from blotter.domain.borders import Borders
from blotter.domain.incidents import (
    with_valid_coordinates,
    count_incidents_per_location,
    sum_counts,
)
from blotter.operators.components import connected_components
from blotter.operators.site_search import find_nearest_by_search
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint
from blotter.sources import tables


def find_containing_blocks(incidents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block, zip code and community of each incident with valid coordinates, or nulls if unmatched."""
    points = with_valid_coordinates(incidents).select("dr_no", "lat", "lon")
    block_lookup = join_points_to_blocks(
        points.select("lat", "lon").distinct(), blocks, "zcta20", "comm"
    )
    return lookup_join(points, block_lookup, ["lat", "lon"], "left").withColumnsRenamed(
        {"zcta20": "zip_code", "comm": "community"}
    )


def find_nearest_blocks(incidents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match each incident location to the nearest block centre, with no distance limit."""
    centres = with_bbox_centre(blocks).selectExpr(
        "feature_id AS label", "lat AS site_lat", "lon AS site_lon"
    )
    return find_nearest_by_search(
        count_incidents_per_location(incidents), centres
    ).selectExpr(
        "lat",
        "lon",
        "crime_count",
        "nearest[0].label AS feature_id",
        "nearest[0].distance_miles AS distance_miles",
    )


def find_hotspot_regions(
    incidents: DataFrame, blocks: DataFrame, min_incidents: int = 30
) -> DataFrame:
    """Group adjacent blocks with at least ``min_incidents`` each into regions, keyed by their smallest block ID."""
    counts = count_incidents_per_block(incidents, blocks).filter(
        F.col("crime_count") >= min_incidents
    )
    hotspot_blocks = checkpoint(
        blocks.select("feature_id", "polygons", block_population()).join(
            counts, "feature_id"
        )
    )
    regions = connected_components(Borders(hotspot_blocks).links()).withColumnRenamed(
        "node", "feature_id"
    )
    return (
        hotspot_blocks.join(regions, "feature_id", "left")
        .groupBy(F.coalesce("component", "feature_id").alias("region_id"))
        .agg(
            F.count("*").alias("block_count"), *sum_counts("crime_count", "population")
        )
    )


def incident_census_block(spark: SparkSession, folder: str) -> DataFrame:
    """Join each incident to its containing census block, zip code and community."""
    return find_containing_blocks(
        tables.incidents(spark, folder), tables.blocks(spark, folder)
    )


def location_nearest_block(spark: SparkSession, folder: str) -> DataFrame:
    """Match each incident location to the nearest census block centre."""
    return find_nearest_blocks(
        tables.incidents(spark, folder), tables.blocks(spark, folder)
    )


def high_crime_block_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent census blocks with at least 30 incidents each into contiguous regions."""
    return find_hotspot_regions(
        tables.incidents(spark, folder), tables.blocks(spark, folder)
    )
