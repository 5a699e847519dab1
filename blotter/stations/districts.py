"""Patrol districts that are contiguous, compact and balanced by incident load.

Blocks are first partitioned into territories of equal load around the stations. Fragments disconnected from their
district by water or block geometry are then reassigned to an adjacent district.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.blocks import (
    with_bbox_centre,
    join_points_to_blocks,
    count_incidents_per_block,
)
from blotter.domain.borders import Borders, block_node_id
from blotter.domain.stations import get_division_sites, with_nearest_division
from blotter.functions.geo import miles_to_site
from blotter.operators.components import connected_components
from blotter.operators.spread import propagate_labels
from blotter.operators.territories import assign_territories
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store
from blotter.sources import tables

# Baseline load added to every block, so that areas without incidents are balanced too.
_BASE_BLOCK_LOAD = 0.01


def assign_patrol_districts(
    incidents: DataFrame, blocks: DataFrame, stations: DataFrame
) -> DataFrame:
    """Assign a patrol ``division`` to each block that has a geometry.

    A division is eligible if it has a station inside a block or is currently the nearest division to a block. Every
    other division gets one row with a null block. ``district_crime_count`` is the load of the block's new district,
    and ``load_ratio`` is that load divided by the mean. ``is_attached`` is false only for islands, which have no path
    to the main connected component of any district. ``station_status`` is "inside" if the division has a station in
    its own district, and otherwise gives the reason: "shares its block", "in another district", "off the map" or
    "no position".
    """
    centres = with_bbox_centre(blocks).select("feature_id", "lat", "lon")
    block_counts = centres.join(
        count_incidents_per_block(incidents, blocks), "feature_id", "left"
    ).fillna({"crime_count": 0})
    block_loads = checkpoint(
        block_counts.withColumn("load", F.col("crime_count") + _BASE_BLOCK_LOAD)
    )
    sites = (
        get_division_sites(stations)
        .selectExpr("division", "site_lat AS lat", "site_lon AS lon")
        .distinct()
    )
    station_blocks = checkpoint(
        join_points_to_blocks(
            sites.filter("abs(lat) <= 90 AND abs(lon) <= 180"), blocks
        )
    )

    borders = Borders(blocks)
    assignments = checkpoint(
        _reassign_fragments(
            _assign_initial_districts(block_loads, stations, station_blocks, borders),
            borders,
        )
    )
    totals = assignments.groupBy("division").agg(
        F.sum("crime_count").alias("district_crime_count")
    )
    districts = store(totals, mean=F.avg("district_crime_count"))
    load_ratio = F.try_divide(
        "district_crime_count", F.lit(districts.totals["mean"] or 0.0)
    )
    divisions = _get_station_status(stations, station_blocks, assignments).join(
        districts.frame, "division", "left"
    )
    divisions = store(divisions.withColumn("load_ratio", load_ratio))
    unassigned_divisions = divisions.frame.filter("district_crime_count IS NULL")
    return lookup_join(assignments, divisions, ["division"]).unionByName(
        unassigned_divisions, allowMissingColumns=True
    )


def balanced_patrol_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Redraw division territories from census blocks to be contiguous, compact and balanced by load."""
    incidents = tables.incidents(spark, folder)
    blocks = tables.blocks(spark, folder)
    return assign_patrol_districts(incidents, blocks, tables.stations(spark, folder))


def _assign_initial_districts(
    block_loads: DataFrame,
    stations: DataFrame,
    station_blocks: DataFrame,
    borders: Borders,
) -> DataFrame:
    """Return each block's ``crime_count`` and initial ``division``.

    Each territory is seeded from one of the division's sites: one inside a block if possible, otherwise the one
    nearest to the centre of its current catchment.
    """
    catchments = with_nearest_division(block_loads, stations).groupBy("division")
    sites_with_centres = get_division_sites(stations).join(
        catchments.avg("lat", "lon").toDF("division", "lat", "lon"), "division"
    )
    fallback_sites = sites_with_centres.select(
        "division", miles_to_site(), "site_lat", "site_lon", F.lit(None)
    )
    candidates = station_blocks.select(
        "division", F.lit(-1.0).alias("miles"), "lat", "lon", "feature_id"
    ).union(fallback_sites)
    best_site = F.min(
        F.struct("miles", "lat", "lon", F.col("feature_id").alias("home"))
    ).alias("seat")
    seeds = (
        candidates.groupBy(F.col("division").alias("owner"))
        .agg(best_site)
        .select("owner", "seat.*")
    )
    territories = assign_territories(
        block_loads.withColumn("place", F.col("feature_id")), seeds, borders.links()
    )
    return checkpoint(
        territories.select(
            "feature_id", F.col("owner").alias("division"), "crime_count"
        )
    )


def _get_station_status(
    stations: DataFrame, station_blocks: DataFrame, assignments: DataFrame
) -> DataFrame:
    divisions_per_block = station_blocks.groupBy("feature_id").agg(
        F.collect_set("division").alias("hosted")
    )
    station_assignments = lookup_join(
        assignments.withColumnRenamed("division", "patrol"),
        divisions_per_block,
        ["feature_id"],
    )
    status_flags = (
        station_assignments.select("*", F.explode("hosted").alias("division"))
        .groupBy("division")
        .agg(
            F.expr("any(division = patrol) AS inside"),
            F.expr("any(array_contains(hosted, patrol)) AS shares"),
        )
    )
    located_divisions = (
        get_division_sites(stations)
        .select("division", F.lit(True).alias("located"))
        .distinct()
    )
    status_sql = """CASE WHEN inside THEN 'inside' WHEN shares THEN 'shares its block'
        WHEN NOT inside THEN 'in another district' WHEN located THEN 'off the map' ELSE 'no position' END"""
    all_divisions = (
        stations.select("division")
        .dropna()
        .distinct()
        .join(located_divisions, "division", "left")
    )
    return all_divisions.join(status_flags, "division", "left").select(
        "division", F.expr(status_sql).alias("station_status")
    )


def _with_main_component_flag(assignments: DataFrame, borders: Borders) -> DataFrame:
    """Add ``in_body``: whether the block is in its district's connected component with the highest load."""
    components = connected_components(
        borders.links_within(assignments, "division")
    ).toDF("feature_id", "piece")
    joined = assignments.join(components, "feature_id", "left")
    block_components = checkpoint(
        joined.withColumn("piece", F.coalesce("piece", "feature_id"))
    )
    main_components = (
        block_components.groupBy("division", "piece")
        .agg(F.sum("crime_count").alias("load"), F.count("*").alias("blocks"))
        .groupBy("division")
        .agg(F.max(F.struct("load", "blocks", "piece"))["piece"].alias("body"))
    )
    return lookup_join(block_components, main_components, ["division"]).withColumn(
        "in_body", F.col("piece") == F.col("body")
    )


def _reassign_fragments(assignments: DataFrame, borders: Borders) -> DataFrame:
    """Propagate division labels from each district's main component to all reachable fragments."""
    flagged_blocks = _with_main_component_flag(assignments, borders).withColumn(
        "node", block_node_id("feature_id")
    )
    main_nodes = flagged_blocks.filter("in_body").selectExpr(
        "node", "division AS label"
    )
    edges = borders.crossings()
    outward_edges = checkpoint(
        edges.join(main_nodes.selectExpr("node AS neighbour"), "neighbour", "left_anti")
    )
    labels = propagate_labels(
        outward_edges,
        main_nodes.join(outward_edges, "node", "left_semi"),
        locality=["locality"],
    )
    return flagged_blocks.join(labels, "node", "left").select(
        "feature_id",
        F.coalesce("label", "division").alias("division"),
        "crime_count",
        (F.col("in_body") | F.col("label").isNotNull()).alias("is_attached"),
    )
