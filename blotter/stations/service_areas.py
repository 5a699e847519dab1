"""Division service areas based on shortest paths in the block adjacency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.borders import CROSSING_COST, Borders, block_node_id
from blotter.domain.stations import get_division_sites
from blotter.operators.containment import join_points_to_polygons
from blotter.operators.spread import propagate_labels
from blotter.sources import tables


def assign_service_areas(
    blocks: DataFrame, stations: DataFrame, max_hops: int = 20
) -> DataFrame:
    """Assign each block the ``division`` of the station that is the fewest border crossings (``hops``) away.

    The search starts from every block that covers a station, and ties go to the division name that sorts first.
    Both columns are null for blocks that are unreachable within ``max_hops``, such as those separated by water.
    """
    station_points = get_division_sites(stations).distinct().toDF("label", "lat", "lon")
    seeds = join_points_to_polygons(
        station_points, blocks.select("feature_id", "polygons"), few_points=True
    )
    labels = propagate_labels(
        Borders(blocks).crossings(),
        seeds.select(block_node_id("feature_id").alias("node"), "label"),
        max_cost=max_hops * CROSSING_COST,
        locality=["locality"],
    )
    assignments = blocks.select(
        "feature_id", block_node_id("feature_id").alias("node")
    ).join(labels, "node", "left")
    hops = (F.col("cost") / CROSSING_COST).cast("int")
    return assignments.select(
        "feature_id", hops.alias("hops"), F.col("label").alias("division")
    )


def station_overland_service_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Assign blocks to the nearest division within 20 border crossings, routing around water and gaps."""
    return assign_service_areas(
        tables.blocks(spark, folder), tables.stations(spark, folder)
    )
