"""Census block transformations: centres, population and incident counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.domain.incidents import count_incidents_per_location, sum_counts
from blotter.functions.arithmetic import clamp_non_negative
from blotter.functions.polygons import bounding_box
from blotter.operators.containment import join_points_to_polygons
from blotter.operators.ranking import top_n_per_group
from blotter.plans.evaluation import with_computed


def block_population() -> Column:
    """Return a block's ``population``, treating null or negative counts as 0."""
    return clamp_non_negative("pop20").alias("population")


def block_rings() -> Column:
    """Return all rings of a block, including holes."""
    return F.array_compact(F.flatten(F.array_compact("polygons")))


def with_bbox_centre(blocks: DataFrame) -> DataFrame:
    """Add the bounding box centre as ``lat`` and ``lon``, dropping blocks without a finite centre."""
    bbox = bounding_box(F.col("_points"))
    centres = with_computed(
        blocks.withColumn("_points", F.flatten(block_rings())),
        lat=(bbox["south"] + bbox["north"]) / 2,
        lon=(bbox["west"] + bbox["east"]) / 2,
    )
    return centres.filter(F.abs("lat") + F.abs("lon") < float("inf")).drop("_points")


def join_points_to_blocks(
    points: DataFrame, blocks: DataFrame, *properties: str
) -> DataFrame:
    """Inner join each distinct point row to its containing block, adding ``feature_id`` and ``properties``.

    Where blocks overlap or touch, the smallest ``feature_id`` is chosen. Blocks with identical geometry
    are deduplicated by the same rule before the join to avoid fan-out.
    """
    geometries = blocks.select(
        "feature_id", *properties, "polygons", F.xxhash64("polygons").alias("_digest")
    )
    # Sort by the hash first to avoid nearly all full polygon comparisons.
    unique_blocks = top_n_per_group(
        geometries, ["_digest", "polygons"], ["feature_id"], 1
    ).drop("_digest", "ranking")
    first_block = F.min(F.struct("feature_id", *properties)).alias("block")
    return (
        join_points_to_polygons(points, unique_blocks)
        .groupBy(*points.columns)
        .agg(first_block)
        .select(*points.columns, "block.*")
    )


def count_incidents_per_block(incidents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``feature_id`` and ``crime_count`` for each block with at least one incident."""
    return (
        join_points_to_blocks(count_incidents_per_location(incidents), blocks)
        .groupBy("feature_id")
        .agg(*sum_counts("crime_count"))
    )
