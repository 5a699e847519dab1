"""Census block geometry metrics: area and adjacency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.blocks import with_bbox_centre
from blotter.domain.borders import Borders, explode_segments
from blotter.functions.geo import MILES_PER_DEGREE, great_circle_miles
from blotter.functions.polygons import multipolygon_area
from blotter.operators.edges import ENDPOINT_COLUMNS
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint
from blotter.sources import tables


def compute_block_areas(blocks: DataFrame) -> DataFrame:
    """Compute each block's centre, ``square_miles`` and, where population and area are valid, population density."""
    square_miles = (
        multipolygon_area("polygons") * MILES_PER_DEGREE**2 * F.cos(F.radians("lat"))
    )
    has_valid_density = (F.col("pop20") >= 0) & (F.col("square_miles") > 0)
    return (
        with_bbox_centre(blocks)
        .withColumn("square_miles", square_miles)
        .select(
            "feature_id",
            F.col("lat").alias("centre_lat"),
            F.col("lon").alias("centre_lon"),
            "square_miles",
            F.when(has_valid_density, F.col("pop20") / F.col("square_miles")).alias(
                "residents_per_square_mile"
            ),
        )
    )


def compute_block_adjacency(blocks: DataFrame) -> DataFrame:
    """Return each pair of adjacent blocks with the count and total length of their shared segments.

    Borders are computed on deduplicated geometries, then the results are expanded to include the duplicates.
    """
    geometry_hashes = blocks.select(
        "feature_id", F.sha2(F.col("polygons").cast("string"), 256).alias("digest")
    ).dropna()
    geometry_hashes = checkpoint(geometry_hashes)
    hash_counts = geometry_hashes.groupBy("digest").agg(
        F.min("feature_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        geometry_hashes, hash_counts.filter("copies > 1"), ["digest"]
    )
    duplicates = checkpoint(duplicates.select("original", "feature_id"))
    deduplicated_blocks = lookup_join(
        blocks, duplicates.filter("feature_id != original"), ["feature_id"], "left_anti"
    )
    blocks_with_duplicates = lookup_join(
        blocks, duplicates.filter("feature_id = original"), ["feature_id"], "left_semi"
    )

    self_pairs = (
        explode_segments(blocks_with_duplicates, "feature_id")
        .distinct()
        .selectExpr(*ENDPOINT_COLUMNS, "feature_id AS a", "feature_id AS b")
    )
    borders = (
        Borders(deduplicated_blocks)
        .pairs()
        .unionByName(self_pairs)
        .groupBy("a", "b", (F.col("a") == F.col("b")).alias("among_copies"))
        .agg(
            F.count("*").alias("shared_segments"),
            F.sum(great_circle_miles("y1", "x1", "y2", "x2")).alias("border_miles"),
        )
    )
    for id_column in ("a", "b"):
        expanded = lookup_join(
            borders, duplicates.toDF(id_column, "copy"), [id_column], "left"
        )
        borders = (
            expanded.withColumn(id_column, F.coalesce("copy", id_column))
            .drop("copy")
            .hint("rebalance")
        )
    return borders.filter("a < b OR NOT among_copies").selectExpr(
        "least(a, b) AS feature_id",
        "greatest(a, b) AS neighbour_id",
        "shared_segments",
        "border_miles",
    )


def block_area_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the area and population density of each census block."""
    return compute_block_areas(tables.blocks(spark, folder))


def block_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Find adjacent census blocks and the length of their shared border."""
    return compute_block_adjacency(tables.blocks(spark, folder))
