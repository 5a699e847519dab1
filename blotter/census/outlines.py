"""Dissolve block polygons into one outline per zip code and export them as GeoJSON for mapping.

With exterior rings oriented counter-clockwise and holes clockwise, an edge shared by two blocks in a zip
code is traversed once in each direction. An aggregation cancels out these interior edges, and the
remaining boundary edges are assembled into rings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.census import rings
from blotter.census.income import compute_zip_demographics
from blotter.functions.arithmetic import amount_per_capita
from blotter.functions.geo import MILES_PER_DEGREE
from blotter.functions.polygons import multipolygon_area, signed_ring_area
from blotter.operators.edges import (
    ENDPOINT_COLUMNS,
    explode_edges,
    normalize_edge_direction,
)
from blotter.operators.ranking import top_n_per_group
from blotter.plans.evaluation import with_computed
from blotter.plans.scratch import checkpoint, make_scratch_path
from blotter.plans.shipping import register_pickle_by_value
from blotter.sources import tables
from blotter.sources.schemas import POLYGON_TYPE
from blotter.sources.sinks import write_feature_collections


def dissolve_blocks_by_zip(blocks: DataFrame) -> DataFrame:
    """Return each ``zip_code`` with the union of its block geometries as ``polygons``.

    Edge aggregation is distributed across tasks; only a zip code's boundary edges are collected into one task.
    """
    polygons = blocks.select(
        F.col("zcta20").alias("zip_code"), F.explode("polygons").alias("rings")
    ).dropna()
    # Deduplicate polygons so that each counts once. Sorting by hash is much faster than sorting by rings.
    hashed = polygons.withColumn("digest", F.xxhash64("rings"))
    unique_polygons = top_n_per_group(
        hashed, ["digest", "zip_code", "rings"], ["digest"], 1
    ).select(*polygons.columns)

    register_pickle_by_value(rings)
    assemble_udf = F.udf(
        rings.assemble_polygons, f"array<{POLYGON_TYPE}>", useArrow=True
    )
    edges = F.collect_list(F.array(*ENDPOINT_COLUMNS, "walks"))
    return (
        _extract_boundary_edges(unique_polygons)
        .groupBy("zip_code")
        .agg(assemble_udf(edges).alias("polygons"))
    )


def build_zip_outlines(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    """Return each zip code's area, population and income, plus a ``geojson`` feature with these and its outline."""
    latitude = F.expr("get(polygons, 0)[0][0][1]")
    metrics = {
        "polygon_count": F.size("polygons"),
        "square_miles": multipolygon_area("polygons")
        * MILES_PER_DEGREE**2
        * F.cos(F.radians(latitude)),
        "income_per_resident": amount_per_capita("median_income", "population"),
    }
    outlines = (
        dissolve_blocks_by_zip(blocks)
        .join(compute_zip_demographics(blocks, incomes), "zip_code")
        .withColumns(metrics)
    )
    properties = [name for name in outlines.columns if name != "polygons"]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        F.struct(
            F.lit("MultiPolygon").alias("type"), F.col("polygons").alias("coordinates")
        ).alias("geometry"),
    )
    return outlines.select(
        *properties, F.to_json(feature, {"ignoreNullFields": "false"}).alias("geojson")
    )


def write_zip_outlines(blocks: DataFrame, incomes: DataFrame, path: str) -> DataFrame:
    """Write the outlines to ``path`` as GeoJSON feature collections and return them as a DataFrame."""
    outlines = checkpoint(build_zip_outlines(blocks, incomes))
    write_feature_collections(outlines, "geojson", path)
    return outlines


def zip_outline_dissolve(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve blocks into one outline per zip code and write them as GeoJSON with income metrics."""
    blocks = tables.blocks(spark, folder)
    incomes = tables.incomes(spark, folder)
    return write_zip_outlines(blocks, incomes, make_scratch_path(spark, "outlines"))


def _extract_boundary_edges(polygons: DataFrame) -> DataFrame:
    """Return each zip code's boundary edges. ``walks`` is the net traversal count from the smaller endpoint."""
    orientation = F.signum(signed_ring_area(F.col("ring"))) * F.when(
        F.col("ring_index") == 0, 1
    ).otherwise(-1)
    rings_df = with_computed(
        polygons.select("zip_code", F.posexplode("rings").alias("ring_index", "ring")),
        turn=orientation,
    )
    return (
        normalize_edge_direction(explode_edges(rings_df.filter(F.abs("turn") == 1)))
        .groupBy("zip_code", *ENDPOINT_COLUMNS)
        .agg(
            F.sum(
                F.when(F.col("reversed"), -F.col("turn")).otherwise(F.col("turn"))
            ).alias("walks")
        )
        .filter(F.col("walks") != 0)
    )
