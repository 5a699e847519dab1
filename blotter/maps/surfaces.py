"""Grid aggregations of incidents: hot-spot scores, a kernel density heat map and web map tiles."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_date,
    with_map_cells,
    with_valid_coordinates,
    count_incidents_per_location,
    street_count_aggs,
    sum_counts,
)
from blotter.functions.geo import (
    MILES_PER_DEGREE,
    great_circle_miles,
    max_longitude_delta,
)
from blotter.functions.grids import (
    CELLS_PER_DEGREE,
    surrounding_cells,
    web_mercator_tile,
)
from blotter.plans.evaluation import with_computed
from blotter.plans.scratch import store
from blotter.sources import tables


def with_nodes_within(points: DataFrame, radius_miles: float) -> DataFrame:
    """Explode each point to the grid nodes within ``radius_miles``, adding ``node_y``, ``node_x`` and ``distance_miles``.

    Nodes are spaced 1/200 degree apart, with longitudes in [-180, 180). They are generated around
    each point, so the full grid is never materialised or joined.
    """
    max_y = 90 * CELLS_PER_DEGREE
    half_width = 180 * CELLS_PER_DEGREE
    padded_radius = radius_miles * (1 + 1e-6)
    y = F.col("lat") * CELLS_PER_DEGREE
    delta_y = padded_radius / MILES_PER_DEGREE * CELLS_PER_DEGREE
    x = F.col("lon") * CELLS_PER_DEGREE
    delta_x = max_longitude_delta("lat", padded_radius) * CELLS_PER_DEGREE
    bounds = {
        "_south": F.greatest(F.ceil(y - delta_y), F.lit(-max_y)),
        "_north": F.least(F.floor(y + delta_y), F.lit(max_y)),
        "_west": F.ceil(x - delta_x),
        "_east": F.least(
            F.floor(x + delta_x), F.ceil(x - delta_x) + 2 * half_width - 1
        ),
    }
    nodes = (
        with_computed(
            points, **{name: bound.cast("int") for name, bound in bounds.items()}
        )
        .filter(
            (F.col("_south") <= F.col("_north")) & (F.col("_west") <= F.col("_east"))
        )
        .withColumn("node_y", F.explode(F.sequence("_south", "_north")))
        .withColumn("node_x", F.explode(F.sequence("_west", "_east")))
        .withColumn(
            "node_x", F.pmod(F.col("node_x") + half_width, 2 * half_width) - half_width
        )
        .drop(*bounds)
    )
    distance = great_circle_miles(
        "lat", "lon", f"node_y / {CELLS_PER_DEGREE}", f"node_x / {CELLS_PER_DEGREE}"
    )
    return with_computed(nodes, distance_miles=distance).filter(
        F.col("distance_miles") <= radius_miles
    )


def compute_density_surface(
    incidents: DataFrame, radius_miles: float = 0.5
) -> DataFrame:
    """Estimate incidents per square mile at each grid node, using a quartic kernel with bandwidth ``radius_miles``."""
    kernel = (
        3
        / (math.pi * radius_miles**2)
        * F.pow(1 - F.pow(F.col("distance_miles") / radius_miles, 2), 2)
    )
    return (
        with_nodes_within(count_incidents_per_location(incidents), radius_miles)
        .filter(F.col("distance_miles") < radius_miles)
        .groupBy("node_y", "node_x")
        .agg(
            *sum_counts("crime_count"),
            F.sum(F.col("crime_count") * kernel).alias("density"),
        )
    )


def compute_hotspot_scores(incidents: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each non-empty map cell, over the cell and its non-empty neighbours."""
    counts = (
        with_map_cells(incidents)
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("incidents"))
    )
    cells = store(counts, mean=F.avg("incidents"), deviation=F.stddev_pop("incidents"))
    n = float(cells.rows)
    mean = cells.totals["mean"] or 0.0
    stddev = cells.totals["deviation"] or 0.0
    near_cells = F.col("near_cells")
    std_error = stddev * F.sqrt(
        F.try_divide(near_cells * (n - near_cells), F.lit(n - 1))
    )
    return (
        cells.frame.select("incidents", F.inline(surrounding_cells("cell_y", "cell_x")))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum(F.when(F.col("is_own"), F.col("incidents"))).alias("crime_count"),
            F.count("*").cast("int").alias("near_cells"),
            F.sum("incidents").alias("near_count"),
        )
        .dropna(subset="crime_count")
        .withColumn(
            "z_score", F.try_divide(F.col("near_count") - mean * near_cells, std_error)
        )
    )


def count_incidents_per_tile(
    incidents: DataFrame, min_zoom: int = 8, max_zoom: int = 16
) -> DataFrame:
    """Count incidents per web map tile and year at each zoom level. Lower levels are rolled up from ``max_zoom``."""
    x, y = web_mercator_tile("lat", "lon", max_zoom)
    max_zoom_counts = (
        with_valid_date(with_valid_coordinates(incidents))
        .filter(F.abs("lat") <= 85)
        .groupBy(x.alias("x"), y.alias("y"), F.year("day").alias("year"))
        .agg(*street_count_aggs())
    )
    tile_columns = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    )
    return (
        max_zoom_counts.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .groupBy("zoom", *tile_columns, "year")
        .agg(*sum_counts("total_crimes", "street_crimes"))
    )


def incident_density_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Build a smoothed heat map of incidents per square mile on a regular grid."""
    return compute_density_surface(tables.incidents(spark, folder))


def grid_hotspot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each map cell by how far its neighbourhood's incident count deviates from the expected count."""
    return compute_hotspot_scores(tables.incidents(spark, folder))


def map_tile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per web map tile and year at zoom levels 8 to 16."""
    return count_incidents_per_tile(tables.incidents(spark, folder))
