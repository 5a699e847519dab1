"""Detect hot spots of arbitrary shape with exact DBSCAN over incident locations.

Uses a grid with cells small enough that any two points in a cell are neighbours (Gan and Tao, 2015).
All points in a dense cell are therefore core points, with no distance computation needed. Core points
in the same cell share a cluster, so clustering runs on a graph of cells rather than locations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import count_incidents_per_location
from blotter.operators.cells import CellGrid
from blotter.operators.components import connected_components
from blotter.operators.proximity import SiteGroups, join_within_distance
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store
from blotter.sources import tables

_POINT_TO_SITE_COLUMNS = {"lat": "site_lat", "lon": "site_lon"}
_SITE_TO_POINT_COLUMNS = {"site_lat": "lat", "site_lon": "lon"}


def find_density_clusters(
    incidents: DataFrame, radius_miles: float = 0.1, min_incidents: int = 100
) -> DataFrame:
    """Label each location with its ``point_role`` and cluster ID (``cluster_lat``, ``cluster_lon``).

    A location is core if at least ``min_incidents`` incidents lie within ``radius_miles``. Otherwise it is
    border if a core location is in range, and noise if not. A cluster is identified by its smallest core
    (lat, lon), and a border location is assigned to the cluster in range with the smallest ID.
    """
    grid = CellGrid(0.7 * radius_miles)
    locations = _with_is_core(
        count_incidents_per_location(incidents).withColumn(
            "home", grid.cell_of("lat", "lon")
        ),
        radius_miles,
        min_incidents,
    )
    core, non_core = (
        locations.filter(condition).drop("is_core")
        for condition in ("is_core", "NOT is_core")
    )
    core_sites = core.selectExpr("home AS cell", "lat", "lon").withColumnsRenamed(
        _POINT_TO_SITE_COLUMNS
    )
    core_cells = SiteGroups(store(core_sites), ["cell"])
    cluster_names = store(
        _assign_cluster_names(core, _link_cells(core, core_cells, grid, radius_miles))
    )

    border_matches = core_cells.reached_by(
        grid.with_cells_near(non_core, "lat", "lon", radius_miles, "cell"), radius_miles
    )
    labelled_non_core = (
        lookup_join(border_matches, cluster_names, ["cell"])
        .unionByName(non_core, allowMissingColumns=True)
        .groupBy("lat", "lon", "crime_count")
        .agg(F.min("name").alias("name"))
        .withColumn(
            "point_role", F.when(F.col("name").isNull(), "noise").otherwise("border")
        )
    )
    labelled_core = lookup_join(
        core.withColumnRenamed("home", "cell"), cluster_names, ["cell"]
    ).drop("cell")
    return labelled_non_core.unionByName(
        labelled_core.withColumn("point_role", F.lit("core"))
    ).selectExpr(
        "lat",
        "lon",
        "crime_count",
        "point_role",
        "name.lat AS cluster_lat",
        "name.lon AS cluster_lon",
    )


def hotspot_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot spots with DBSCAN, where a core point has at least 100 incidents within 0.1 miles."""
    return find_density_clusters(tables.incidents(spark, folder))


def _with_is_core(
    locations: DataFrame, radius_miles: float, min_incidents: int
) -> DataFrame:
    """Add ``is_core``. Only locations in sparse cells (fewer than ``min_incidents``) need a neighbour count."""
    locations = checkpoint(locations)
    cells = locations.groupBy("home").agg(
        (F.sum("crime_count") >= min_incidents).alias("is_core")
    )
    flagged = lookup_join(locations, cells, ["home"])
    sparse_sites = flagged.filter("NOT is_core").withColumnsRenamed(
        _POINT_TO_SITE_COLUMNS
    )
    sparse_flagged = (
        join_within_distance(
            locations.selectExpr("lat", "lon", "crime_count AS nearby"),
            sparse_sites,
            radius_miles,
            cell_miles=2 * radius_miles,
        )
        .groupBy("site_lat", "site_lon", "crime_count", "home")
        .agg((F.sum("nearby") >= min_incidents).alias("is_core"))
    )
    return checkpoint(
        flagged.filter("is_core").unionByName(
            sparse_flagged.withColumnsRenamed(_SITE_TO_POINT_COLUMNS)
        )
    )


def _link_cells(
    core: DataFrame, core_cells: SiteGroups, grid: CellGrid, radius_miles: float
) -> DataFrame:
    """Return the connected ``component`` of each core cell (``node``).

    The first pass finds edges from a few representative locations per cell. If any cell has more locations,
    a second pass checks only cells in different components. A dense hot spot has no such pairs left.
    """
    representatives = core_cells.representatives.withColumnsRenamed(
        {"cell": "home", **_SITE_TO_POINT_COLUMNS}
    )
    edges = core_cells.reached_by(
        grid.with_cells_near(representatives, "lat", "lon", radius_miles, "cell"),
        radius_miles,
    )
    components = connected_components(edges.selectExpr("home AS a", "cell AS b"))
    if not core_cells.crowded:
        return components

    first_pass = store(components)
    src_components, dst_components = (
        first_pass.narrowed(first_pass.frame.toDF(*columns))
        for columns in (("home", "a"), ("cell", "b"))
    )
    nearby_cells = grid.with_cells_near(
        lookup_join(core, src_components, ["home"]), "lat", "lon", radius_miles, "cell"
    )
    candidates = lookup_join(
        nearby_cells, dst_components, ["cell"], condition=F.col("a") < F.col("b")
    )
    cross_edges = core_cells.reached_by(
        checkpoint(candidates.select("lat", "lon", "cell", "a", "b")), radius_miles
    )
    return connected_components(cross_edges.select("a", "b").union(first_pass.frame))


def _assign_cluster_names(core: DataFrame, components: DataFrame) -> DataFrame:
    """Map each core ``cell`` to its cluster ID (``name``), the smallest core location in its component."""
    min_locations = core.groupBy(F.col("home").alias("node")).agg(
        F.min(F.struct("lat", "lon")).alias("name")
    )
    cells = checkpoint(min_locations.join(components, "node"))
    cluster_names = cells.groupBy("component").agg(F.min("name").alias("name"))
    return lookup_join(cells.drop("name"), cluster_names, ["component"]).selectExpr(
        "node AS cell", "name"
    )
