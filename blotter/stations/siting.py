"""Facility location analyses that find station sites closer to the incidents."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_coordinates,
    count_incidents_per_location,
    incident_weighted_mean,
    sum_counts,
)
from blotter.domain.stations import get_division_sites, with_nearest_division
from blotter.functions.geo import great_circle_miles
from blotter.functions.grids import CELLS_PER_DEGREE
from blotter.maps.surfaces import with_nodes_within
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.nearest import with_nearest_site
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import checkpoint, store
from blotter.sources import tables

_NODE_KEYS = ["node_y", "node_x"]


def relocate_sites(
    incidents: DataFrame, stations: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Relocate one site per division by repeatedly moving it to the centroid of the incidents nearest to it.

    This is Lloyd's algorithm (k-means). Each site starts at its division's southernmost station, and a site without
    incidents does not move. ``crime_count`` and ``average_distance`` describe the final sites.
    """
    locations = checkpoint(count_incidents_per_location(incidents))
    initial_site = F.min(F.struct("site_lat", "site_lon")).alias("site")
    sites = (
        get_division_sites(stations)
        .groupBy("division")
        .agg(initial_site)
        .select("division", "site.*")
    )

    def assign_to_sites(sites: DataFrame) -> DataFrame:
        return with_nearest_site(locations, sites, "division").unionByName(
            sites, allowMissingColumns=True
        )

    centroid_aggs = [
        F.coalesce(incident_weighted_mean("lat"), F.max("site_lat")).alias("site_lat"),
        F.coalesce(incident_weighted_mean("lon"), F.max("site_lon")).alias("site_lon"),
    ]
    for _ in range(num_iterations):
        sites = checkpoint(
            assign_to_sites(sites).groupBy("division").agg(*centroid_aggs)
        )
    return (
        assign_to_sites(sites)
        .groupBy("division")
        .agg(
            F.max("site_lat").alias("site_lat"),
            F.max("site_lon").alias("site_lon"),
            *sum_counts("crime_count"),
            incident_weighted_mean("distance_miles").alias("average_distance"),
        )
    )


def find_optimal_sites(incidents: DataFrame) -> DataFrame:
    """Find the geometric median of each booking division's incidents, within 0.1% of the minimum mean distance."""
    valid_incidents = with_valid_coordinates(incidents.dropna(subset="area_name"))
    locations = valid_incidents.groupBy("area_name", "lat", "lon").agg(
        F.count("*").alias("weight")
    )
    return compute_geometric_medians(locations, "area_name").withColumnsRenamed(
        {"weight": "crime_count", "mean_miles": "average_distance"}
    )


def select_new_sites(
    incidents: DataFrame,
    stations: DataFrame,
    max_sites: int = 10,
    radius_miles: float = 0.5,
    shortlist: int = 2_000,
) -> DataFrame:
    """Select up to ``max_sites`` grid nodes by greedy maximum coverage.

    Each selected node covers the most incidents not yet within ``radius_miles`` of a station or an earlier selection.
    A node's marginal gain can only decrease as others are selected, so selection is limited to the top ``shortlist``
    nodes while the best of them still outranks the first excluded node. Only then are all gains recomputed.
    The result is identical to the standard greedy algorithm's, in far fewer passes.
    """
    locations = count_incidents_per_location(incidents)
    if not get_division_sites(stations).isEmpty():
        locations = with_nearest_division(locations, stations).filter(
            F.col("distance_miles") > radius_miles
        )
    stored = store(
        locations.select("lat", "lon", "crime_count"), incidents=F.sum("crime_count")
    )

    selected_sites = []
    uncovered = stored.frame
    uncovered_count = stored.totals["incidents"] or 0
    while uncovered_count and len(selected_sites) < max_sites:
        best_nodes = _select_from_shortlist(
            with_nodes_within(uncovered, radius_miles), shortlist
        )
        for node_y, node_x, gain in islice(best_nodes, max_sites - len(selected_sites)):
            uncovered_count -= gain
            selected_sites.append(
                (len(selected_sites) + 1, node_y, node_x, gain, uncovered_count)
            )
            site_coords = (
                f"{grid_index} / {CELLS_PER_DEGREE}" for grid_index in (node_y, node_x)
            )
            uncovered = uncovered.filter(
                great_circle_miles("lat", "lon", *site_coords) > radius_miles
            )
    schema = "pick_no int, node_y int, node_x int, newly_covered bigint, still_uncovered bigint"
    return create_literal_table(incidents.sparkSession, selected_sites, schema)


def station_relocation_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Relocate each station to the centroid of the incidents nearest to it, over ten iterations."""
    return relocate_sites(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def area_best_station_site(spark: SparkSession, folder: str) -> DataFrame:
    """Find the point that minimizes the mean distance to each booking division's incidents."""
    return find_optimal_sites(tables.incidents(spark, folder))


def new_station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to ten new station sites, each covering the most incidents that are still uncovered."""
    return select_new_sites(
        tables.incidents(spark, folder), tables.stations(spark, folder)
    )


def _select_from_shortlist(coverage: DataFrame, shortlist: int) -> Iterator[Row]:
    """Yield greedy selections until a node outside the shortlist could rank higher."""
    top_nodes = _take_top_nodes(coverage, shortlist + 1)
    yield top_nodes[0]

    shortlist_df = create_literal_table(
        coverage.sparkSession,
        [row[:2] for row in top_nodes[:shortlist]],
        "node_y int, node_x int",
    )
    # Aggregate locations covered by the same shortlisted nodes, so this table does not grow with the incident count.
    coverage_groups = checkpoint(
        coverage.join(F.broadcast(shortlist_df), _NODE_KEYS)
        .groupBy("lat", "lon", "crime_count")
        .agg(F.sort_array(F.collect_list(F.struct(*_NODE_KEYS))).alias("nodes"))
        .groupBy("nodes")
        .agg(*sum_counts("crime_count"))
    )
    best_node, selected_nodes = top_nodes[0], []
    while True:
        selected_nodes.append(
            F.struct(*(F.lit(best_node[axis]).alias(axis) for axis in _NODE_KEYS))
        )
        uncovered = coverage_groups.filter(
            ~F.arrays_overlap("nodes", F.array(*selected_nodes))
        )
        candidates = _take_top_nodes(
            uncovered.select(F.inline("nodes"), "crime_count"), 1
        )
        if not candidates or any(
            _node_sort_key(excluded) < _node_sort_key(candidates[0])
            for excluded in top_nodes[shortlist:]
        ):
            return
        best_node = candidates[0]
        yield best_node


def _take_top_nodes(coverage: DataFrame, limit: int) -> list[Row]:
    gains = coverage.groupBy(*_NODE_KEYS).agg(F.sum("crime_count").alias("gain"))
    return gains.orderBy(F.desc("gain"), *_NODE_KEYS).take(limit)


def _node_sort_key(node: Row) -> tuple[int, int, int]:
    return -node.gain, node.node_y, node.node_x
