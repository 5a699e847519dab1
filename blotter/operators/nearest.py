"""Exact nearest-neighbour join between points and sites, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_sql, haversine_to_miles, normalize_lat_lon
from blotter.operators.site_grid import Site, find_nearest_by_grid
from blotter.operators.site_search import find_nearest_by_search
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint
from blotter.plans.settings import CELL_SITES, GRID_SITES


def with_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    label_col: str,
    k: int = 1,
    *,
    slack_miles: float = 0.0,
    strategy: str = "auto",
) -> DataFrame:
    """Add ``nearest``, an array of the ``k`` labels nearest to each point, sorted by distance.

    Points have finite ``lat`` and ``lon``; sites have finite ``site_lat`` and ``site_lon``, plus ``label_col``.
    A label's distance is that of its closest site. Ties are broken by ascending label, nulls last.
    Each element holds ``distance_miles`` and ``label``, and elements compare in that same order.
    The result is empty if there are no sites.

    A small set of sites is indexed in a lookup grid, which avoids shuffling the points. For larger
    sets, the search runs on the distinct points and is joined back. ``slack_miles`` allows a match up to
    that much farther than the nearest; ``strategy`` is as in `blotter.plans.joins.lookup_join`.
    """
    sites = _normalize_site_coordinates(sites).select(
        F.col(label_col).alias("label"), "site_lat", "site_lon"
    )
    max_grid_sites = GRID_SITES.of(points.sparkSession)
    site_rows = sites.take(max_grid_sites + 1)
    if not site_rows:
        match_schema = f"struct<distance_miles double, tie int, label {dict(sites.dtypes)['label']}>"
        return points.limit(0).withColumn(
            "nearest", F.lit(None).cast(f"array<{match_schema}>")
        )
    if len(site_rows) <= max_grid_sites:
        return find_nearest_by_grid(
            points,
            [Site(*row) for row in dict.fromkeys(site_rows)],
            k,
            slack_miles,
            strategy,
        )

    lat, lon = normalize_lat_lon("lat", "lon")
    distinct_points = points.select(lat.alias("lat"), lon.alias("lon")).distinct()
    matches = find_nearest_by_search(distinct_points, sites, k, slack_miles=slack_miles)
    keyed_points = points.withColumns({"_lat": lat, "_lon": lon})
    lookup = matches.withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    return lookup_join(keyed_points, lookup, ["_lat", "_lon"], strategy=strategy).drop(
        "_lat", "_lon"
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    label_col: str,
    *,
    slack_miles: float = 0.0,
    strategy: str = "auto",
) -> DataFrame:
    """Add the nearest site's ``label_col`` and ``distance_miles`` to each point."""
    matches = with_nearest_sites(
        points, sites, label_col, slack_miles=slack_miles, strategy=strategy
    )
    nearest_cols = {
        "distance_miles": F.expr("nearest[0].distance_miles"),
        label_col: F.expr("nearest[0].label"),
    }
    return matches.withColumns(nearest_cols).drop("nearest")


def with_miles_to_label(
    points: DataFrame, sites: DataFrame, label_col: str
) -> DataFrame:
    """Add ``distance_miles`` to the closest site with the same ``label_col`` value, or null if there is none.

    The rows of ``points`` must be distinct, with coordinates in range. If every label has only a few sites,
    each point is compared with all sites of its label; otherwise a nearest-neighbour search is used.
    """
    site_counts = sites.groupBy(label_col).count()
    if site_counts.filter(
        F.col("count") > CELL_SITES.of(points.sparkSession)
    ).isEmpty():
        sites_by_label = (
            _normalize_site_coordinates(sites)
            .groupBy(label_col)
            .agg(F.collect_list(F.struct("site_lat", "site_lon")).alias("_sites"))
        )
        min_haversine = F.expr(
            f"array_min(transform(_sites, s -> {haversine_sql('lat', 'lon', 's.site_lat', 's.site_lon')}))"
        )
        joined = lookup_join(points, sites_by_label, [label_col], "left")
        return joined.withColumn(
            "distance_miles", haversine_to_miles(min_haversine)
        ).drop("_sites")

    flagged = checkpoint(
        lookup_join(
            points,
            site_counts.select(label_col, F.lit(True).alias("_has_sites")),
            [label_col],
            "left",
        )
    )
    matches = find_nearest_by_search(
        flagged.filter("_has_sites"),
        sites.withColumn("label", F.col(label_col)),
        keys=[label_col],
    )
    matched_points = matches.withColumn(
        "distance_miles", F.get("nearest", 0)["distance_miles"]
    ).drop("nearest")
    unmatched_points = flagged.filter(F.col("_has_sites").isNull())
    return matched_points.unionByName(unmatched_points, allowMissingColumns=True).drop(
        "_has_sites"
    )


def _normalize_site_coordinates(sites: DataFrame) -> DataFrame:
    """Normalize site coordinates. The haversine formula holds for any angle, but loses precision beyond a pole."""
    lat, lon = normalize_lat_lon("site_lat", "site_lon")
    return sites.withColumns({"site_lat": lat, "site_lon": lon})
