"""The geometric median on the sphere: the location that minimizes the mean distance to a group of points.

Each iteration evaluates a few candidate sites per group in one aggregation and keeps the best. The candidates
are the Weiszfeld step (the monotone variant of Vardi and Zhang, 2000), longer steps in the same direction,
the Newton step, and the point with the highest weight-to-distance ratio, since a median often coincides with
an input point. All groups iterate together, and a group drops out once it is provably within tolerance.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_MILES, vector_to_lat_lon, unit_vector
from blotter.operators.ranking import top_n_per_group
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, checkpoint, store

# The optimum is at most twice the mean distance away, so this gradient bounds the remaining improvement at 0.08%.
_GRADIENT_TOLERANCE = 4e-4
# A point within this arc of the site is treated as coincident with it, adding at most 0.0004 miles of error.
_ON_SITE_TOLERANCE_RADIANS = 0.0002 / EARTH_RADIUS_MILES
# The mean distance has multiple local minima only if the points span much of the globe. Groups whose
# mean unit vector is shorter than this are also initialized from 26 directions.
_CONCENTRATION_THRESHOLD = 0.8


def compute_geometric_medians(
    points: DataFrame, key: str, max_iterations: int = 500
) -> DataFrame:
    """Return the total ``weight``, median (``site_lat``, ``site_lon``) and ``mean_miles`` to it per non-null ``key``.

    Points have ``lat``, ``lon`` and a positive ``weight``. The mean is within 0.1% plus 0.001 miles of the minimum.
    Raises ``RuntimeError`` if any group has not converged after ``max_iterations``.
    """
    points = checkpoint(points)
    searches = store(_init_searches(points, key))
    run_step = _build_search_step(points, key)
    converged = []
    for _ in range(max_iterations):
        searches = store(run_step(searches), open=F.count_if("is_open"))
        if not searches.totals["open"]:
            break
        converged.append(searches.frame.filter("NOT is_open"))
    else:
        raise RuntimeError(
            f"{searches.totals['open']} medians were still moving after {max_iterations} passes."
        )

    best = F.min(F.struct("mean_miles", "site_lat", "site_lon", "weight")).alias("best")
    results = reduce(DataFrame.union, converged, searches.frame).groupBy(key).agg(best)
    return results.select(
        key, "best.weight", "best.site_lat", "best.site_lon", "best.mean_miles"
    )


def _init_searches(points: DataFrame, key: str) -> DataFrame:
    means = [
        F.sum(F.col("weight") * axis) / F.sum("weight")
        for axis in unit_vector("lat", "lon")
    ]
    centres = points.groupBy(key).agg(
        F.array(*means).alias("mean"), F.sqrt(sum(m * m for m in means)).alias("length")
    )
    directions = F.lit(
        [list(vector) for vector in product((-1.0, 0.0, 1.0), repeat=3) if any(vector)]
    )
    vectors = F.when(
        F.col("length") >= _CONCENTRATION_THRESHOLD, F.array("mean")
    ).otherwise(F.concat(F.array("mean"), directions))
    site = _build_site_struct(
        *vector_to_lat_lon(*(F.col("vector")[axis] for axis in range(3)))
    )
    return centres.select(key, F.posexplode(vectors).alias("search", "vector")).select(
        key, "search", F.array(site).alias("candidates"), F.lit(True).alias("is_open")
    )


def _build_search_step(points: DataFrame, key: str) -> Callable[[Stored], DataFrame]:
    """Return a function that moves each active search to its best candidate and generates the next candidates.

    The column expressions are built once here and reused across iterations.
    """
    position = _project_to_site_frame()
    bearing = _compute_bearing_from_site()
    aggregates = _build_gradient_aggregates()
    net_gradient = F.hypot("pull_east", "pull_north") - F.col("held")
    is_active = (net_gradient > _GRADIENT_TOLERANCE * F.col("weight")).alias("is_open")
    candidates = F.when(
        net_gradient > 0, _generate_next_candidates(net_gradient)
    ).alias("candidates")

    def run_step(searches: Stored) -> DataFrame:
        active_searches = searches.narrowed(
            searches.frame.filter("is_open").select(key, "search", "candidates")
        )
        pairs = lookup_join(points, active_searches, [key]).select(
            "*", F.inline("candidates")
        )
        projected = pairs.withColumns(position).withColumns(bearing)
        site_stats = projected.groupBy(key, "search", "site_lat", "site_lon").agg(
            *aggregates
        )
        best_sites = top_n_per_group(
            site_stats, [key, "search"], ["mean_miles", "site_lat", "site_lon"], 1
        )
        return best_sites.select(
            key,
            "search",
            "weight",
            "site_lat",
            "site_lon",
            "mean_miles",
            is_active,
            candidates,
        )

    return run_step


def _project_to_site_frame() -> dict[str, Column]:
    """Express the point as a unit vector in the site's local ``east``, ``north``, ``up`` (ENU) frame."""
    lat = F.radians("lat")
    site_lat = F.radians("site_lat")
    lon_delta = F.radians(F.col("lon") - F.col("site_lon"))
    return {
        "east": F.cos(lat) * F.sin(lon_delta),
        "north": F.cos(site_lat) * F.sin(lat)
        - F.sin(site_lat) * F.cos(lat) * F.cos(lon_delta),
        "up": F.sin(site_lat) * F.sin(lat)
        + F.cos(site_lat) * F.cos(lat) * F.cos(lon_delta),
    }


def _compute_bearing_from_site() -> dict[str, Column]:
    """Derive ``arc`` and the bearing (``east``, ``north``) from the ENU vector. The bearing is null at the site."""
    horizontal_norm = F.expr("sqrt(east * east + north * north)")
    arc = F.atan2(horizontal_norm, "up")
    return {
        "arc": arc,
        **{
            axis: F.when(
                arc > _ON_SITE_TOLERANCE_RADIANS, F.try_divide(axis, horizontal_norm)
            )
            for axis in ("east", "north")
        },
    }


def _build_gradient_aggregates() -> list[Column]:
    """Build aggregates for the mean distance, negative gradient and approximate Hessian at the site."""
    weight, arc, east, north = map(F.col, ("weight", "arc", "east", "north"))
    curvature = F.when(arc > _ON_SITE_TOLERANCE_RADIANS, weight / arc)
    return [
        F.sum(weight).alias("weight"),
        (F.sum(weight * arc) / F.sum(weight) * EARTH_RADIUS_MILES).alias("mean_miles"),
        F.sum(F.when(arc <= _ON_SITE_TOLERANCE_RADIANS, weight).otherwise(0)).alias(
            "held"
        ),
        F.coalesce(F.sum(weight * east), F.lit(0.0)).alias("pull_east"),
        F.coalesce(F.sum(weight * north), F.lit(0.0)).alias("pull_north"),
        F.sum(curvature * north * north).alias("bend_east"),
        F.sum(curvature * east * east).alias("bend_north"),
        F.sum(-curvature * east * north).alias("twist"),
        F.max_by("lat", curvature).alias("strongest_lat"),
        F.max_by("lon", curvature).alias("strongest_lon"),
    ]


def _generate_next_candidates(net_gradient: Column) -> Column:
    east = F.col("pull_east")
    north = F.col("pull_north")
    hessian_en = F.col("twist")
    hessian_trace = F.col("bend_east") + F.col("bend_north")
    step_size = net_gradient / F.hypot(east, north) / hessian_trace
    # Damp the Hessian diagonal to keep the Newton step finite when the points are collinear.
    hessian_ee, hessian_nn = (
        F.col(name) + hessian_trace / 256 for name in ("bend_east", "bend_north")
    )
    determinant = hessian_ee * hessian_nn - hessian_en * hessian_en
    newton_east = hessian_nn * east - hessian_en * north
    newton_north = hessian_ee * north - hessian_en * east
    newton_step = F.array(newton_east / determinant, newton_north / determinant)
    steps = F.array(
        newton_step,
        *(
            F.array(east * step_size * factor, north * step_size * factor)
            for factor in (1, 4, 32)
        ),
    )
    next_sites = F.transform(steps, lambda step: _move_site(step[0], step[1]))
    return F.array_distinct(
        F.array_append(
            next_sites,
            _build_site_struct(F.col("strongest_lat"), F.col("strongest_lon")),
        )
    )


def _move_site(east: Column, north: Column) -> Column:
    """Move the site by the given arcs along its tangent plane and project it back onto the sphere."""
    lat = F.radians("site_lat")
    new_lat, lon_delta = vector_to_lat_lon(
        F.cos(lat) - north * F.sin(lat), east, F.sin(lat) + north * F.cos(lat)
    )
    return _build_site_struct(
        new_lat, F.pmod(F.col("site_lon") + lon_delta + 180, 360) - 180
    )


def _build_site_struct(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("site_lat"), lon.alias("site_lon"))
