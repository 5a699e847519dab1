"""Compare spatial joins with brute-force results at city scale, across the antimeridian, at a pole and globally."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import site_search
from blotter.operators.cells import CellGrid
from blotter.operators.containment import join_points_to_polygons
from blotter.operators.nearest import with_nearest_site, with_nearest_sites
from blotter.operators.proximity import SiteGroups, join_within_distance
from blotter.operators.site_search import find_nearest_by_search
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import store
from tests import rows
from tests.comparing import assert_rows_equal
from tests.rows import miles, get_physical_plan, square

POINTS = "lat double, lon double"
SITES = "name string, site_lat double, site_lon double"


def generate_random_points(seed, count):
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(34, 0.02), rng.gauss(-137, 0.02)),
        lambda: (rng.gauss(34, 1), rng.gauss(-137, 1)),
        lambda: (rng.gauss(-5, 0.02), (rng.gauss(0, 0.02) % 360) - 180),
        lambda: (90 - abs(rng.gauss(0, 0.02)), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [samplers[index % len(samplers)]() for index in range(count)]


def rank_labels_by_distance(point, sites):
    min_distances = {}
    for label, *coords in sites:
        min_distances[label] = min(
            miles(*point, *coords), min_distances.get(label, float("inf"))
        )
    return sorted(
        min_distances.items(), key=lambda match: (match[1], match[0] is None, match[0])
    )


@pytest.mark.parametrize("k", [1, 3])
def test_k_nearest_labels_match_brute_force(spark, either_plans, k):
    points = [
        *generate_random_points(1, 400),
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, -180.0),
        (-137.0, 34.0),
        (12.0, 400.0),
    ]
    sites = [
        (f"S{index % 70}", *coords)
        for index, coords in enumerate(generate_random_points(2, 120))
    ]
    sites += [
        (None, *sites[0][1:]),
        ("A", *sites[5][1:]),
        ("OVER", 146.0, 43.001),
        sites[7],
    ]
    matched = with_nearest_sites(
        create_literal_table(spark, points, POINTS),
        create_literal_table(spark, sites, SITES),
        "name",
        k,
    )
    actual = [
        (row.lat, row.lon, rank, match.label, match.distance_miles)
        for row in matched.collect()
        for rank, match in enumerate(row.nearest)
    ]
    expected = [
        (*point, rank, *match)
        for point in points
        for rank, match in enumerate(rank_labels_by_distance(point, sites)[:k])
    ]
    assert_rows_equal(actual, expected)


def test_returns_all_labels_when_fewer_than_k(spark, either_plans):
    sites = create_literal_table(
        spark, [("A", 1.0, 1.0), ("A", 2.0, 2.0), ("B", 50.0, 50.0)], SITES
    )
    matched = with_nearest_sites(
        create_literal_table(spark, [(0.0, 0.0)] * 2, POINTS), sites, "name", 3
    )
    assert_rows_equal(matched.select("nearest.label"), [(["A", "B"],)] * 2)


def test_returns_no_rows_when_sites_are_empty(spark):
    assert with_nearest_site(
        create_literal_table(spark, [(1.0, 1.0)], POINTS),
        create_literal_table(spark, [], SITES),
        "name",
    ).isEmpty()


def test_slack_bounds_approximation_error(spark):
    rng = random.Random(3)
    points = [(rng.gauss(34, 0.01), rng.gauss(-137, 0.01)) for _ in range(2000)]
    sites = [(f"S{index}", *coords) for index, coords in enumerate(points[:40])]
    matched = with_nearest_site(
        create_literal_table(spark, points, POINTS),
        create_literal_table(spark, sites, SITES),
        "name",
        slack_miles=0.1,
    )
    distance_errors = [
        row.distance_miles - rank_labels_by_distance(row[:2], sites)[0][1]
        for row in matched.collect()
    ]
    assert len(distance_errors) == len(points) and 0 < max(distance_errors) <= 0.1


def test_slack_reduces_points_needing_tree_traversal(spark, monkeypatch):
    rng = random.Random(3)
    traversal_counts = []
    original_walk_down = site_search._walk_down
    points = [(rng.gauss(34, 0.02), rng.gauss(-137, 0.02)) for _ in range(300)]
    sites = [(f"S{index}", *coords) for index, coords in enumerate(points[:40])]
    monkeypatch.setattr(
        site_search,
        "_walk_down",
        lambda *args: traversal_counts.append(args[0].count())
        or original_walk_down(*args),
    )
    for slack in (0.0, 0.3):
        matched = find_nearest_by_search(
            create_literal_table(spark, points, POINTS),
            create_literal_table(spark, sites, SITES).withColumnRenamed(
                "name", "label"
            ),
            slack_miles=slack,
        )
        distance_errors = [
            row.nearest[0].distance_miles
            - rank_labels_by_distance(row[:2], sites)[0][1]
            for row in matched.collect()
        ]
        assert (
            len(distance_errors) == len(points) and max(distance_errors) <= slack + 1e-9
        )
    assert sum(traversal_counts[1:]) < traversal_counts[0]


def test_small_site_table_is_broadcast_without_shuffle(spark, capsys):
    points = spark.range(10).selectExpr("double(id) AS lat", "double(id) AS lon")
    plan = get_physical_plan(
        with_nearest_site(
            points, create_literal_table(spark, [("A", 1.0, 1.0)], SITES), "name"
        ),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_search_near_and_far_from_dense_site_cluster(spark):
    rng = random.Random(4)
    cluster = [(rng.gauss(34, 1e-5), rng.gauss(-137, 1e-5)) for _ in range(600)]
    sites = [
        (label, *coords)
        for label, coords in enumerate(
            cluster + generate_random_points(5, 600) + [(34.01, -137.0)] * 600
        )
    ]
    points = generate_random_points(6, 150) + [
        (lat + 1e-6, lon) for lat, lon in cluster[:30]
    ]
    actual = find_nearest_by_search(
        create_literal_table(spark, points, POINTS),
        create_literal_table(
            spark, sites, "label bigint, site_lat double, site_lon double"
        ),
    )
    expected = [
        (*point, rank_labels_by_distance(point, sites)[0][0]) for point in points
    ]
    assert_rows_equal(actual.selectExpr("lat", "lon", "nearest[0].label"), expected)


def test_grid_cell_diameter_is_bounded(spark):
    cells = create_literal_table(
        spark, generate_random_points(7, 3000), POINTS
    ).groupBy(CellGrid(1.0).cell_of("lat", "lon"))
    groups = [
        row[1] for row in cells.agg(F.collect_list(F.array("lat", "lon"))).collect()
    ]
    assert (
        1.0
        < max(miles(*a, *b) for group in groups for a in group for b in group)
        <= 2**0.5
    )


@pytest.mark.parametrize("radius", [0.8, 3000])
def test_distance_join_matches_brute_force(spark, radius):
    points = generate_random_points(8, 300)
    sites = [
        (f"S{index}", *coords)
        for index, coords in enumerate(generate_random_points(9, 100))
    ]
    actual = join_within_distance(
        create_literal_table(spark, points, POINTS),
        create_literal_table(spark, sites, SITES),
        radius,
    )
    expected = [
        (*point, name)
        for point in points
        for name, *coords in sites
        if miles(*point, *coords) <= radius
    ]
    assert_rows_equal(actual.select("lat", "lon", "name"), expected)


def test_dense_group_proximity_is_exact_at_radius_boundary(spark):
    rng = random.Random(10)
    sites = [
        (0, rng.randrange(3), rng.gauss(34, 1e-4), rng.gauss(-137, 1e-4))
        for _ in range(900)
    ]
    sites += [(1, 0, 34.004, -137.0)]
    points = [
        (rng.randrange(3), rng.randrange(3), rng.gauss(34.0039, 1e-4), -137.0)
        for _ in range(600)
    ]
    stored_sites = store(
        create_literal_table(
            spark, sites, "team int, grade int, site_lat double, site_lon double"
        )
    )
    groups = SiteGroups(stored_sites, ["team"])
    points_df = create_literal_table(spark, points, f"team int, least int, {POINTS}")
    actual = groups.reached_by(points_df, 0.25, F.expr("grade >= least"))
    expected = [
        (team, min_grade, *coords)
        for team, min_grade, *coords in points
        if any(
            site[0] == team
            and site[1] >= min_grade
            and miles(*coords, *site[2:]) <= 0.25
            for site in sites
        )
    ]
    assert groups.crowded
    assert_rows_equal(actual.distinct(), expected)


@pytest.mark.parametrize("few_points", [False, True])
def test_point_in_polygon_join_handles_mixed_polygon_sizes(spark, few_points):
    rng = random.Random(11)
    sides = (0.01, 0.25, 1, 80) * 10
    boxes = [
        (round(rng.uniform(-1, 1), 2), round(rng.uniform(-1, 1), 2), side)
        for side in sides
    ]
    points = sorted(
        {
            (round(rng.uniform(-1, 2), 2), round(rng.uniform(-1, 2), 2))
            for _ in range(400)
        }
    )
    polygons_df = rows.blocks(
        spark, [{"polygons": [[square(*box)]]} for box in boxes]
    ).select("feature_id", "polygons")
    expected = [
        (lat, lon, feature_id)
        for lat, lon in points
        for feature_id, (west, south, side) in enumerate(boxes, 1)
        if west <= lon <= round(west + side, 6)
        and south <= lat <= round(south + side, 6)
    ]
    assert_rows_equal(
        join_points_to_polygons(
            create_literal_table(spark, points, POINTS),
            polygons_df,
            few_points=few_points,
        ),
        expected,
    )


def test_point_in_polygon_join_includes_edges_and_excludes_holes(spark):
    rings = [
        [[0.0, 0.0], [0.9, 0.0], [0.9, 0.9], [0.3, 0.9]],
        square(0.5, 0.2, 0.2),
        square(0.75, 0.25, 0.1),
    ]
    inside = [(0.4, 0.4), (0.1, 0.3), (0.9, 0.9), (0.5, 0.3), (0.72, 0.3)]
    outside = [(0.6, 0.3), (0.8, 0.3), (0.1, 0.300001), (1.0, 0.9), (-1.0, 0.0)]
    points = create_literal_table(spark, inside + outside, "lon double, lat double")
    assert_rows_equal(
        join_points_to_polygons(
            points, rows.blocks(spark, [{"polygons": [rings]}]).select("polygons")
        ),
        inside,
    )
