"""Compare running calculations, connected components, label propagation, medians and k-means with brute force."""

import heapq
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.operators.kmeans import with_clusters
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.ordered import OrderedGroups, with_row_index
from blotter.operators.ranking import top_n_per_group
from blotter.operators.repeats import find_duplicate_candidates
from blotter.operators.spread import propagate_labels
from blotter.operators.territories import assign_territories
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.rows import miles, get_physical_plan


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df, capsys)
    assert_rows_equal(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_running_values_carry_across_partitions(spark, either_plans, many_slices):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 40 + [f"k{number}" for number in range(50)]
    records = [
        (rng.choice(keys), position, position if rng.random() < 0.02 else None)
        for position in range(600)
    ]
    groups = OrderedGroups.of(
        create_literal_table(spark, records, "key string, place int, value int"),
        ["key"],
        ["place"],
    )
    value = F.col("value")
    actual = (
        groups.with_previous("previous", value)
        .with_next("next", value)
        .with_sum_before("total", value)
        .frame
    )

    def build_expected_row(key, position, value):
        values = [
            row_value
            for row_key, _, row_value in records
            if row_key == key and row_value is not None
        ]
        preceding = [v for v in values if v < position]
        following = [v for v in values if v > position]
        return (
            key,
            position,
            value,
            max(preceding, default=None),
            min(following, default=None),
            sum(preceding),
        )

    assert_rows_equal(actual, itertools.starmap(build_expected_row, records))


def test_row_index_avoids_single_partition_shuffle(spark, many_slices, capsys):
    indexed_df = with_row_index(
        spark.range(1000).selectExpr("id * 37 % 1000 AS value"), ["value"], "position"
    )
    assert "SinglePartition" not in get_physical_plan(indexed_df, capsys)
    assert_rows_equal(indexed_df, [(value, value) for value in range(1000)])


def test_connected_components_of_chain_star_and_isolated_nodes(spark, either_plans):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 403)
    chain = nodes[:250]
    star = nodes[250:400]
    isolated = nodes[400:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *zip(isolated, isolated, strict=True),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, *([node] for node in isolated))
        for node in component
    ]
    assert_rows_equal(
        connected_components(
            create_literal_table(spark, edges * 2, "a bigint, b bigint")
        ),
        expected,
    )


def test_label_propagation_follows_shortest_paths(spark, either_plans):
    rng = random.Random(3)
    edges = [
        (node, (node + rng.randrange(-6, 7)) % 200, rng.choice([1, 2]))
        for node in list(range(200)) * 2
    ]
    seeds = [(0, "b"), (0, "a"), (9, "c"), (100, "d"), (999, "alone")]
    expected = {}
    heap = sorted((0, label, node) for node, label in seeds)
    while heap:
        cost, label, node = heapq.heappop(heap)
        if node not in expected and cost <= 9:
            expected[node] = cost, label
            for _, neighbour, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(heap, (cost + weight, label, neighbour))
    graph = create_literal_table(spark, edges, "node int, neighbour int, step int")
    actual = propagate_labels(
        graph, create_literal_table(spark, seeds, "node int, label string"), max_cost=9
    )
    assert_rows_equal(actual, [(node, *value) for node, value in expected.items()])


def find_min_mean_distance_miles(points):
    """Return the weighted mean distance function and the minimum found by pattern search from the first 12 points."""

    def mean_distance(lat, lon):
        return sum(
            weight * miles(lat, lon, *coords) for *coords, weight in points
        ) / sum(point[2] for point in points)

    def run_pattern_search(lat, lon):
        step = 8.0
        while step > 1e-7:
            candidates = [
                (lat + dy * step, lon + dx * step)
                for dy in (0, -1, 1)
                for dx in (0, -1, 1)
            ]
            best = min(candidates, key=lambda coords: round(mean_distance(*coords), 9))
            step, (lat, lon) = step / 2 if best == (lat, lon) else step, best
        return mean_distance(lat, lon)

    return mean_distance, min(run_pattern_search(*point[:2]) for point in points[:12])


def test_geometric_median_edge_cases(spark):
    rng = random.Random(4)
    cluster = [
        (rng.gauss(34, 0.05), rng.gauss(-137, 0.05), rng.randint(1, 5))
        for _ in range(15)
    ]
    groups = {
        "town": cluster,
        "one point": [(34.0, -137.0, 3)],
        "almost even pair": [(34.0, -137.0, 500), (35.0, -137.0, 503)],
        "line": [(34 + step**2 / 100, -137.0, 10 + step) for step in range(9)],
        "heavy address": [*cluster, (34.2, -137.1, 44)],
        "strays": [*cluster, (34.0, 0.0, 2), (0.0, -137.0, 3)],
        "date line": [(10.0, 179.9, 1), (10.1, -179.9, 1), (9.9, -179.95, 1)],
        "pole": [(89.9, float(lon), 1) for lon in (-170, -40, 20, 100)],
        "antipodes": [(0.0, 90.0, 1), (0.0, -90.0, 1)],
        "globe": [(rng.uniform(-80, 80), rng.uniform(-180, 180), 1) for _ in range(9)],
    }
    records = [(name, *point) for name, points in groups.items() for point in points]
    points_df = create_literal_table(
        spark, records, "name string, lat double, lon double, weight bigint"
    )
    medians = compute_geometric_medians(points_df, "name")
    for row in medians.collect():
        points = groups.pop(row.name)
        mean_distance, min_mean_distance = find_min_mean_distance_miles(points)
        assert row.weight == sum(point[2] for point in points)
        assert abs(row.site_lat) <= 90 and abs(row.site_lon) <= 180
        assert row.mean_miles == pytest.approx(
            mean_distance(row.site_lat, row.site_lon), abs=1e-8
        )
        assert row.mean_miles <= 1.001 * min_mean_distance + 0.001, row.name
    assert not groups


def sum_squared_errors(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_kmeans_is_near_optimal(spark):
    points = np.random.default_rng(5).random((9, 2))
    min_sse = min(
        sum_squared_errors(points, np.array([0, *labels]))
        for labels in itertools.product(range(3), repeat=8)
    )
    points_df = create_literal_table(spark, points.tolist(), "x double, y double")
    actual = np.array(with_clusters(points_df, ["x", "y"], 3, "n").collect())
    assert set(actual[:, 2]) == {1, 2, 3}
    assert sum_squared_errors(actual[:, :2], actual[:, 2]) <= 1.05 * min_sse


def test_kmeans_assigns_outlier_to_its_own_cluster(spark):
    df = spark.range(20_000).selectExpr("if(id = 777, 1e4, id / 20000) AS x")
    sizes = with_clusters(df, ["x"], 2, "n").groupBy("n").count()
    assert_rows_equal(sizes, [(1, 19_999), (2, 1)])


def test_kmeans_with_fewer_distinct_rows_than_clusters(spark):
    actual = with_clusters(
        create_literal_table(spark, [(1.0,), (1.0,), (2.0,)], "x double"), ["x"], 4, "n"
    )
    assert_rows_equal(actual, [(1.0, 1), (1.0, 1), (2.0, 2)])


def test_duplicate_candidates_include_only_repeated_keys(spark, either_plans):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 300 THEN 0 WHEN id > 897 THEN NULL ELSE id END AS key"
    )
    assert_rows_equal(
        find_duplicate_candidates(df, ["key"]).select("id"),
        [(number,) for number in [*range(300), 898, 899]],
    )


def test_territories_balance_load_with_central_hotspot(spark):
    grid = [
        (11 * y + x, y / 100, x / 100, 100.0 if y == x == 5 else 1.0)
        for y in range(11)
        for x in range(11)
    ]
    places = create_literal_table(
        spark, grid, "place bigint, lat double, lon double, load double"
    )
    edges = [
        *((n, n + 11) for n in range(110)),
        *((n, n + 1) for n in range(121) if n % 11 < 10),
    ]
    owner_rows = [("inner", 0.05, 0.06, 61), ("outer", 0.0, 0.0, 0)]
    owners = create_literal_table(
        spark, owner_rows, "owner string, lat double, lon double, home bigint"
    )
    assignments = assign_territories(
        places, owners, create_literal_table(spark, edges, "a bigint, b bigint")
    )
    loads = assignments.groupBy("owner").agg(F.sum("load"), F.max("load"))
    balanced_load = pytest.approx(110, abs=2)
    assert sorted(map(tuple, loads.collect())) == [
        ("inner", balanced_load, 100.0),
        ("outer", balanced_load, 1.0),
    ]
