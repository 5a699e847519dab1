"""Tests for GeoJSON parsing, ZIP code outlines and patrol districts. The malformed documents are synthetic."""

import json
import random
from collections import ChainMap, defaultdict

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from blotter.census import geojson
from blotter.census.outlines import (
    dissolve_blocks_by_zip,
    write_zip_outlines,
    build_zip_outlines,
)
from blotter.census.shapes import compute_block_adjacency, compute_block_areas
from blotter.domain.blocks import join_points_to_blocks
from blotter.domain.stations import get_division_sites
from blotter.operators.containment import join_points_to_polygons
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import checkpoint
from blotter.sources import tables
from blotter.sources.schemas import DOCUMENT_SCHEMA
from blotter.stations.districts import (
    balanced_patrol_districts,
    assign_patrol_districts,
)
from tests import rows
from tests.comparing import assert_rows_equal
from tests.rows import square


def documents(spark, *feature_properties):
    documents = [
        f'{{"features": [{{"properties": {properties_json}}}]}}'
        for properties_json in feature_properties
    ]
    return create_literal_table(spark, list(enumerate(documents, 1)), DOCUMENT_SCHEMA)


def test_infers_numeric_types_from_json_literals(spark):
    large_integer = "1" + "0" * 45
    json_literals = {
        "a": "-0",
        "b": large_integer,
        "c": large_integer[:21],
        "d": "7.0",
        "e": "7e0",
        "f": f"{large_integer[:21]}.0",
        "g": f'"{large_integer}"',
    }
    properties_json = (
        "{"
        + ", ".join(f'"{name}": {value}' for name, value in json_literals.items())
        + "}"
    )
    types_df = geojson.discover_properties(documents(spark, properties_json)).select(
        "property", "json_type"
    )
    assert_rows_equal(
        types_df,
        zip(json_literals, ["integer"] * 3 + ["decimal"] * 3 + ["string"], strict=True),
    )


def test_skips_invalid_json_and_keeps_last_value_of_duplicate_key(spark):
    documents_df = documents(
        spark,
        '{"POP20": 1, "POP20": 2}',
        '{"POP20": NaN}',
        "{'POP20': 1}",
        '{"POP20": 01}',
    )
    features_df = geojson.features(documents_df)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert_rows_equal(
        geojson.extract_known_properties(features_df).select("file_id", "pop20"),
        [(1, 2)],
    )


def test_flatten_writes_one_column_per_property(spark, tmp_path):
    documents_df = documents(
        spark,
        '{"POP20": 5, "a.b": {"x": [1]}, "file_id": "own"}',
        '{"pop20": "six", "": true, "a.b": null}',
    )
    geojson.flatten_documents(documents_df, str(tmp_path))
    flattened_df = spark.read.parquet(f"{tmp_path}/columns-0")
    assert flattened_df.columns == [
        "file_id",
        "feature_no",
        "_",
        "POP20",
        "a.b",
        "file_id_2",
        "pop20_2",
    ]
    assert_rows_equal(
        flattened_df,
        [
            (1, 1, None, "5", '{"x":[1]}', "own", None),
            (2, 1, "true", None, None, None, "six"),
        ],
    )


def test_flatten_splits_wide_schema_into_column_groups(spark, tmp_path):
    properties = {f"P{index:04}": str(index) for index in range(6_000)}
    documents_df = documents(spark, json.dumps(properties))
    assert geojson.flatten_documents(documents_df, str(tmp_path)).count() == 1
    column_groups = [
        parquet.read_table(group_dir).to_pylist()[0] for group_dir in tmp_path.iterdir()
    ]
    assert len(column_groups) == 6 and ChainMap(*column_groups) == {
        "file_id": 1,
        "feature_no": 1,
        **properties,
    }
    assert geojson.extract_all_properties(geojson.features(documents_df)).first()[
        2:
    ] == tuple(properties.values())


def create_padded_geojson_df(spark, n_features, notes_per_feature):
    """Create a single-document DataFrame, padding features with ``notes_per_feature`` notes of 50,000 characters."""
    notes_expr = (
        f"""repeat('"' || repeat('x', 50000 + int(id)) || '",', {notes_per_feature})"""
    )
    feature_expr = f"""'{{"properties": {{"POP20": 1}}, "notes": [' || {notes_expr} || 'null]}},'"""
    document_expr = f"""'{{"features": [' || repeat({feature_expr}, {n_features}) || '{{}}]}}' AS geojson"""
    return spark.range(1).selectExpr("id AS file_id", document_expr)


def test_parses_all_features_of_document_over_128_mib(spark):
    large_document_df = create_padded_geojson_df(spark, 2_800, 1)
    properties_df = geojson.extract_known_properties(
        geojson.features(large_document_df)
    )
    assert properties_df.selectExpr("count(*)", "sum(pop20)").first() == (2_801, 2_800)
    assert_rows_equal(
        geojson.discover_properties(large_document_df), [("POP20", "integer", 2_800, 1)]
    )


def test_feature_over_128_mib_raises_error(spark):
    with pytest.raises(Exception, match="A feature of document 0 is too large"):
        geojson.features(create_padded_geojson_df(spark, 1, 2_800))


def test_duplicate_blocks_are_adjacent_to_each_other_and_their_neighbours(spark):
    rings = [square(0, 0), square(1, 0), square(0, 0), square(1, 0), square(5, 5)]
    adjacency_df = compute_block_adjacency(
        rows.blocks(spark, [{"polygons": [[ring]]} for ring in rings])
    )
    expected = [(1, 2, 1), (1, 3, 4), (1, 4, 1), (2, 3, 1), (2, 4, 4), (3, 4, 1)]
    assert_rows_equal(
        adjacency_df.select("feature_id", "neighbour_id", "shared_segments"), expected
    )


def test_zip_with_102_400_blocks_dissolves_to_single_ring(spark):
    vertices_expr = ", ".join(
        f"array(id % 320 + {x}D, id div 320 + {y}D)" for x, y in square(0, 0)
    )
    column_exprs = (
        "string(id div 200000) AS zcta20",
        "1L AS pop20",
        f"array(array(array({vertices_expr}))) AS polygons",
    )
    blocks_df = spark.range(320 * 320).selectExpr(*column_exprs)
    (outline,) = build_zip_outlines(blocks_df, rows.incomes(spark, [])).collect()
    ((ring,),) = json.loads(outline.geojson)["geometry"]["coordinates"]
    assert (outline.population, len(ring)) == (102_400, 4 * 320 + 1)


def test_hole_outside_exterior_ring_becomes_separate_polygon(spark):
    (outline,) = dissolve_blocks_by_zip(
        rows.blocks(
            spark, [{"zcta20": "1", "polygons": [[square(0, 0), square(5, 5)]]}]
        )
    ).collect()
    assert sorted((min(ring), max(ring)) for (ring,) in outline.polygons) == [
        ([0, 0], [1, 1]),
        ([5, 5], [6, 6]),
    ]


def test_adjacency_ignores_missing_edge_of_unclosed_ring(spark):
    rings = [square(0, 0), square(1, 0)[:-1], square(2, 0)]
    adjacency_df = compute_block_adjacency(
        rows.blocks(spark, [{"polygons": [[ring]]} for ring in rings])
    )
    assert_rows_equal(
        adjacency_df.select("feature_id", "neighbour_id", "shared_segments"),
        [(2, 3, 1)],
    )


def test_dissolve_removes_shared_edges_and_preserves_holes(spark):
    perimeter_rings = [
        square(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)
    ]
    rings = [*perimeter_rings, perimeter_rings[0], square(3, 3)[::-1]]
    (outline,) = dissolve_blocks_by_zip(
        rows.blocks(spark, [{"zcta20": "1", "polygons": [[ring]]} for ring in rings])
    ).collect()
    (exterior_ring, hole), (corner_ring,) = outline.polygons
    assert (
        len(exterior_ring) == 13
        and hole == square(1, 1)[::-1]
        and corner_ring == square(3, 3)
    )


def test_outlines_cover_exactly_the_union_of_their_blocks(spark):
    rng = random.Random(1)
    zip_by_cell = {
        (x, y): rng.choice(["a", "a", "a", "b", None])
        for x in range(14)
        for y in range(14)
    }
    blocks_df = rows.blocks(
        spark,
        [
            {"zcta20": zip_code, "polygons": [[square(*cell)]]}
            for cell, zip_code in zip_by_cell.items()
        ],
    )
    outlines_df = checkpoint(dissolve_blocks_by_zip(blocks_df))
    centroids_df = create_literal_table(
        spark, [(y + 0.5, x + 0.5) for x, y in zip_by_cell], "lat double, lon double"
    )
    matched_df = join_points_to_polygons(centroids_df, outlines_df)
    assert_rows_equal(
        matched_df,
        [
            (y + 0.5, x + 0.5, zip_code)
            for (x, y), zip_code in zip_by_cell.items()
            if zip_code
        ],
    )
    assert outlines_df.count() == 2
    for ring in (
        ring
        for outline in outlines_df.collect()
        for polygon in outline.polygons
        for ring in polygon
    ):
        assert (
            ring[0] == ring[-1]
            and len({tuple(point) for point in ring}) == len(ring) - 1
        )


def test_writes_geojson_outlines_matching_total_block_area(
    spark, sample_folder, tmp_path
):
    blocks_df = tables.blocks(spark, sample_folder)
    write_zip_outlines(blocks_df, tables.incomes(spark, sample_folder), str(tmp_path))
    features = [
        feature
        for file in tmp_path.glob("part-*")
        for feature in json.loads(file.read_text())["features"]
    ]
    distinct_blocks_df = blocks_df.dropna(subset="zcta20").dropDuplicates(
        ["zcta20", "polygons"]
    )
    expected_df = (
        compute_block_areas(
            distinct_blocks_df.withColumn("feature_id", F.col("zcta20"))
        )
        .groupBy("feature_id")
        .sum("square_miles")
    )
    area_by_zip = {
        feature["properties"]["zip_code"]: feature["properties"]["square_miles"]
        for feature in features
    }
    assert area_by_zip == pytest.approx(dict(expected_df.collect()), rel=2e-3)
    assert any(feature["properties"]["income_per_resident"] for feature in features)


def assert_contiguous(assignments, blocks_df):
    neighbours = defaultdict(set)
    for a, b in (
        compute_block_adjacency(blocks_df)
        .select("feature_id", "neighbour_id")
        .collect()
    ):
        neighbours[a].add(b)
        neighbours[b].add(a)
    for division in {row.division for row in assignments}:
        unvisited = {
            row.feature_id
            for row in assignments
            if row.division == division and row.is_attached
        }
        frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour_id
                for block_id in frontier
                for neighbour_id in neighbours[block_id]
            }
            & unvisited
        ):
            unvisited -= frontier
        assert not unvisited, division


def build_and_check_inlet_districts(spark, sites):
    """Assert that districts are contiguous, balanced and contain their stations, then return each one's attached cells."""
    cells = [(x, y) for x in range(16) for y in range(16) if not (x == 6 and y < 6)] + [
        (18, 3)
    ]
    blocks_df = rows.blocks(
        spark,
        [{"polygons": [[square(10 + x / 100, 1 + y / 100, 0.01)]]} for x, y in cells]
        + [{}],
    )
    incident_locations = [
        {"lat": 1.005 + y / 100, "lon": 10.005 + x / 100}
        for x, y in cells
        for _ in range(1 + x // 6)
    ]
    stations_df = rows.stations(spark, [*sites, ("ABROAD", 50, 50), ("LOST", None, 1)])
    result_df = assign_patrol_districts(
        rows.incidents(spark, incident_locations), blocks_df, stations_df
    )
    assignments = result_df.dropna(subset="feature_id").collect()

    unassigned_stations_df = result_df.filter("feature_id IS NULL").select(
        "division", "station_status"
    )
    assert_rows_equal(
        unassigned_stations_df, [("ABROAD", "off the map"), ("LOST", "no position")]
    )
    assert {row.station_status for row in assignments} == {"inside"}
    assert sorted(row.feature_id for row in assignments) == list(
        range(1, len(cells) + 1)
    )
    assert [row.feature_id for row in assignments if not row.is_attached] == [
        len(cells)
    ]
    assert sum(row.crime_count for row in assignments) == len(incident_locations)
    assert all(0.8 < row.load_ratio < 1.2 for row in assignments)
    assert_contiguous(assignments, blocks_df)
    attached_blocks = [row for row in assignments if row.is_attached]
    return [
        [
            cells[row.feature_id - 1]
            for row in attached_blocks
            if row.division == site[0]
        ]
        for site in sites
    ]


def test_clustered_stations_get_balanced_contiguous_districts(spark):
    sites = [
        (f"D{index}", 1.02 + index % 2 / 20, 10.02 + index / 60) for index in range(5)
    ]
    assert all(build_and_check_inlet_districts(spark, sites))


def test_scattered_stations_get_compact_districts(spark):
    station_cells = [(3, 5), (6, 13), (12, 2), (12, 7), (13, 13)]
    sites = [
        (f"D{index}", 1.005 + y / 100, 10.005 + x / 100)
        for index, (x, y) in enumerate(station_cells)
    ]
    for district_cells in build_and_check_inlet_districts(spark, sites):
        xs, ys = zip(*district_cells, strict=True)
        assert len(xs) > 0.4 * (1 + max(max(xs) - min(xs), max(ys) - min(ys))) ** 2


def test_sample_region_districts_are_contiguous_and_balanced(spark, sample_folder):
    assignments = (
        balanced_patrol_districts(spark, sample_folder)
        .dropna(subset="feature_id")
        .collect()
    )
    blocks_df = tables.blocks(spark, sample_folder)
    assert_contiguous(assignments, blocks_df)
    assert all(0.7 < row.load_ratio < 1.4 for row in assignments)

    sites_df = (
        get_division_sites(tables.stations(spark, sample_folder))
        .toDF("division", "lat", "lon")
        .distinct()
    )
    station_blocks = {
        (row.division, row.feature_id)
        for row in join_points_to_blocks(sites_df, blocks_df).collect()
    }
    divisions_containing_station = {
        row.division
        for row in assignments
        if (row.division, row.feature_id) in station_blocks
    }
    assert divisions_containing_station == {
        row.division for row in assignments if row.station_status == "inside"
    }
    assert {row.station_status for row in assignments} <= {
        "inside",
        "shares its block",
        "off the map",
    }
