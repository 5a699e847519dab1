"""Test the analyses on small inputs with hand-computed results, mostly covering boundary conditions."""

import math
from datetime import date, datetime, timedelta

import pytest

from blotter.jobs.analyses import ANALYSES
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables
from tests.rows import square

MORNING = "Πρωί"
AFTERNOON = "Απόγευμα"
NIGHT = "Νύχτα"
# Miles per degree of latitude. Most test points share a meridian, so distances are multiples of this value.
MILES_PER_DEGREE = 3958.8 * math.pi / 180


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes recent incidents and any other input tables, then returns an analysis runner."""

    def write_inputs(recent_incidents=(), **other_tables):
        data_dir = write_tables(
            tmp_path, {"crime_recent": list(recent_incidents), **other_tables}
        )
        return lambda name: ANALYSES[name](spark, data_dir)

    return write_inputs


def repeat_row(count, **values):
    return [
        {name: None if value is None else str(value) for name, value in values.items()}
    ] * count


def make_rows_at_latitude(lat, count=1, **values):
    return repeat_row(count, lat=lat, lon=0.5, **values)


def make_station_rows(*stations):
    return [{"division": name, "y": str(lat), "x": "0.5"} for name, lat in stations]


def block(feature_id, **properties):
    """Build a one-degree square census block whose southern edge is at latitude ``feature_id``."""
    geometry = {"type": "MultiPolygon", "coordinates": [[square(0, feature_id)]]}
    return {"feature_id": feature_id, "properties": properties, "geometry": geometry}


def make_income_rows(*pairs):
    return [
        {"zip_code": zip_code, "estimated_median_income": income}
        for zip_code, income in pairs
    ]


def test_csv_parsing_and_header_drift(given):
    files = {
        "a": ["﻿DR_NO,lat", '"1,""x""",5', "2", "3,4,5", '4,5"', "", ", 7"],
        "b": ["LAT,DR_NO", "8,9"],
        "c": ['"DR_NO', "1"],
    }
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    columns = ("line_id", "file_name", "line_no", "line_text")
    run = given(
        crime_csv_lines=[
            dict(zip(columns, (n, *line), strict=True))
            for n, line in enumerate(numbered_lines)
        ]
    )
    valid_rows = [(1, "ok", '1,"x"', "5"), (6, "ok", None, " 7"), (8, "ok", "9", "8")]
    malformed_rows = [
        (2, "short", "2", None),
        (3, "long", "3", "4"),
        (4, "broken", None, None),
        (10, "broken", None, None),
    ]
    assert_rows_equal(
        run("crime_csv_parse").select("line_id", "shape", "dr_no", "lat"),
        valid_rows + malformed_rows,
    )
    assert_rows_equal(
        run("crime_csv_header_drift"),
        [("DR_NO", 2, 0, 0), ("lat", 1, 1, 1), ("LAT", 1, 1, 5)],
    )


def test_normalizes_date_formats(given):
    expected = [
        (" 2020-02-29T23:59:59.9 ", "iso", datetime(2020, 2, 29, 23, 59, 59)),
        ("03/27/2021 12:00:00 AM", "slash", datetime(2021, 3, 27)),
        ("2021 mar 27 12:05:00 pm", "named", datetime(2021, 3, 27, 12, 5)),
        ("2021-02-29", "unreadable", None),
        ("3/27/2021 04:05:00 PM", "unreadable", None),
        (" ", "missing", None),
    ]
    run = given({"date_occ": row[0]} for row in expected)
    assert_rows_equal(run("incident_dates_normalize").drop("dr_no"), expected)


def test_column_profile_and_drop_audit(given):
    run = given(
        {"time_occ": text} for text in ("459", "459", "460", "460", " ", None, "12:30")
    )
    profile = run("crime_column_profile").filter(
        "source = 'crime_recent' AND column_name IN ('time_occ', 'lat')"
    )
    assert_rows_equal(
        profile.drop("source"),
        [("time_occ", 7, 1, 1, 4, 5, "459", 2), ("lat", 7, 7, 0, 0, None, None, 0)],
    )
    street_share_audit = [
        ("street_share", *pair)
        for pair in dict(kept=2, no_period=2, missing=2, unreadable=1).items()
    ]
    other_audits = [("top_months", "missing", 7), ("nearest_station", "missing", 7)]
    assert_rows_equal(
        run("report_drop_audit").drop("source"), street_share_audit + other_audits
    )


def test_detects_duplicate_incident_ids(given):
    recent_incidents = (
        repeat_row(2, dr_no=1)
        + repeat_row(1, dr_no=2, time_occ="", lat="1.0")
        + repeat_row(1, dr_no=3)
        + repeat_row(2, dr_no=None)
    )
    run = given(recent_incidents, crime_archive=repeat_row(1, dr_no=2, lat="1"))
    assert_rows_equal(
        run("repeated_incident_ids"),
        [("1", 0, 2, 1, ""), ("2", 1, 1, 2, "time_occ,lat")],
    )


def test_detects_duplicate_reports_within_30_minutes(given):
    times_by_id = {"1": 945, "2": 1015, "3": 1045, "4": 1116}
    run = given(
        make_rows_at_latitude(
            1, dr_no=n, time_occ=hhmm, crm_cd=1, date_occ="2020-01-01"
        )[0]
        for n, hhmm in times_by_id.items()
    )
    assert_rows_equal(run("double_entered_reports"), [("2", "1"), ("3", "2")])


def test_zip_reconciliation_reports_missing_data_reasons(given):
    blocks = [
        block(n, zcta20=zip_code, pop20=population)
        for n, (zip_code, population) in enumerate(zip("12234", (5, 3, -3, 5, 5)))
    ]
    incomes = make_income_rows(
        ("ZIP 1", "$9"), ("1", "-"), ("2", "1"), ("3", "-"), ("5", "1")
    )
    run = given(census_blocks=blocks, zip_income=incomes)
    incomplete_zips = [
        ("3", 1, 1, 5, "no_amount"),
        ("4", 1, 0, 5, "no_income"),
        ("5", 0, 1, None, "no_census"),
    ]
    assert_rows_equal(
        run("zip_coverage_reconcile"),
        [("1", 1, 2, 5, "ok"), ("2", 2, 1, 0, "no_population"), *incomplete_zips],
    )


def test_coordinate_imputation_and_fault_impact(given):
    valid_rows = (
        make_rows_at_latitude(2, 2, address="1 ELM")
        + make_rows_at_latitude(1, address=" 1  elm")
        + make_rows_at_latitude("1.00", address="1 Elm")
    )
    invalid_rows = (
        repeat_row(1, dr_no=1, lat=0, lon=0, address="1 elm")
        + make_rows_at_latitude(179, dr_no=2)
        + repeat_row(1, dr_no=3, lat=361, lon=0.5)
    )
    run = given(valid_rows + invalid_rows, police_stations=make_station_rows(("A", 0)))
    unmatched_rows = [(dr_no, None, None, None, 0) for dr_no in "23"]
    assert_rows_equal(
        run("missing_coordinates_fill"), [("1", "1 ELM", 1.0, 0.5, 2), *unmatched_rows]
    )
    fault_stats = [
        ("usable", 4, 1.5),
        ("zero", 1, 0.5),
        ("swapped", 1, 179),
        ("out_of_range", 1, 1),
    ]
    assert_rows_equal(
        run("coordinate_fault_impact"),
        [
            ("A", category, n, degrees * MILES_PER_DEGREE)
            for category, n, degrees in fault_stats
        ],
    )


def test_top_five_premises_by_period(given):
    run = given({"time_occ": "500", "premis_desc": name} for name in [*"zzaBcde", None])
    tied_rows = [(MORNING, rank, name, 1, 12.5) for rank, name in enumerate("Bacd", 2)]
    assert_rows_equal(
        run("top_premises_by_period"), [(MORNING, 1, "z", 2, 25.0), *tied_rows]
    )


def test_subtotals_and_weekday_hour_profile(given):
    sunday = repeat_row(
        1, area_name="A", date_occ="2023-12-31", time_occ=2359, premis_desc="STREET"
    )
    monday = repeat_row(3, area_name="A", date_occ="2024-01-01 09:00:00", time_occ=0)
    run = given(sunday + monday + repeat_row(1, date_occ="2024-01-01", time_occ=1200))
    totals = (
        run("street_share_subtotals").filter("total_level IN (3, 5, 7)").drop("period")
    )
    by_year = [(3, 2023, None, 1, 1, 100.0), (3, 2024, None, 4, 0, 0.0)]
    by_area = [(5, None, "A", 4, 1, 25.0), (5, None, None, 1, 0, 0.0)]
    assert_rows_equal(totals, [*by_year, *by_area, (7, None, None, 5, 1, 20.0)])
    hourly_rows = run("weekday_hour_profile").collect()
    assert len(hourly_rows) == 168
    assert_rows_equal(
        (row for row in hourly_rows if row.total_crimes),
        [("A", 7, 23, 1, 1, 0.25), ("A", 1, 0, 3, 0, 0.75)],
    )


def test_monthly_trend_uses_12_month_rolling_window(given):
    counts_by_date = {"2020-01-01": 2, "2021-01-31": 3, "2021-02-01": 1}
    run = given(
        row
        for day, count in counts_by_date.items()
        for row in repeat_row(count, area_name="A", date_occ=day)
    )
    first_year = [
        ("A", 2020, month, 2 * (month == 1), 2, None, None) for month in range(1, 13)
    ]
    assert_rows_equal(
        run("area_monthly_trend"),
        [*first_year, ("A", 2021, 1, 3, 3, 2, 50.0), ("A", 2021, 2, 1, 4, 0, None)],
    )


def test_spike_must_exceed_three_standard_deviations(given):
    def make_daily_incidents(district, daily_counts):
        days = (
            date(2020, 1, 1) + timedelta(offset)
            for offset, count in enumerate(daily_counts)
            for _ in range(count)
        )
        return [{"rpt_dist_no": district, "date_occ": str(day)} for day in days]

    run = given(
        make_daily_incidents("at", [1, 3] * 14 + [5])
        + make_daily_incidents("above", [1, 3] * 14 + [6])
        + make_daily_incidents("few", [4])
    )
    assert_rows_equal(
        run("district_daily_spikes"), [("above", date(2020, 1, 29), 6, 2.0, 1.0)]
    )


def test_delay_percentiles_are_not_interpolated(given):
    day = date(2020, 1, 25)
    run = given(
        {"date_occ": str(day), "date_rptd": str(day + timedelta(delay))}
        for delay in range(-1, 10)
    )
    assert_rows_equal(run("report_delay_percentiles"), [(2020, None, 10, 4, 8, 9, 3)])


def test_14_day_gap_does_not_split_episode(given):
    days = ("2020-01-01", "2020-01-15", "2020-01-15", "2020-01-30", "2020-01-31")
    incidents = [
        {"address": "1 elm", "date_occ": day, "area_name": "A"} for day in days
    ]
    run = given(
        incidents
        + repeat_row(3, address="2 ELM", area_name="A")
        + repeat_row(2, address="3 ELM", area_name="A")
    )
    assert_rows_equal(
        run("repeat_address_episodes"),
        [("1 ELM", date(2020, 1, 1), date(2020, 1, 15), 3, 2)],
    )
    assert_rows_equal(run("address_concentration"), [("A", 10, 3, 1, 0.2)])


def test_near_repeats_occur_within_14_days_and_a_quarter_mile(given):
    later_events = {
        "same day": (1, 1),
        "day 14": (1, 15),
        "day 15": (1, 16),
        "near": (1.0036, 2),
        "far": (1.0037, 2),
    }
    events = [
        (code, *event)
        for code, later_event in later_events.items()
        for event in ((1, 1), later_event)
    ]
    run = given(
        make_rows_at_latitude(lat, crm_cd=code, date_occ=date(2020, 1, day))[0]
        for code, lat, day in events
    )
    expected_counts = {"day 14": (1, 1), "near": (1, 0)}
    assert_rows_equal(
        run("near_repeat_incidents"),
        [(2020, code, 2, *expected_counts.get(code, (0, 0))) for code in later_events],
    )


def test_itemset_at_minimum_support_is_frequent(given):
    run = given(
        {"mocodes": codes}
        for codes in ["x"] * 397 + [" b  a b", "a b c", "d"] + [" "] * 9
    )
    min_support_itemsets = [
        ("a", 1, 2, 0.005),
        ("b", 1, 2, 0.005),
        ("a b", 2, 2, 0.005),
    ]
    assert_rows_equal(
        run("frequent_method_sets"), [("x", 1, 397, 0.9925), *min_support_itemsets]
    )


def test_hotspot_scores(given):
    run = given(
        make_rows_at_latitude(1, 3)
        + make_rows_at_latitude(1.005, 3)
        + make_rows_at_latitude(2)
        + make_rows_at_latitude(3)
    )
    adjacent_cells = [(cell, 100, 3, 2, 6, math.sqrt(3)) for cell in (200, 201)]
    assert_rows_equal(
        run("grid_hotspot_scores"),
        [*adjacent_cells, (400, 100, 1, 1, 1, -1.0), (600, 100, 1, 1, 1, -1.0)],
    )


def test_density_surface_and_tile_counts_for_single_location(given):
    run = given(
        make_rows_at_latitude(0, date_occ="2020-01-01", premis_desc="STREET")
        + make_rows_at_latitude(0, date_occ="2020-01-01")
    )
    surface = run("incident_density_surface").collect()
    neighbor_density = 24 / math.pi * (1 - 4 * (MILES_PER_DEGREE / 200) ** 2) ** 2
    assert len(surface) == 9
    center_column = [
        (-1, 100, 2, neighbor_density),
        (0, 100, 2, 24 / math.pi),
        (1, 100, 2, neighbor_density),
    ]
    assert_rows_equal((row for row in surface if row.node_x == 100), center_column)
    tile_columns = (128, 256, 513, 1026, 2053, 4107, 8214, 16429, 32859)
    assert_rows_equal(
        run("map_tile_counts"),
        [
            (zoom, x, 2 ** (zoom - 1), 2020, 2, 1)
            for zoom, x in enumerate(tile_columns, 8)
        ],
    )


def test_core_point_requires_at_least_100_nearby_incidents(given):
    run = given(
        make_rows_at_latitude(1, 98)
        + make_rows_at_latitude(1.001)
        + make_rows_at_latitude(1.002)
        + make_rows_at_latitude(2, 99)
    )
    cluster = [
        (1.0, 98, "border", 1.001),
        (1.001, 1, "core", 1.001),
        (1.002, 1, "border", 1.001),
    ]
    assert_rows_equal(
        run("hotspot_density_clusters").drop("lon", "cluster_lon"),
        [*cluster, (2.0, 99, "noise", None)],
    )


def test_incomes_and_incidents_by_zip(given):
    census_rows = [
        ("1", 10, 2),
        ("2", 10, 4),
        ("3", 10, -1),
        ("4", 20, 9),
        ("5", -5, 0),
    ]
    run = given(
        make_rows_at_latitude(1.5, 2, date_occ="2020-01-01", premis_desc="STREET")
        + make_rows_at_latitude(3.5, date_occ="2020-01-01")
        + make_rows_at_latitude(50),
        census_blocks=[
            block(
                int(zip_code),
                zcta20=zip_code,
                pop20=population,
                housing20=housing_units,
                comm="C",
            )
            for zip_code, population, housing_units in census_rows
        ],
        zip_income=make_income_rows(
            ("1", "50"), ("1", "$150"), ("2", "200"), ("3", "300")
        ),
    )
    zip_rates = [
        ("1", 10, 2, 100.0, 200.0),
        ("2", 10, 0, 200.0, 0.0),
        ("3", 10, 1, 300.0, 100.0),
    ]
    assert_rows_equal(
        run("zip_crime_rates"),
        [*zip_rates, ("4", 20, 0, None, 0.0), ("5", 0, 0, None, None)],
    )
    assert_rows_equal(run("income_crime_correlation"), [(2020, 3, -0.5)])
    deciles = [(1, 1, 10, 2, 2, 200.0), (4, 1, 10, 0, 0, 0.0), (7, 1, 10, 1, 0, 100.0)]
    assert_rows_equal(run("income_decile_crime_rates"), deciles)
    assert_rows_equal(
        run("community_income_per_resident"), [(None, "C", 5, 50, 30, 1000 / 30)]
    )


def test_boundary_point_is_assigned_to_lowest_block_id(given):
    run = given(
        make_rows_at_latitude(2)
        + make_rows_at_latitude(2.75, 2)
        + make_rows_at_latitude(9),
        census_blocks=[block(2, zcta20="b"), block(1, zcta20="a")],
    )
    assignments = run("incident_census_block").select("lat", "feature_id", "zip_code")
    assert_rows_equal(
        assignments, [(2.0, 1, "a"), (2.75, 2, "b"), (2.75, 2, "b"), (9.0, None, None)]
    )
    nearest = run("location_nearest_block").filter("lat > 2").drop("lon")
    assert_rows_equal(
        nearest,
        [(2.75, 2, 2, MILES_PER_DEGREE / 4), (9.0, 1, 2, 6.5 * MILES_PER_DEGREE)],
    )


def test_high_crime_block_requires_at_least_30_incidents(given):
    blocks = [block(n, pop20=n) for n in range(5)]
    run = given(
        make_rows_at_latitude(1.5, 30)
        + make_rows_at_latitude(2.5, 31)
        + make_rows_at_latitude(3.5, 29)
        + make_rows_at_latitude(4.5, 30),
        census_blocks=blocks,
    )
    assert_rows_equal(run("high_crime_block_regions"), [(1, 2, 61, 3), (4, 1, 30, 4)])


@pytest.fixture
def three_divisions(given):
    """Return an analysis runner with stations at latitudes 1 and 2 (A), 5 (B) and 20 (C), and incidents at 3 and 4."""
    south_incidents = make_rows_at_latitude(
        3, 2, area_name="B", time_occ=1159, date_occ="2020-01-01", premis_desc="STREET"
    )
    north_incidents = [
        make_rows_at_latitude(
            4, area_name="X", time_occ=2100, date_occ=date(2020, month, 1)
        )[0]
        for month in (1, 2, 3, 4)
    ]
    stations = make_station_rows(("A", 1), ("A", 2), ("B", 5), ("C", 20))
    return given(
        south_incidents + north_incidents,
        police_stations=stations,
        census_blocks=[block(1, pop20=8), block(4, pop20=-1)],
    )


def test_station_catchment_metrics(three_divisions):
    populations = [("A", 2, 1, 8, 250.0), ("B", 4, 1, 0, None), ("C", 0, 0, 0, None)]
    assert_rows_equal(three_divisions("station_catchment_population"), populations)
    shares = [("A", MORNING, 2, 2, 100.0), ("B", NIGHT, 4, 0, 0.0)]
    assert_rows_equal(three_divisions("station_street_share_by_period"), shares)
    tied_rows = [
        ("B", 2020, month, 1, MILES_PER_DEGREE, 5 - month) for month in (4, 3, 2)
    ]
    assert_rows_equal(
        three_divisions("station_top_months"),
        [("A", 2020, 1, 2, MILES_PER_DEGREE, 1), *tied_rows],
    )


def test_nearest_divisions_and_closure_impact(three_divisions):
    booked_vs_nearest = [
        ("B", "A", 2, MILES_PER_DEGREE, 2 * MILES_PER_DEGREE),
        ("X", "B", 4, MILES_PER_DEGREE, None),
    ]
    assert_rows_equal(
        three_divisions("booked_versus_nearest_division"), booked_vs_nearest
    )
    ranked = (
        three_divisions("location_three_nearest_divisions")
        .filter("lat = 3")
        .drop("lat", "lon")
    )
    assert_rows_equal(
        ranked,
        [
            (1, "A", MILES_PER_DEGREE, 2),
            (2, "B", 2 * MILES_PER_DEGREE, 2),
            (3, "C", 17 * MILES_PER_DEGREE, 2),
        ],
    )
    distances = (MILES_PER_DEGREE, 2 * MILES_PER_DEGREE, 2 * MILES_PER_DEGREE)
    assert_rows_equal(
        three_divisions("station_closure_impact"),
        [("A", "B", 2, *distances), ("B", "A", 4, *distances)],
    )


def test_counts_incidents_within_each_radius(given):
    run = given(
        make_rows_at_latitude(1.0144) + make_rows_at_latitude(1.0145, 2),
        police_stations=make_station_rows(("A", 1), ("A", 0.999), ("B", 1.08)),
    )
    division_a_counts = [("A", 1, 1, 1), ("A", 2, 3, 3), ("A", 5, 3, 0)]
    assert_rows_equal(
        run("station_radius_counts"),
        [*division_a_counts, ("B", 1, 0, 0), ("B", 2, 0, 0), ("B", 5, 3, 0)],
    )


def test_service_area_is_limited_to_20_hops(given):
    run = given(
        census_blocks=[block(n) for n in range(24)],
        police_stations=make_station_rows(("B", 0.5), ("A", 2.5)),
    )
    reachable_blocks = [(n, abs(n - 2), "A") for n in range(1, 23)]
    assert_rows_equal(
        run("station_overland_service_areas"),
        [(0, 0, "B"), *reachable_blocks, (23, None, None)],
    )


def test_stations_relocate_to_incident_centroids(given):
    run = given(
        make_rows_at_latitude(1) + make_rows_at_latitude(3) + make_rows_at_latitude(10),
        police_stations=make_station_rows(("A", 1), ("B", 4), ("B", 60), ("C", 50)),
    )
    expected = [
        ("A", 2.0, 0.5, 2, MILES_PER_DEGREE),
        ("B", 10.0, 0.5, 1, 0.0),
        ("C", 50.0, 0.5, 0, None),
    ]
    assert_rows_equal(run("station_relocation_rounds"), expected)


def test_preview_returns_20_rows_with_total_count(given):
    incomes = make_income_rows(
        ("10", "-"), ("10", "1"), *(("9", str(8 * n)) for n in range(20))
    )
    run = given(
        census_blocks=[block(1, zcta20="9", pop20=8), block(2, zcta20="10", pop20=8)],
        zip_income=incomes,
    )
    remaining_rows = [(n + 3, "9", 8, 8.0 * n, float(n), 22) for n in range(18)]
    assert_rows_equal(
        run("zip_income_preview"),
        [(1, "10", 8, 1.0, 0.13, 22), (2, "10", 8, None, None, 22), *remaining_rows],
    )
