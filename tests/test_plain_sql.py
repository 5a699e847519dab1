"""Compare each analysis with its reference SQL query."""

import pytest

from blotter.jobs.analyses import ANALYSES
from blotter.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

ANALYSES_WITH_SQL = sorted(
    name for name, analysis in ANALYSES.items() if plain_sql(analysis)
)

# Analyses whose query plans change most when the data is too large to broadcast or has skewed keys.
SIZE_DEPENDENT_ANALYSES = [
    "block_adjacency",
    "booked_versus_nearest_division",
    "crime_csv_parse",
    "double_entered_reports",
    "high_crime_block_regions",
    "hotspot_density_clusters",
    "incident_census_block",
    "incident_nearest_station",
    "incident_status_history",
    "missing_coordinates_fill",
    "near_repeat_incidents",
    "station_overland_service_areas",
]


def assert_analysis_matches_sql(spark, name, folder):
    analysis = ANALYSES[name]
    assert_matches_sql(analysis(spark, folder), plain_sql(analysis), folder)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_folder, name):
    assert_analysis_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_analysis_matches_sql(spark, name, sample_folder)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_ANALYSES)
def test_matches_sql_with_large_data_plans(spark, odd_folder, large_plans, name):
    assert_analysis_matches_sql(spark, name, odd_folder)


@pytest.mark.parametrize("name", sorted(set(ANALYSES) - {"crime_column_profile"}))
def test_empty_tables_return_no_rows(spark, empty_folder, name):
    assert ANALYSES[name](spark, empty_folder).collect() == []


def test_column_profile_includes_all_columns_of_empty_tables(spark, empty_folder):
    profile = ANALYSES["crime_column_profile"](spark, empty_folder).collect()
    assert len(profile) == 17 + 18
    assert {row[2:] for row in profile} == {(0, 0, 0, 0, None, None, 0)}
