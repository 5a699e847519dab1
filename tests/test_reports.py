"""Test the four standard reports against hand-computed results and check their physical plans."""

from pathlib import Path

import pytest

from blotter.plans.joins import JOIN_STRATEGIES
from blotter.reports import nearest_station, street_share, top_months, zip_income
from blotter.sources import tables
from blotter.sources.sinks import Destination
from tests import rows
from tests.comparing import assert_rows_equal
from tests.rows import get_physical_plan

JOIN_OPERATORS = {
    "auto": "BroadcastHashJoin",
    "broadcast": "BroadcastHashJoin",
    "merge": "SortMergeJoin",
    "shuffle_hash": "ShuffledHashJoin",
}


def read_output_lines(output):
    (file,) = Path(output.path).glob("*.csv")
    return file.read_text(encoding="utf-8").splitlines()


@pytest.fixture
def destination(tmp_path):
    return Destination(base=str(tmp_path))


@pytest.fixture
def clocked(spark):
    street_times = ["0845", "1159", "1160", "1659", "2100", "0460", None, "abc", "0"]
    other_premises = {"1200": None, "1700": "PARK", "2059": "street", "0459": "PARK"}
    premises_by_time = dict.fromkeys(street_times, "STREET") | other_premises
    return rows.incidents(
        spark,
        [
            {"time_occ": time, "premis_desc": premises}
            for time, premises in premises_by_time.items()
        ],
    )


@pytest.fixture
def dated(spark):
    months = (
        ["2020-01"] * 2 + ["2020-02"] * 3 + ["2020-03"] * 2 + ["2020-04", "2021-05"]
    )
    return rows.incidents(
        spark,
        [
            {"date_occ": text}
            for text in [*(f"{m}-08 00:00:00" for m in months), "bad", None]
        ],
    )


@pytest.fixture
def census(spark):
    populations = [("90001", 10), ("90001", 20), ("90002", 0), ("90003", 7)]
    populations += [("90004", 50), ("90004", -10), (None, 5), ("90005", 8)]
    incomes = [("90001", "$60,751"), ("90002", "$10"), ("90003", "-")]
    incomes += [("90004", "$1,000.50"), ("", "$1"), ("9 0005", "$80")]
    blocks = rows.blocks(
        spark,
        [
            {"zcta20": zip_code, "pop20": population}
            for zip_code, population in populations
        ],
    )
    return blocks, rows.incomes(spark, incomes)


@pytest.fixture
def town(spark):
    lats = [
        (1, 34.01),
        (2, 34.09),
        (3, None),
        (4, 34.04),
        (6, 34.02),
        (6, 34.099),
        (7, "x"),
    ]
    incidents = [{"dr_no": dr_no, "lat": lat, "lon": -118.0} for dr_no, lat in lats]
    incidents.append({"dr_no": 5, "lat": 0, "lon": 0})
    stations = [
        ("A2", 34.0, -118.0),
        ("A", 34.0, -118.0),
        ("B", 34.1, -118.0),
        ("C", None, -118.0),
    ]
    return rows.incidents(spark, incidents), rows.stations(spark, stations)


def test_street_share_csv_output(clocked, destination):
    assert read_output_lines(street_share.write_street_share(clocked, destination)) == [
        "period,street_pct,total_crimes,street_crimes",
        "Πρωί,100.0,2,2",
        "Νύχτα,66.667,3,2",
        "Απόγευμα,50.0,2,1",
        "Βράδυ,0.0,2,0",
    ]


def test_custom_period_rule_receives_int_or_none(clocked):
    def period_rule(hhmm):
        return None if hhmm == 0 else type(hhmm).__name__

    assert_rows_equal(
        street_share.street_share(clocked, period_rule),
        [("int", 60.0, 10, 6), ("NoneType", 100.0, 2, 2)],
    )


@pytest.mark.parametrize(
    "statement", [None, top_months.TOP_MONTHS_STATEMENT], ids=["dataframe", "sql"]
)
def test_top_months_csv_output(dated, destination, statement):
    output = top_months.write_top_months(dated, destination, statement)
    header = "year,month,crime_total,ranking"
    assert read_output_lines(output) == [
        header,
        "2020,2,3,1",
        "2020,1,2,3",
        "2020,3,2,2",
        "2021,5,1,1",
    ]


def test_crime_view_has_all_columns(dated):
    view = top_months.query_crime_view(
        dated, "SELECT * FROM crime WHERE occurred_at > '2020-03-08'"
    )
    assert view.columns == [*dated.columns, "occurred_at", "year", "month"]
    assert view.count() == 2


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_zip_income_csv_output_and_join_strategy(census, destination, strategy, capsys):
    output = zip_income.write_income_per_capita(
        *census, destination, strategy=strategy, explain=True
    )
    assert JOIN_OPERATORS[strategy] in capsys.readouterr().out
    assert read_output_lines(output) == [
        "zip_code,population_2020,median_income,per_capita_income_2020_2021",
        "90001,30,60751.0,2025.03",
        "90003,7,,",
        "90004,40,1000.5,25.01",
        "90005,8,80.0,10.0",
    ]


def test_strict_zip_income(census):
    expected = [
        ("90001", 30, 60751.0, 2025.03),
        ("90004", 50, 1000.5, 20.01),
        ("90005", 8, 80.0, 10.0),
    ]
    assert_rows_equal(
        zip_income.compute_income_per_capita(*census, strict=True), expected
    )


def test_finds_nearest_station_for_each_incident(town):
    actual = nearest_station.find_nearest_stations(*town).selectExpr(
        "crime_id", "division", "round(distance_miles, 6)"
    )
    expected = {"1": ("A", 0.690941), "2": ("B", 0.690941), "4": ("A", 2.763764)}
    expected |= {"5": ("B", 7799.119694), "6": ("B", 0.069094)}
    assert_rows_equal(
        actual, [(crime_id, *match) for crime_id, match in expected.items()]
    )


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_station_summary_csv_output_and_join_strategy(
    town, destination, strategy, capsys
):
    output = nearest_station.write_station_summary(
        *town, destination, strategy, explain=True
    )
    plan = capsys.readouterr().out
    assert (
        JOIN_OPERATORS[strategy] in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )
    assert read_output_lines(output) == [
        "division,crime_count,average_distance",
        "B,3,2599.96",
        "A,2,1.727",
    ]


def test_output_path_uses_job_name_and_app_id_unless_overridden(
    spark, clocked, dated, tmp_path
):
    default_output = street_share.write_street_share(
        clocked, Destination(base=f"{tmp_path}/")
    )
    assert (
        default_output.path
        == f"{tmp_path}/street_share_by_period_{spark.sparkContext.applicationId}"
    )
    explicit_output = top_months.write_top_months(
        dated, Destination(path=default_output.path)
    )
    assert explicit_output.path == default_output.path and read_output_lines(
        explicit_output
    )[0].startswith("year")


def test_reports_prune_columns_and_avoid_python_udfs(spark, sample_folder, capsys):
    incidents = tables.incidents(spark, sample_folder)
    blocks = tables.blocks(spark, sample_folder)
    stations = tables.stations(spark, sample_folder)
    reports_by_read_schema = {
        "time_occ:string,premis_desc:string": street_share.street_share(incidents),
        "date_occ:string": top_months.query_crime_view(incidents),
        "properties:struct<zcta20:string,pop20:bigint>": zip_income.compute_zip_populations(
            blocks
        ),
        "dr_no:string,lat:string,lon:string": nearest_station.summarize_stations(
            incidents, stations
        ),
    }
    for read_schema, report in reports_by_read_schema.items():
        plan = get_physical_plan(report, capsys)
        assert (
            plan.count("ReadSchema") == 1
            and f"ReadSchema: struct<{read_schema}>" in plan
        )
        assert "Python" not in plan
