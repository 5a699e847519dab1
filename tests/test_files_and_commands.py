"""Tests for source readers, stored results and the CLI, using synthetic file contents."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from blotter.jobs.cli import parse_arguments
from blotter.jobs.conversion import convert_to_parquet, write_typed_table
from blotter.jobs.suite import run_suite
from blotter.plans.literals import create_literal_table
from blotter.plans.settings import BROADCAST_BYTES
from blotter.sources import tables
from blotter.sources.files import MissingSourceError, SourceFiles, read_incident_csv
from blotter.sources.geojson import InvalidFeatureCollectionError, read_census_geojson
from blotter.sources.schemas import CURRENT_COLUMNS, INCIDENT_HEADERS
from blotter.sources.sinks import Destination, write_csv_report
from blotter.sources.versions import VersionedTable
from tests.comparing import assert_rows_equal
from tests.rows import square


def write_csv(path, records, delimiter=","):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(records)
    return str(path)


@pytest.fixture
def files(tmp_path):
    old_rows = [
        ["\ufeffDR_NO", "DATE OCC", "TIME OCC", "AREA ", "Premis Desc", "LAT", "LON"],
        ["001", "2019-05-01 00:00:00", "0845", "07", "STREET", "34.01", "-118"],
        ["002", "never", "2200", "", ' PARK, "BIG" \\', "34.09", "-118"],
    ]
    new_rows = [
        [
            "LON",
            "LAT",
            "AREA",
            "Premis Desc",
            "TIME OCC",
            "DATE OCC",
            "DR_NO",
            "Part 1-2",
        ],
        [
            "-118",
            "34.02",
            "7",
            "Καφενείο",
            "900",
            "2021-02-03T00:00:00.000",
            "003",
            "1",
        ],
    ]
    feature_properties = [
        {"ZCTA20": "01", "POP20": 10, "NOTE": "x"},
        {"ZCTA20": "01", "POP20": "30"},
        {"POP20": "many"},
        None,
    ]
    geometry = {"type": "Polygon", "coordinates": [square(0, 0)]}
    features = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for properties in feature_properties
    ]
    census_path = tmp_path / "census.geojson"
    census_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    incomes = [
        ["Zip Code", "Community", "Estimated Median Income"],
        ["01", 'Elm; "Old"\nTown', "$1,000"],
    ]
    stations = [["X", "Y", "DIVISION"], ["-118", "34", "A"], ["-118", "34.1", "B"]]
    return SourceFiles(
        incident_csv=[
            write_csv(tmp_path / "old.csv", old_rows),
            write_csv(tmp_path / "new.csv", new_rows),
        ],
        incident_parquet=str(tmp_path / "copy"),
        census_geojson=str(census_path),
        income_csv=write_csv(tmp_path / "income.csv", incomes, ";"),
        station_csv=write_csv(tmp_path / "stations.csv", stations),
    )


@pytest.fixture
def run(spark, files, odd_folder, tmp_path, capsys):
    """Provide a function that expands path option placeholders, runs a CLI command and returns its stdout."""
    placeholders = {
        "INCIDENTS": [
            "--incident-csv",
            *files.incident_csv,
            "--incident-parquet",
            files.incident_parquet,
        ],
        "CENSUS": [
            "--census-geojson",
            files.census_geojson,
            "--income-csv",
            files.income_csv,
        ],
        "STATIONS": ["--station-csv", files.station_csv],
        "TABLES": ["--tables", odd_folder],
        "FEED": ["--changes", f"{odd_folder}/crime_updates.parquet"],
        "STORE": ["--store", str(tmp_path / "store")],
        "OUT": ["--output-base", str(tmp_path / "out")],
    }

    def run_command(line):
        args = parse_arguments(
            [arg for token in line.split() for arg in placeholders.get(token, [token])]
        )
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_conversion_unions_by_name_and_is_idempotent(spark, files):
    convert_to_parquet(spark, files)
    convert_to_parquet(spark, files)
    actual = files.incidents(spark, "parquet").select(
        "dr_no", "area_no", "area", "premis_desc", "Part 1-2"
    )
    expected = [
        ("001", "07", None, "STREET", None),
        ("002", None, None, ' PARK, "BIG" \\', None),
    ]
    assert_rows_equal(actual, [*expected, ("003", None, "7", "Καφενείο", "1")])


def test_conversion_refuses_to_overwrite_source_files(spark, files, tmp_path):
    with pytest.raises(ValueError, match="would destroy the extracts"):
        convert_to_parquet(spark, SourceFiles(files.incident_csv, f"{tmp_path}/"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)

    def generate_value():
        return "".join(rng.choices('a,";\\ #é\t', k=rng.randrange(5))) or None

    records = [
        (generate_value(), generate_value(), generate_value()) for _ in range(2000)
    ]
    df = read_incident_csv(
        spark, [write_csv(tmp_path / "in.csv", [("DR_NO", "LAT", "LON"), *records])]
    )
    assert_rows_equal(df, records)
    assert_rows_equal(write_csv_report(df, ["dr_no"], str(tmp_path / "out")), records)


def test_csv_report_preserves_line_breaks_and_writes_header_when_empty(spark, tmp_path):
    records = [("a\nb", 1), ("c\r\nd", 2), ("e\rf", 3), (None, 4), ("", 5)]
    report = create_literal_table(spark, records, "name string, n int")
    assert write_csv_report(report, ["n"], str(tmp_path)).collect() == records
    assert (
        write_csv_report(report.filter("n > 9"), ["n"], str(tmp_path)).collect() == []
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["name,n\n"]


def test_mismatched_csv_headers_fail_instead_of_misaligning_columns(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["LAT", "LON"], ["1", "2"]])
    write_csv(tmp_path / "b.csv", [["LON", "LAT"], ["2", "1"]])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_incident_csv(spark, [str(tmp_path)]).collect()


def test_reads_census_with_declared_and_inferred_properties(spark, files):
    assert_rows_equal(
        files.blocks(spark).select("zcta20", "pop20"),
        [("01", 10), ("01", 30), (None, None), (None, None)],
    )
    assert read_census_geojson(
        spark, files.census_geojson, properties=None
    ).columns == ["NOTE", "POP20", "ZCTA20"]


def make_feature_collection_json(feature_properties, **metadata):
    geometry = {"type": "Polygon", "coordinates": [square(0, 0)]}
    features = [
        {"geometry": geometry, "properties": properties, "type": "Feature"}
        for properties in feature_properties
    ]
    return json.dumps(
        {"type": "FeatureCollection", **metadata, "features": features}, indent=1
    )


def test_single_census_file_is_split_across_tasks(spark, tmp_path, configure):
    feature_properties = [
        {"POP20": number, "COMM": f'Élm "{number}"'} for number in range(500)
    ]
    path = tmp_path / "census.geojson"
    path.write_text(
        make_feature_collection_json(
            feature_properties, crs={"type": "name", "properties": {"name": "CRS84"}}
        )
    )
    configure("spark.sql.files.maxPartitionBytes", 9973)
    spark.sparkContext.setJobGroup("census", "")
    blocks = read_census_geojson(spark, str(path))
    spark.sparkContext.setJobGroup("other", "")
    tracker = spark.sparkContext.statusTracker()
    scan_stage = min(
        stage
        for job in tracker.getJobIdsForGroup("census")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert tracker.getStageInfo(scan_stage).numTasks > 10
    assert_rows_equal(
        blocks.select("pop20", "comm"),
        [tuple(properties.values()) for properties in feature_properties],
    )


def test_geojson_split_handles_nested_properties_and_json_syntax_in_strings(
    spark, tmp_path, configure
):
    nested = {
        "properties": {
            "POP20": 9,
            "type": "Feature",
            "features": [{"properties": None}],
        }
    }
    names = ["properties", "{", "x}]", 'the "properties', '"properties": {', "\\", "[{"]
    feature_properties = [
        {
            "NOTE": nested if n % 3 else 0,
            "COMM": names[n % 7],
            names[n % 5]: 1,
            "POP20": n,
        }
        for n in range(300)
    ]
    collection = json.loads(
        make_feature_collection_json(feature_properties, properties={"POP20": -1})
    )
    collection["features"] += [
        {"type": "Feature", 'my "properties': {"POP20": -2}, "geometry": nested}
    ]
    (tmp_path / "census.geojson").write_text(json.dumps(collection))
    configure("spark.sql.files.maxPartitionBytes", 997)
    blocks = read_census_geojson(spark, str(tmp_path)).select("pop20", "comm")
    assert_rows_equal(
        blocks,
        [
            *(
                (properties["POP20"], properties["COMM"])
                for properties in feature_properties
            ),
            (None, None),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [
        make_feature_collection_json([{"POP20": 1}, {"POP20": 2}])[:-150],
        make_feature_collection_json([{"POP20": 1}])[:-4],
        '{"error": "busy", "last": {"features": []}}',
    ],
    ids=["cut inside a feature", "cut after a feature", "no collection"],
)
def test_malformed_census_file_fails_even_alongside_valid_file(spark, tmp_path, text):
    (tmp_path / "whole.geojson").write_text(
        make_feature_collection_json([{"POP20": 3, "COMM": "x}]"}])
    )
    (tmp_path / "broken.geojson").write_text(text)
    with pytest.raises(
        InvalidFeatureCollectionError,
        match="Not a GeoJSON feature collection: .*broken.geojson",
    ):
        read_census_geojson(spark, str(tmp_path)).collect()


def test_empty_census_file_fails(spark, tmp_path):
    (tmp_path / "whole.geojson").write_text(
        make_feature_collection_json([{"POP20": 3}])
    )
    (tmp_path / "empty.geojson").touch()
    with pytest.raises(
        InvalidFeatureCollectionError, match="1 of the GeoJSON files are empty"
    ):
        read_census_geojson(spark, str(tmp_path))


def test_errors_identify_missing_paths_and_unknown_formats(spark):
    with pytest.raises(MissingSourceError, match="station_csv"):
        SourceFiles().stations(spark)
    with pytest.raises(ValueError, match="orc"):
        SourceFiles().incidents(spark, "orc")


def test_typed_and_quarantined_row_counts_reconcile_after_rerun(
    spark, odd_folder, tmp_path
):
    incidents = tables.incidents(spark, odd_folder)
    write_typed_table(incidents, Destination(str(tmp_path)))
    typed, quarantine = write_typed_table(incidents, Destination(str(tmp_path)))
    assert typed.rows.count() + quarantine.rows.count() == incidents.count()
    assert quarantine.rows.exceptAll(incidents).isEmpty()
    assert sorted(folder.name for folder in Path(typed.path).glob("year=*")) == [
        "year=2023",
        "year=2024",
        "year=2025",
    ]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read_newest().isEmpty()
    for version in (2, 10, 11):
        table.write(spark.range(version), version)
    Path(table.folder(11), "_SUCCESS").unlink()
    assert table.numbers() == [2, 10] and table.numbers(before=10) == [2]
    assert table.read_newest().count() == 10


def test_suite_returns_output_manifest(spark, files, tmp_path):
    manifest = run_suite(spark, files, str(tmp_path / "out")).collect()
    assert [row[:3] for row in manifest] == [
        ("crime_csv_to_parquet", 1, 3),
        ("street_share_by_period", 2, 2),
        ("top_months_per_year", 3, 2),
        ("zip_income_per_capita", 4, 1),
        ("nearest_station_summary", 5, 2),
    ]
    assert [len(list(Path(row.output_path).glob("*.csv"))) for row in manifest] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_suite_stops_at_first_failure(spark, files, tmp_path):
    Path(files.income_csv).unlink()
    with pytest.raises(AnalysisException):
        run_suite(spark, files, str(tmp_path / "out"))
    assert sorted(folder.name[:10] for folder in (tmp_path / "out").iterdir()) == [
        "street_sha",
        "top_months",
    ]


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("street-share INCIDENTS OUT", ["Πρωί", "2 rows", "street_share_by_period_"]),
        ("street-share INCIDENTS OUT --rule builtins:str", ["|845 ", "3 rows"]),
        ("top-months INCIDENTS OUT --sql", ["|2019|5 ", "top_months_per_year_sql_"]),
        (
            "zip-income CENSUS OUT --join-hint merge --explain",
            ["SortMergeJoin", "|25.0", "1 rows"],
        ),
        ("zip-income CENSUS OUT --strict", ["|25.0", "zip_income_per_capita_strict_"]),
        ("nearest-station INCIDENTS STATIONS OUT", ["|A ", "|1.036", "2 rows"]),
        (
            "compare-joins zip-income CENSUS OUT",
            ["auto (ran as broadcast): Wrote", "shuffle_hash: Wrote"],
        ),
        ("typed-table INCIDENTS OUT", ["typed: Wrote", "quarantine: Wrote"]),
        ("suite INCIDENTS CENSUS STATIONS OUT", ["nearest_station_summary"]),
        ("merge-changes INCIDENTS FEED STORE", ["rows in"]),
        ("merge-changes INCIDENTS FEED STORE --compact", ["rows in"]),
        ("refresh-months INCIDENTS FEED STORE", ["total_after"]),
        ("merge-recounts TABLES OUT", ["population_after", "Wrote"]),
        ("zip-outlines TABLES OUT", ["Wrote"]),
        ("analysis report_drop_audit TABLES OUT", ["unreadable", "report_drop_audit_"]),
    ],
)
def test_commands(run, line, printed):
    output = run(line)
    assert [text for text in printed if text not in output] == []


def test_csv_and_parquet_give_the_same_report(run, files):
    assert all(
        path in run("convert INCIDENTS")
        for path in [files.incident_csv[0], files.incident_parquet]
    )
    csv_output, parquet_output = (
        run(f"top-months INCIDENTS OUT --format {name}") for name in ("csv", "parquet")
    )
    assert csv_output.split("Wrote")[0] == parquet_output.split("Wrote")[0]
    assert run("compare-formats INCIDENTS OUT").count(" s\n") == 2


def test_custom_sql_output_preserves_query_order(run, tmp_path):
    (tmp_path / "own.sql").write_text(
        "SELECT year AS y, count(*) AS n FROM crime GROUP BY year ORDER BY y DESC"
    )
    run(f"top-months INCIDENTS --sql {tmp_path}/own.sql --output {tmp_path}/own")
    assert [file.read_text() for file in tmp_path.glob("own/*.csv")] == [
        "y,n\n2021,1\n2019,1\n"
    ]


def test_cli_shows_all_census_properties(run, files):
    assert "|NOTE|POP20|ZCTA20|" in run(
        f"census-properties --census-geojson {files.census_geojson} OUT"
    )


def test_timings_record_executed_join_strategy(spark, run, tmp_path, configure):
    configure(BROADCAST_BYTES.key, 0)
    assert "broadcast (ran as merge)" in run(
        f"compare-joins zip-income CENSUS --output {tmp_path}/joins"
    )
    timings = (
        spark.read.parquet(f"{tmp_path}/joins/timings")
        .filter("seconds > 0")
        .select("requested", "used")
    )
    assert_rows_equal(
        timings,
        [
            ("auto", "merge"),
            ("broadcast", "merge"),
            ("merge", "merge"),
            ("shuffle_hash",) * 2,
        ],
    )


def test_cli_streams_current_and_archive_schemas(run, tmp_path):
    incident = {"dr_no": "1", "lat": "34.01", "lon": "-118"}
    csv_rows = [
        [INCIDENT_HEADERS[name] for name in CURRENT_COLUMNS],
        [incident.get(name) for name in CURRENT_COLUMNS],
    ]
    write_csv(tmp_path / "arrivals" / "first.csv", csv_rows)
    write_csv(
        tmp_path / "archive" / "old.csv",
        [["LON", "AREA ", "DR_NO", "LAT"], ["-118", "07", "2", "34.03"]],
    )
    (tmp_path / "unused").mkdir()
    folders = " ".join(
        f"{tmp_path}/{name}" for name in ("arrivals", "archive", "unused")
    )
    assert "|A|2|1.382|" in run(
        f"stream nearest-station --input {folders} STORE STATIONS"
    ).replace(" ", "")


def test_stored_address_summaries_can_be_queried_without_source_data(run, tmp_path):
    incidents = [
        ("2019-01-01", "1 ELM"),
        ("2020-01-01", "1 elm"),
        ("2020-01-02", "2 ELM"),
        ("2021-01-01", "3 ELM"),
    ]
    csv_rows = [
        ["DATE OCC", "LOCATION", "AREA NAME"],
        *([*incident, "A"] for incident in incidents),
    ]
    run(
        f"distinct-addresses --incident-csv {write_csv(tmp_path / 'addresses.csv', csv_rows)} STORE"
    )
    assert "|A|3|2|" in run("distinct-addresses STORE --years 2019 2020").replace(
        " ", ""
    )
