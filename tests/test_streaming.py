"""Tests for streaming jobs, including restarts from a checkpoint and batch replay."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest

from blotter.plans.literals import create_literal_table
from blotter.plans.settings import BROADCAST_BYTES, FILE_ROWS
from blotter.reports.nearest_station import summarize_stations
from blotter.reports.street_share import street_share
from blotter.reports.top_months import top_months
from blotter.sources import tables
from blotter.sources.schemas import INCIDENT_HEADERS
from blotter.sources.sinks import CSV_WRITE_OPTIONS
from blotter.streaming import feed, reports
from blotter.streaming.runner import read_csv_stream, read_parquet_stream
from tests import rows
from tests.comparing import assert_rows_equal
from tests.costs import counted_rows
from tests.rows import make_change_record, corrupt_non_matching_files


def delete_last_commit(job):
    """Simulate a failure after the last batch was written but before it was recorded in the commit log."""
    commits_dir = Path(job.path, "progress", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_with_restart(job, df, base_dir):
    """Stream the rows as two files, replaying the first batch when the job restarts for the second."""
    spark, records = df.sparkSession, df.collect()
    for batch in (records[1::2], records[::2]):
        if Path(job.path).exists():
            delete_last_commit(job)
        create_literal_table(spark, batch, df.schema.toDDL()).coalesce(1).write.mode(
            "append"
        ).parquet(f"{base_dir}/arrivals")
        result = job.catch_up(
            read_parquet_stream(spark, f"{base_dir}/arrivals", df.schema)
        )
        assert not result.isEmpty()
    return result


@pytest.fixture
def incidents(spark, odd_folder):
    return tables.incidents(spark, odd_folder)


@pytest.fixture
def changes(spark, odd_folder):
    return tables.changes(spark, odd_folder)


@pytest.fixture
def in_order(changes):
    """Return the deduplicated change records, sorted by event time and update ID."""
    return sorted(
        set(changes.collect()), key=lambda row: (row.changed_at, row.update_id)
    )


def test_each_csv_file_is_converted_exactly_once(spark, tmp_path):
    records = [("007", ' a,"b" \\'), ("007", ' a,"b" \\'), (None, "Καφενείο")]
    columns = ["dr_no", "premis_desc"]
    df = create_literal_table(spark, records, "a string, b string").toDF(
        *(INCIDENT_HEADERS[name] for name in columns)
    )
    job = reports.ParquetConversion(spark, f"{tmp_path}/job")
    for file_count in (1, 2):
        df.coalesce(1).write.mode("append").options(**CSV_WRITE_OPTIONS).csv(
            f"{tmp_path}/arrivals"
        )
        assert_rows_equal(
            job.catch_up(read_csv_stream(spark, f"{tmp_path}/arrivals", columns)),
            records * file_count,
        )
        delete_last_commit(job)


def test_street_share(spark, incidents, tmp_path):
    job = reports.StreetShare(spark, f"{tmp_path}/job")
    assert job.result().isEmpty()
    assert_rows_equal(
        run_with_restart(job, incidents, tmp_path), street_share(incidents).collect()
    )


def test_top_months(spark, incidents, tmp_path):
    job = reports.TopMonths(spark, f"{tmp_path}/job")
    assert_rows_equal(
        run_with_restart(job, incidents, tmp_path), top_months(incidents).collect()
    )


def test_nearest_station_summary(spark, incidents, odd_folder, tmp_path):
    stations = tables.stations(spark, odd_folder)
    job = reports.NearestStationSummary(spark, f"{tmp_path}/job", stations)
    assert_rows_equal(
        run_with_restart(job, incidents, tmp_path),
        summarize_stations(incidents, stations).collect(),
    )


def test_incident_state(spark, changes, in_order, tmp_path):
    change_counts = Counter(row.dr_no for row in in_order)
    latest_changes = {row.dr_no: row for row in in_order}
    expected = [
        (
            dr_no,
            row.update_id,
            row.changed_at,
            *(row[name] for name in feed.STATE_COLUMNS),
            change_counts[dr_no],
        )
        for dr_no, row in latest_changes.items()
        if row.op != "delete"
    ]
    assert_rows_equal(
        run_with_restart(
            feed.IncidentState(spark, f"{tmp_path}/job"), changes, tmp_path
        ),
        expected,
    )


def test_area_window_counts_and_late_changes(spark, changes, in_order, tmp_path):
    late_changes = [
        row
        for row in in_order
        if row.published_at - row.changed_at > timedelta(hours=24)
    ]
    windowed_changes = [
        (
            row.area_name,
            row.changed_at.replace(minute=0, second=0, microsecond=0)
            - timedelta(hours=offset_hours),
            row.op,
        )
        for row in in_order
        for offset_hours in range(row.changed_at.hour % 6, 24, 6)
        if row not in late_changes and row.area_name is not None
    ]
    totals = Counter(entry[:2] for entry in windowed_changes)
    expected = [
        (*window, total, windowed_changes.count((*window, "insert")))
        for window, total in totals.items()
    ]
    job = feed.AreaWindowCounts(spark, f"{tmp_path}/job")
    assert_rows_equal(run_with_restart(job, changes, tmp_path), expected)
    assert_rows_equal(job.overdue(), late_changes)


def test_first_corrections(spark, changes, in_order, either_plans, tmp_path):
    def find_first_correction(insert):
        for row in in_order:
            delay = row.changed_at - insert.changed_at
            if (
                row.dr_no == insert.dr_no
                and row.op != "insert"
                and timedelta(0) <= delay <= timedelta(hours=168)
            ):
                return row.update_id, row.op, int(delay.total_seconds())
        return None, None, None

    expected = [
        (row.update_id, row.dr_no, *find_first_correction(row))
        for row in in_order
        if row.op == "insert"
    ]
    assert_rows_equal(
        run_with_restart(
            feed.FirstCorrections(spark, f"{tmp_path}/job"), changes, tmp_path
        ),
        expected,
    )


def write_and_process_batch(job, df, base_dir):
    df.coalesce(1).write.mode("append").parquet(f"{base_dir}/arrivals")
    job.start(
        read_parquet_stream(df.sparkSession, f"{base_dir}/arrivals", df.schema)
    ).awaitTermination()


def test_late_incident_is_reassigned_without_full_history_scan(
    spark, tmp_path, configure
):
    configure(FILE_ROWS.key, 10)
    job = reports.NearestStationSummary(
        spark, f"{tmp_path}/job", rows.stations(spark, [("A", 0, 0), ("B", 0, 10)])
    )
    write_and_process_batch(
        job,
        rows.incidents(
            spark, [{"dr_no": n, "lat": 1, "lon": 0} for n in range(100, 200)]
        ),
        tmp_path,
    )
    assert (
        corrupt_non_matching_files(
            tmp_path.glob("job/matches/runs/*/*.parquet"), "crime_id", {"155"}
        )
        >= 9
    )
    write_and_process_batch(
        job,
        rows.incidents(spark, [{"dr_no": n, "lat": 0, "lon": 10} for n in (155, 300)]),
        tmp_path,
    )
    assert_rows_equal(job.result(), [("A", 99, 69.094), ("B", 2, 0.0)])


def test_batch_is_shuffled_only_for_aggregation_and_write(spark, tmp_path):
    job = reports.NearestStationSummary(
        spark, f"{tmp_path}/job", rows.stations(spark, [("A", 0, 0)])
    )
    for incident_ids in (range(10_000, 20_000, 2), [10_000, *range(10_001, 20_000, 2)]):
        with counted_rows(spark) as metrics:
            write_and_process_batch(
                job,
                rows.incidents(
                    spark, [{"dr_no": n, "lat": 1, "lon": 0} for n in incident_ids]
                ),
                tmp_path,
            )
        assert len(incident_ids) <= metrics["shuffled"] < 2.5 * len(incident_ids)
    assert_rows_equal(job.result(), [("A", 10_000, 69.094)])


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_deduplicates_repeated_and_missing_ids_across_batches(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    job = reports.NearestStationSummary(
        spark, f"{tmp_path}/job", rows.stations(spark, [("A", 0, 0), (None, 0, 10)])
    )
    batches = [
        [(None, 1, 0), ("1", 1, 0), ("1", 1, 0), ("2", 1, 10), ("3", 1, 0)],
        [("1", "north", 0)],
        [
            ("", 0, 10),
            ("1", 2, 10),
            ("2", 1, 0),
            ("3", 1, 0),
            ("4", 0, 10),
            ("5", None, 0),
        ],
    ]
    for batch in batches:
        write_and_process_batch(
            job,
            rows.incidents(
                spark, [{"dr_no": n, "lat": lat, "lon": lon} for n, lat, lon in batch]
            ),
            tmp_path,
        )
    assert_rows_equal(job.result(), [("A", 3, 69.094), (None, 2, 0.0)])


def test_late_correction_is_matched_without_full_history_scan(
    spark, tmp_path, configure
):
    configure(FILE_ROWS.key, 10)
    job = feed.FirstCorrections(spark, f"{tmp_path}/job")
    write_and_process_batch(
        job,
        rows.changes(
            spark, [make_change_record(n, str(n), "insert", 0) for n in range(100, 200)]
        ),
        tmp_path,
    )
    assert (
        corrupt_non_matching_files(
            tmp_path.glob("job/history/runs/*/*.parquet"), "dr_no", {"155"}
        )
        >= 9
    )
    write_and_process_batch(
        job, rows.changes(spark, [make_change_record(1, "155", "delete", 2)]), tmp_path
    )
    assert_rows_equal(job.result().dropna(), [(155, "155", 1, "delete", 7200)])


def test_current_state_table_is_readable_as_plain_parquet(spark, tmp_path):
    job = feed.IncidentState(spark, f"{tmp_path}/job")
    assert job.result().isEmpty()
    incident_ids = ["1000001", "1000002", "2000001", "3000001"]
    write_and_process_batch(
        job,
        rows.changes(
            spark,
            [
                make_change_record(n, dr_no, "insert", 0)
                for n, dr_no in enumerate(incident_ids)
            ],
        ),
        tmp_path,
    )
    files_before = set(tmp_path.glob("job/current/*/*.parquet"))
    write_and_process_batch(
        job,
        rows.changes(
            spark,
            [
                make_change_record(8, "1000001", "update", 1),
                make_change_record(9, "2000001", "delete", 1),
            ],
        ),
        tmp_path,
    )

    stored_rows = duckdb.sql(
        f"SELECT dr_no, update_id FROM '{tmp_path}/job/current/*/*.parquet'"
    ).fetchall()
    assert_rows_equal(stored_rows, [("1000001", 8), ("1000002", 1), ("3000001", 3)])
    assert len(files_before & set(tmp_path.glob("job/current/*/*.parquet"))) == 1
