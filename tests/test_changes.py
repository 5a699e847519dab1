"""Tests for incremental table updates with out-of-order changes, duplicate delivery and interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.changes.census_revisions import merge_recounts, write_merged_blocks
from blotter.changes.incident_table import IncidentTable, crime_updates_merge
from blotter.changes.monthly_counts import MonthlyCounts, top_months_incremental_refresh
from blotter.changes.resolution import estimate_survival_curve
from blotter.plain_sql import plain_sql
from blotter.plans.literals import create_literal_table
from blotter.plans.settings import FILE_ROWS, SHUFFLE_PARTITIONS
from blotter.sources import tables
from blotter.sources.keyed_log import KeyedLog
from tests import rows
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.rows import make_change_record, corrupt_non_matching_files, square


def make_batches_with_replay(changes_df):
    """Return the change feed as two out-of-order batches, followed by a full replay."""
    return (
        changes_df.filter("update_id % 2 = 0"),
        changes_df.filter("update_id % 2 = 1"),
        changes_df,
    )


def test_incremental_merge_matches_single_batch_merge(spark, odd_folder, tmp_path):
    table = IncidentTable(spark, str(tmp_path))
    table.create(tables.incidents(spark, odd_folder))
    for batch_df in make_batches_with_replay(tables.changes(spark, odd_folder)):
        table.merge(batch_df)
    columns = [
        "dr_no",
        "date_occ",
        "time_occ",
        "premis_desc",
        "status_desc",
        "lat",
        "lon",
        "update_id",
    ]
    merged_df = table.rows().select(*columns)
    assert_matches_sql(merged_df, plain_sql(crime_updates_merge), odd_folder)


def test_merge_writes_only_changed_reports_and_recovers_from_interruption(
    spark, tmp_path
):
    table = IncidentTable(spark, str(tmp_path))
    initial_rows = [("101", "a"), ("201", "b"), ("201", "b"), ("301", "c"), (None, "d")]
    table.create(
        rows.incidents(
            spark,
            [{"dr_no": dr_no, "address": address} for dr_no, address in initial_rows],
        )
    )
    changes_df = rows.changes(
        spark,
        [
            make_change_record(1, "201", "update", 5, address="new"),
            make_change_record(2, "301", "delete", 5),
        ],
    )

    table.merge(changes_df)
    Path(tmp_path, "changed", "manifests", "v0", "_SUCCESS").unlink()
    assert_rows_equal(table.rows().select("dr_no", "address"), initial_rows)

    table.merge(changes_df)
    table.merge(
        rows.changes(
            spark, [make_change_record(3, "301", "update", 4, address="too old")]
        )
    )
    table.merge(
        rows.changes(spark, [make_change_record(4, "401", "insert", 6, address="e")])
    )
    assert_rows_equal(
        table.rows().select("dr_no", "address"),
        [("101", "a"), ("201", "new"), ("401", "e"), (None, "d")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/changed/runs/v0").select("dr_no"),
        [("201",), ("301",)],
    )
    with pytest.raises(FileExistsError):
        table.create(rows.incidents(spark, []))


def test_compaction_drops_superseded_rows_and_preserves_results(spark, tmp_path):
    table = IncidentTable(spark, str(tmp_path))
    initial_rows = [("101", "a"), ("201", "b"), ("301", "c"), (None, "d"), (None, "d")]
    table.create(
        rows.incidents(
            spark,
            [{"dr_no": dr_no, "address": address} for dr_no, address in initial_rows],
        )
    )
    table.compact()
    table.merge(
        rows.changes(
            spark,
            [
                make_change_record(1, "201", "update", 5, address="new"),
                make_change_record(2, "301", "delete", 5),
            ],
        )
    )
    table.compact()
    Path(tmp_path, "originals", "v1", "_SUCCESS").unlink()
    table.compact()
    table.compact()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/originals/v1").select("dr_no"),
        [("101",), (None,), (None,)],
    )
    assert_rows_equal(
        table.rows().select("dr_no", "address"),
        [("101", "a"), ("201", "new"), *initial_rows[3:]],
    )

    table.merge(
        rows.changes(
            spark,
            [
                make_change_record(3, "301", "update", 4, address="too old"),
                make_change_record(4, "101", "delete", 6),
            ],
        )
    )
    assert_rows_equal(
        table.rows().select("dr_no", "address"), [("201", "new"), *initial_rows[3:]]
    )


def test_incremental_refresh_after_interruption_matches_full_recompute(
    spark, odd_folder, tmp_path
):
    counts = MonthlyCounts(spark, str(tmp_path))
    counts.create(tables.incidents(spark, odd_folder))
    changes_df = tables.changes(spark, odd_folder)
    counts.refresh(changes_df)
    Path(tmp_path, "counts", "v1", "_SUCCESS").unlink()
    assert counts.rows().filter("total_before != total_after").isEmpty()
    for batch_df in make_batches_with_replay(changes_df):
        counts.refresh(batch_df)
    assert_matches_sql(
        counts.rows(), plain_sql(top_months_incremental_refresh), odd_folder
    )


def test_second_refresh_does_not_read_or_rewrite_unchanged_reports(
    spark, tmp_path, configure
):
    configure(FILE_ROWS.key, 10)
    counts = MonthlyCounts(spark, str(tmp_path))
    counts.create(
        rows.incidents(
            spark,
            [{"dr_no": dr_no, "date_occ": "2020-01-01"} for dr_no in range(100, 200)],
        )
    )
    date_updates = [
        make_change_record(n, str(n), "update", 1, date_occ="2020-02-01")
        for n in range(100, 150)
    ]
    counts.refresh(rows.changes(spark, date_updates))
    assert (
        corrupt_non_matching_files(
            tmp_path.glob("*/runs/*/*.parquet"), "dr_no", {"120", "180"}
        )
        >= 12
    )

    counts.refresh(
        rows.changes(
            spark,
            [
                make_change_record(-n, str(n), "update", 2, date_occ="2020-03-01")
                for n in (120, 180)
            ],
        )
    )
    assert_rows_equal(
        counts.rows(), [(2020, 1, 100, 49, 2), (2020, 2, 0, 49, 1), (2020, 3, 0, 2, 3)]
    )
    assert spark.read.parquet(f"{tmp_path}/applied/runs/v2").count() == 2


def test_log_compacts_runs_and_keeps_earlier_versions_readable(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = "key string, total bigint"
    log = KeyedLog(spark, str(tmp_path), schema, "key", sum_by_key, runs_per_tier=2)
    for version in (0, 1, 2, 2, 3):
        log.append(create_literal_table(spark, [("k", 10**version)], schema), version)
    assert_rows_equal(log.read(), [("k", 1111)])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/runs/v2"), [("k", 111)])
    assert_rows_equal(log.matching(log.read(), before=2), [("k", 11)])


@pytest.mark.parametrize(
    "last_file", [["é1", "é2", "ü"], ["é15"]], ids=["wide files", "a file of one key"]
)
def test_lookup_prunes_files_by_key_range(spark, tmp_path, configure, last_file):
    configure(FILE_ROWS.key, 3)
    configure(SHUFFLE_PARTITIONS.key, 1)
    stored_keys = [
        "",
        "1",
        "105",
        "110",
        "115",
        "120",
        "125",
        "130",
        "2",
        "30",
        "31",
        "4",
        *last_file,
    ]
    lookup_keys = [
        None,
        "",
        "121",
        "125",
        "125",
        "129",
        "29",
        "40",
        "é",
        "é1",
        "é15",
        "é19",
    ]
    log = KeyedLog(spark, str(tmp_path), "key string", "key")
    log.append(
        create_literal_table(spark, [(key,) for key in stored_keys], "key string"), 0
    )
    assert (
        corrupt_non_matching_files(
            tmp_path.glob("runs/*/*.parquet"), "key", set(lookup_keys)
        )
        == 2
    )
    matched_df = log.matching(
        create_literal_table(spark, [(key,) for key in lookup_keys], "key string"),
        before=1,
    )
    assert_rows_equal(matched_df, [(key,) for key in stored_keys if key in lookup_keys])


def test_merge_recounts_is_idempotent(spark, odd_folder, tmp_path):
    documents_df = tables.read_census_documents(spark, odd_folder)
    write_merged_blocks(
        tables.blocks(spark, odd_folder),
        documents_df,
        f"{tmp_path}/census_blocks.parquet",
    )
    merged_df = tables.blocks(spark, str(tmp_path))
    assert_rows_equal(merge_recounts(merged_df, documents_df), merged_df.collect())
    assert merged_df.select("feature_id").distinct().count() == merged_df.count()
    recounted_df = merged_df.filter(F.col("ctcb20") == "B1").select(
        "zcta20", "pop20", "polygons"
    )
    assert_rows_equal(recounted_df, [("777", 13, [[square(1, 2)]])])


def test_survival_curve_right_censors_unresolved_reports(spark):
    inserts = [
        make_change_record(index, str(index), "insert", 0, status_desc="OPEN")
        for index in range(4)
    ]
    later_changes = [
        make_change_record(4, "0", "update", 30, status_desc="ARREST"),
        make_change_record(5, "1", "delete", 50),
        make_change_record(6, "2", "update", 80, status_desc="CLOSED"),
        make_change_record(7, "unfiled", "update", 100, status_desc="CLOSED"),
    ]
    curve_df = estimate_survival_curve(
        rows.changes(spark, [*later_changes, *inserts, *later_changes])
    )
    assert_rows_equal(
        curve_df, [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375), (4, 1, 0, 0.375)]
    )
