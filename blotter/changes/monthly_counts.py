"""Materialized monthly counts, refreshed incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.changes.feed import CHANGE_ORDER_COLUMNS, is_delete, last_changes
from blotter.domain.incidents import with_valid_date, sum_counts
from blotter.functions.dates import iso_date
from blotter.plans.scratch import checkpoint, make_scratch_path
from blotter.reports.top_months import rank_months, extract_year_and_month
from blotter.sources import tables
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.versions import VersionedTable

_ORIGINALS_SCHEMA = "dr_no string, year int, month int, incidents bigint"
_APPLIED_CHANGES_SCHEMA = (
    "dr_no string, changed_at timestamp_ntz, update_id bigint, year int, month int"
)
_COUNTS_SCHEMA = (
    "year int, month int, total_before bigint, total_after bigint, ranking int"
)


class MonthlyCounts:
    """Monthly incident counts before and after applying changes, with each month ranked within its year.

    Three tables are stored under ``path``: the original monthly counts per report, the latest change applied to
    each report, and the monthly totals. A refresh looks up only the reports in its batch, retracts their old
    contributions and adds the new ones. The totals are written last and act as the commit, so an
    interrupted or repeated refresh never applies a change twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._originals = KeyedLog(
            spark, f"{path}/originals", _ORIGINALS_SCHEMA, "dr_no"
        )
        self._applied = KeyedLog(
            spark, f"{path}/applied", _APPLIED_CHANGES_SCHEMA, "dr_no", last_changes
        )
        self._counts = VersionedTable(spark, f"{path}/counts", _COUNTS_SCHEMA)

    def exists(self) -> bool:
        """Return whether the initial counts have been committed."""
        return bool(self._counts.numbers())

    def create(self, incidents: DataFrame) -> None:
        """Compute and write the initial counts from the incident extracts."""
        if self.exists():
            raise FileExistsError(f"There already are counts in {self._counts.path}.")
        report_counts = (
            with_valid_date(incidents)
            .groupBy("dr_no", *extract_year_and_month())
            .agg(F.count("*").alias("incidents"))
        )
        self._originals.append(report_counts, 0)
        totals = {name: F.col("incidents") for name in ("total_before", "total_after")}
        self._publish(self._originals.read().withColumns(totals), 0)

    def refresh(self, changes: DataFrame) -> None:
        """Apply a batch of changes to the counts, ignoring any that are already applied or superseded."""
        version = self._counts.newest() + 1
        dated_changes = changes.withColumn(
            "day", F.when(~is_delete(), iso_date("date_occ"))
        )
        batch = checkpoint(
            last_changes(
                dated_changes.select(
                    "dr_no", *CHANGE_ORDER_COLUMNS, *extract_year_and_month()
                )
            )
        )
        old_state = checkpoint(self._applied.matching(batch, before=version))
        new_state = checkpoint(last_changes(batch.unionByName(old_state)))
        self._applied.append(
            new_state.join(old_state, ["dr_no", "update_id"], "left_anti"), version
        )

        superseded_originals = self._originals.matching(
            new_state.join(old_state, "dr_no", "left_anti"), before=1
        )
        totals = self._counts.read(version - 1).drop("ranking")
        for df, delta in (
            (superseded_originals, -F.col("incidents")),
            (old_state, F.lit(-1)),
            (new_state, F.lit(1)),
        ):
            totals = totals.union(
                df.dropna(subset="year").select("year", "month", F.lit(0), delta)
            )
        self._publish(totals, version)

    def rows(self) -> DataFrame:
        """Return ``year``, ``month``, ``total_before``, ``total_after`` and ``ranking`` for months with incidents."""
        return self._counts.read_newest()

    def _publish(self, totals: DataFrame, version: int) -> None:
        monthly_totals = totals.groupBy("year", "month").agg(
            *sum_counts("total_before", "total_after")
        )
        non_empty_months = monthly_totals.filter(
            F.greatest("total_before", "total_after") > 0
        )
        self._counts.write(
            rank_months(non_empty_months, top=12, total="total_after"), version
        )


def top_months_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the stored monthly counts and rankings from the change feed."""
    counts = MonthlyCounts(spark, make_scratch_path(spark, "monthly-counts"))
    counts.create(tables.incidents(spark, folder))
    counts.refresh(tables.changes(spark, folder))
    return counts.rows()
