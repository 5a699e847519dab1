"""Time-to-resolution analysis for new reports in the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.changes.feed import is_delete, is_insert
from blotter.plans.scratch import store
from blotter.sources import tables

# The status of a report that is still in progress. Any other status counts as resolved.
OPEN = "OPEN"

_SECONDS_PER_DAY = 24 * 60 * 60


def compute_open_durations(changes: DataFrame) -> DataFrame:
    """Return the observed duration in whole ``days`` and a ``resolved`` flag for each report filed as open.

    Unresolved reports are right-censored at deletion or at the end of the feed. Reports resolved or
    deleted before they were filed are excluded.
    """
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', changed_at)"
    )
    event_times = changes.groupBy("dr_no").agg(
        F.min(
            F.when(is_insert() & (F.col("status_desc") == OPEN), epoch_seconds)
        ).alias("filed"),
        F.min(
            F.when(~is_delete() & (F.col("status_desc") != OPEN), epoch_seconds)
        ).alias("settled"),
        F.min(F.when(is_delete(), epoch_seconds)).alias("deleted"),
        F.max(epoch_seconds).alias("last"),
    )
    reports = store(event_times, feed_end=F.max("last"))
    end_time = F.least("settled", "deleted", F.lit(reports.totals["feed_end"]))
    days = ((end_time - F.col("filed")) / _SECONDS_PER_DAY).cast("int")
    observed_reports = reports.frame.filter(end_time >= F.col("filed"))
    return observed_reports.select(
        "dr_no",
        days.alias("days"),
        F.col("settled").eqNullSafe(end_time).alias("resolved"),
    )


def estimate_survival_curve(changes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of reports ``still_open`` after each number of ``days``.

    Averaging only resolved reports would omit slow ones that are still open at the end of the feed.
    The unpartitioned windows only process one row per day.
    """
    exit_count = F.count("*").alias("ending")
    daily_counts = (
        compute_open_durations(changes)
        .groupBy("days")
        .agg(exit_count, F.count_if("resolved").alias("resolved"))
    )
    at_risk = F.sum("ending").over(Window.orderBy(F.desc("days"))).alias("at_risk")
    survival_probability = F.product(1 - F.col("resolved") / F.col("at_risk")).over(
        Window.orderBy("days")
    )
    return daily_counts.select("days", at_risk, "resolved").withColumn(
        "still_open", survival_probability
    )


def report_resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of new reports still open by days since filing."""
    return estimate_survival_curve(tables.changes(spark, folder))
