"""The share of incidents that occur on the street in each period of the day.

``blotter street-share`` runs the report from the CSV extracts or their Parquet copy; see `blotter.jobs.cli`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import street_count_aggs, sum_counts
from blotter.functions.arithmetic import percent
from blotter.functions.clock import PERIODS, Period, period_of
from blotter.functions.text import parse_int
from blotter.plans.evaluation import with_computed
from blotter.sources import tables
from blotter.sources.sinks import Destination, WriteResult, publish_report

# Takes the time as an HHMM integer, or None if it is unparseable. Returns a label, or None to drop the row.
PeriodRule = Callable[[int | None], str | None]


def street_share(incidents: DataFrame, rule: PeriodRule | None = None) -> DataFrame:
    """Return ``period``, ``street_pct``, ``total_crimes`` and ``street_crimes`` for each period in the data.

    ``rule`` replaces the standard periods with a custom Python UDF. Incidents are pre-aggregated by raw
    time string, so parsing and the rule run once per distinct value instead of once per incident.
    """
    assign_period = period_of if rule is None else F.udf(rule, "string", useArrow=True)
    counts_by_time = incidents.groupBy("time_occ").agg(*street_count_aggs())
    labelled = with_computed(
        counts_by_time.withColumn("clock", parse_int("time_occ")),
        period=assign_period("clock"),
    )
    counts = (
        labelled.dropna(subset="period")
        .groupBy("period")
        .agg(*sum_counts("total_crimes", "street_crimes"))
    )
    return with_street_pct(counts)


def with_street_pct(counts: DataFrame) -> DataFrame:
    """Compute ``street_pct`` from each period's counts and select the report columns."""
    street_pct = F.round(percent("street_crimes", "total_crimes"), 3).alias(
        "street_pct"
    )
    return counts.select("period", street_pct, "total_crimes", "street_crimes")


def make_period_rule(periods: Sequence[Period]) -> PeriodRule:
    """Build a Python rule that maps HHMM times to the labels of the given periods."""
    period_ranges = [tuple(period) for period in periods]

    def rule(clock_time: int | None) -> str | None:
        if clock_time is None:
            return None
        for label, start, end in period_ranges:
            in_period = (
                start <= clock_time <= end
                if start <= end
                else not end < clock_time < start
            )
            if in_period:
                return label
        return None

    return rule


def write_street_share(
    incidents: DataFrame,
    destination: Destination,
    rule: PeriodRule | None = None,
    explain: bool = False,
) -> WriteResult:
    """Write the report sorted by street share, descending."""
    sort_order = [F.desc("street_pct"), "period"]
    job_name = "street_share_by_period" if rule is None else "street_share_user_rule"
    return publish_report(
        lambda: street_share(incidents, rule),
        sort_order,
        destination.folder(incidents.sparkSession, job_name),
        explain,
    )


def street_share_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of incidents on the street in each period of the day."""
    return write_street_share(
        tables.incidents(spark, folder), Destination.scratch(spark)
    ).rows


def street_share_user_rule(
    spark: SparkSession, folder: str, rule: PeriodRule | None = None
) -> DataFrame:
    """Report the street share with periods assigned by a Python rule, defaulting to the standard periods."""
    incidents = tables.incidents(spark, folder)
    return write_street_share(
        incidents, Destination.scratch(spark), rule or make_period_rule(PERIODS)
    ).rows
