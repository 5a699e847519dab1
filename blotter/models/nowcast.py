"""Nowcast recent monthly incident counts by adjusting for reporting delays.

Uses the actuarial chain-ladder method: older months provide a growth (development) factor for each month
of delay, and each recent month's count is multiplied by its remaining factors.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_report_date
from blotter.functions.dates import absolute_month_index
from blotter.plans.scratch import store
from blotter.sources import tables


def nowcast(incidents: DataFrame, as_of: tuple[int, int] | None = None) -> DataFrame:
    """Nowcast each booking division's last twelve monthly totals at the end of the ``as_of`` (year, month).

    ``as_of`` defaults to the month of the latest report. ``reported_total`` counts reports up to that cutoff, and
    ``expected_total`` is estimated from the same data, accounting for all observed delays. ``final_total`` also
    includes later reports, for backtesting.
    """
    delay = absolute_month_index("reported") - absolute_month_index("day")
    by_delay = with_valid_report_date(incidents).groupBy(
        "area_name", absolute_month_index("day").alias("occurred"), delay.alias("delay")
    )
    stored = store(
        by_delay.agg(F.count("*").alias("incidents")),
        latest=F.expr("max(occurred + delay)"),
        longest=F.max("delay"),
    )
    as_of_month = (
        as_of[0] * 12 + as_of[1] - 1 if as_of else stored.totals["latest"] or 0
    )
    counts = stored.frame.withColumn("age", as_of_month - F.col("occurred")).filter(
        "age >= 0"
    )

    growth_factors = _estimate_growth_factors(counts, stored.totals["longest"] or 1)
    cumulative_factor = F.lit([math.prod(growth_factors[age:]) for age in range(12)])[
        F.col("age")
    ]
    reported_total = F.sum(F.expr("if(delay <= age, incidents, 0)")).alias(
        "reported_total"
    )
    monthly_totals = (
        counts.filter("age < 12")
        .groupBy("area_name", "age")
        .agg(reported_total, F.sum("incidents").alias("final_total"))
    )
    return monthly_totals.select(
        "area_name",
        ((as_of_month - F.col("age")) / 12).cast("int").alias("year"),
        ((as_of_month - F.col("age")) % 12 + 1).alias("month"),
        "reported_total",
        (F.col("reported_total") * cumulative_factor).alias("expected_total"),
        "final_total",
    )


def monthly_total_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident counts for the latest twelve months, adjusted for reporting delays."""
    return nowcast(tables.incidents(spark, folder))


def _estimate_growth_factors(counts: DataFrame, max_delay: int) -> list[float]:
    """Estimate the growth factor for each month of delay, pooling all months old enough to observe that delay."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(max_delay))).alias("step")
    pooled = (
        counts.groupBy("age", "delay")
        .agg(F.sum("incidents").alias("incidents"))
        .select("*", steps)
    )
    factor = F.sum("incidents") / F.sum(
        F.when(F.col("delay") < F.col("step"), F.col("incidents"))
    )
    factors = dict(
        pooled.filter("step BETWEEN delay AND age")
        .groupBy("step")
        .agg(factor)
        .collect()
    )
    return [factors.get(step) or 1.0 for step in range(1, max_delay + 1)]
