"""Monthly and daily incident time series.

Each series is aggregated to one row per month or day before any window function runs, so window partition
size is bounded by the date range, regardless of the incident volume of a division, district or address.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_address,
    with_valid_date,
    with_valid_report_date,
)
from blotter.functions.arithmetic import percent
from blotter.functions.dates import absolute_month_index
from blotter.sources import tables


def compute_monthly_trend(incidents: DataFrame) -> DataFrame:
    """Compute gap-filled monthly counts per booking division, with trailing 12-month totals and year-over-year change."""
    counts = (
        with_valid_date(incidents.filter(F.col("area_name").isNotNull()))
        .groupBy("area_name", absolute_month_index("day").alias("counted_month"))
        .agg(F.count("*").alias("counted"))
    )
    month = F.col("month_number")
    observed_month = F.col("counted_month")
    gap_end = F.lead(observed_month - 1).over(
        Window.partitionBy("area_name").orderBy(observed_month)
    )
    series = (
        counts.withColumn("gap_end", F.coalesce(gap_end, observed_month))
        .withColumn("month_number", F.explode(F.sequence(observed_month, "gap_end")))
        .withColumn(
            "crime_total",
            F.when(month == observed_month, F.col("counted")).otherwise(0),
        )
    )
    area_window = Window.partitionBy("area_name").orderBy(month)
    return series.select(
        "area_name",
        (month / 12).cast("int").alias("year"),
        (month % 12 + 1).alias("month"),
        "crime_total",
        F.sum("crime_total")
        .over(area_window.rowsBetween(-11, 0))
        .alias("trailing_total"),
        F.lag("crime_total", 12).over(area_window).alias("total_year_before"),
    ).withColumn(
        "change_pct",
        percent(F.col("crime_total") - F.col("total_year_before"), "total_year_before"),
    )


def detect_daily_spikes(
    incidents: DataFrame,
    lookback_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 5,
) -> DataFrame:
    """Find days on which a district had at least ``min_incidents`` incidents and a z-score above ``z_threshold``.

    The baseline is the previous ``lookback_days`` days, with days without incidents counted as 0.
    The comparison uses integer arithmetic, so rounding never flags a day that is exactly at the threshold.
    """
    daily_counts = (
        with_valid_date(incidents.filter(F.col("rpt_dist_no").isNotNull()))
        .groupBy("rpt_dist_no", F.col("day").alias("occurred_on"))
        .agg(F.count("*").alias("crime_total"))
    )
    baseline_window = (
        Window.partitionBy("rpt_dist_no")
        .orderBy(F.unix_date("occurred_on"))
        .rangeBetween(-lookback_days, -1)
    )
    count = F.col("crime_total")
    candidates = daily_counts.withColumns(
        {
            "total": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    ).filter(count >= min_incidents)
    total, sum_squares = (
        F.coalesce(name, F.lit(0)).cast("decimal(19,0)")
        for name in ("total", "squares")
    )
    scaled_deviation = count * lookback_days - total
    scaled_variance = sum_squares * lookback_days - total * total
    return candidates.filter(
        (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        "rpt_dist_no",
        "occurred_on",
        "crime_total",
        (total.cast("double") / lookback_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / lookback_days).alias("baseline_stddev"),
    )


def find_address_episodes(
    incidents: DataFrame, max_gap_days: int = 14, min_incidents: int = 3
) -> DataFrame:
    """Sessionize incidents by address into episodes of at least ``min_incidents``, with no gap over ``max_gap_days``."""
    daily_counts = (
        with_valid_address(with_valid_date(incidents))
        .groupBy("address_key", "day")
        .agg(F.count("*").alias("incidents"))
    )
    address_window = Window.partitionBy("address_key").orderBy("day")
    return (
        daily_counts.withColumn(
            "after_pause",
            F.datediff("day", F.lag("day").over(address_window)) > max_gap_days,
        )
        .withColumn(
            "episode",
            F.count_if("after_pause").over(
                address_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("address_key", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("incidents").alias("crime_count"),
            F.count("*").alias("active_days"),
        )
        .filter(F.col("crime_count") >= min_incidents)
        .drop("episode")
    )


def compute_delay_percentiles(incidents: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from occurrence to report, by year and offence.

    Percentiles are derived from a histogram of whole-day delays, which avoids sorting each group's incidents.
    """
    delay = F.datediff("reported", "day").alias("delay")
    histogram = (
        with_valid_report_date(incidents)
        .groupBy(F.year("day").alias("year"), "crm_cd", delay)
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("reported") > F.last_day("day")).alias("in_later_month"),
        )
    )
    delay_window = Window.partitionBy("year", "crm_cd").orderBy("delay")
    cumulative_window = delay_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("incidents")
    cumulative = histogram.withColumns(
        {"so_far": count.over(cumulative_window), "total": count.over(full_window)}
    )
    percentiles = (
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percentile, F.col("delay"))
        ).alias(name)
        for name, percentile in (
            ("median_days", 50),
            ("p90_days", 90),
            ("p99_days", 99),
        )
    )
    return cumulative.groupBy("year", "crm_cd").agg(
        F.sum("incidents").alias("crime_total"),
        *percentiles,
        F.sum("in_later_month").alias("later_month_count")
    )


def area_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report each booking division's monthly counts, trailing 12-month total and year-over-year change."""
    return compute_monthly_trend(tables.incidents(spark, folder))


def district_daily_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Report days on which a reporting district's incident count spiked relative to its previous four weeks."""
    return detect_daily_spikes(tables.incidents(spark, folder))


def repeat_address_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report episodes of repeated incidents at the same address."""
    return find_address_episodes(tables.incidents(spark, folder))


def report_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return reporting delay percentiles, for estimating when a month's count is complete."""
    return compute_delay_percentiles(tables.incidents(spark, folder))
