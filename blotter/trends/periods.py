"""Incident distributions by period of day and hour of week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_date,
    with_valid_period,
    street_count_aggs,
    sum_counts,
    with_valid_time,
)
from blotter.functions.arithmetic import percent
from blotter.operators.ranking import top_n_per_group
from blotter.sources import tables

_HOURS_PER_WEEK = 7 * 24


def find_top_premises(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` premises types in each period, with their share of the period's incidents."""
    counts = (
        with_valid_period(incidents)
        .groupBy("period", "premis_desc")
        .agg(F.count("*").alias("crime_count"))
    )
    totals = counts.groupBy("period").agg(F.sum("crime_count").alias("period_total"))
    # Sort null premises last and drop them after ranking, so both uses of the counts share one scan.
    sort_order = [F.col("premis_desc").isNull(), F.desc("crime_count"), "premis_desc"]
    top_premises = top_n_per_group(counts, ["period"], sort_order, top_n).dropna(
        subset="premis_desc"
    )
    return top_premises.join(totals, "period").select(
        "period",
        "ranking",
        "premis_desc",
        "crime_count",
        percent("crime_count", "period_total").alias("share_pct"),
    )


def compute_street_share_cube(incidents: DataFrame) -> DataFrame:
    """Compute the street crime share by year, booking division and period, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for division and 1 for period.
    Counts are pre-aggregated so that the cube does not expand every incident into eight rows.
    """
    dimensions = ["year", "area_name", "period"]
    base_counts = (
        with_valid_period(with_valid_date(incidents))
        .withColumn("year", F.year("day"))
        .groupBy(*dimensions)
        .agg(*street_count_aggs())
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        *sum_counts("total_crimes", "street_crimes")
    )
    street_pct = percent("street_crimes", "total_crimes").alias("street_pct")
    return cube.select(
        "total_level", *dimensions, "total_crimes", "street_crimes", street_pct
    )


def compute_hour_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Compute each booking division's incident counts and shares for all 168 hours of the week."""
    hour_of_week = F.weekday("day") * 24 + (F.col("minute") / 60).cast("int")
    valid_incidents = with_valid_time(
        with_valid_date(incidents.filter(F.col("area_name").isNotNull()))
    )
    counts = valid_incidents.groupBy("area_name", hour_of_week.alias("slot")).agg(
        *street_count_aggs()
    )
    area_profiles = counts.groupBy("area_name").agg(
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("total_crimes", "street_crimes")))
        ).alias("week"),
        F.sum("total_crimes").alias("week_total"),
    )
    slot = F.col("slot")
    total_count, street_count = (
        F.coalesce(F.col("week")[slot][name], F.lit(0))
        for name in ("total_crimes", "street_crimes")
    )
    return area_profiles.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    ).select(
        "area_name",
        ((slot / 24).cast("int") + 1).alias("weekday"),
        (slot % 24).alias("hour"),
        total_count.alias("total_crimes"),
        street_count.alias("street_crimes"),
        (total_count / F.col("week_total")).alias("week_share"),
    )


def top_premises_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Report the five most common premises types in each period of the day."""
    return find_top_premises(tables.incidents(spark, folder))


def street_share_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Report the street crime share by year, booking division and period, with subtotals and the grand total."""
    return compute_street_share_cube(tables.incidents(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each booking division's incidents by hour of the week, for shift planning."""
    return compute_hour_of_week_profile(tables.incidents(spark, folder))
