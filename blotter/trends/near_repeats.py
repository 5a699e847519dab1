"""Near-repeat analysis: incidents that occur close to and soon after another of the same offence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date, with_valid_coordinates, sum_counts
from blotter.operators.cells import CellGrid
from blotter.operators.proximity import SiteGroups
from blotter.plans.scratch import store
from blotter.sources import tables


def count_near_repeats(
    incidents: DataFrame, radius_miles: float = 0.25, lookback_days: int = 14
) -> DataFrame:
    """Count incidents, near repeats and same-point repeats per year and offence.

    A near repeat follows the same offence by 1 to ``lookback_days`` days, within ``radius_miles``. Only the
    existence of a prior incident matters, so the search stops at the first match and never enumerates pairs.
    """
    location_offence_keys = ["lat", "lon", "crm_cd"]
    day = F.col("day_number")
    stored_events = store(
        with_valid_date(with_valid_coordinates(incidents.dropna(subset="crm_cd")))
        .groupBy(*location_offence_keys, F.unix_date("day").alias("day_number"))
        .agg(F.count("*").alias("incidents"))
        .withColumn(
            "same_point",
            F.lag(day + lookback_days).over(
                Window.partitionBy(*location_offence_keys).orderBy(day)
            )
            >= day,
        )
        .fillna({"same_point": False})
    )
    events = stored_events.frame

    # Grid cells and time buckets are several times the search range, so each event probes only a few of them.
    grid = CellGrid(4 * radius_miles)
    bucket_days = 4 * lookback_days
    prior_events = events.select(
        grid.cell_of("lat", "lon").alias("cell"),
        F.floor(day / bucket_days).alias("stretch"),
        "crm_cd",
        day.alias("site_day"),
        F.col("lat").alias("site_lat"),
        F.col("lon").alias("site_lon"),
    )
    probes = grid.with_cells_near(
        events.filter("NOT same_point"), "lat", "lon", radius_miles, "cell"
    ).withColumn(
        "stretch",
        F.explode(
            F.sequence(
                F.floor((day - lookback_days) / bucket_days),
                F.floor((day - 1) / bucket_days),
            )
        ),
    )
    matched_events = SiteGroups(
        stored_events.narrowed(prior_events, added_columns=2),
        ["cell", "stretch", "crm_cd"],
    ).reached_by(
        probes,
        radius_miles,
        condition=(day - F.col("site_day")).between(1, lookback_days),
    )

    same_point_count = F.when(F.col("same_point"), F.col("incidents"))
    year = F.year(F.date_from_unix_date(day))
    partial_counts = events.select(
        year, "crm_cd", "incidents", same_point_count, same_point_count
    ).union(
        matched_events.select(*events.columns)
        .distinct()
        .select(year, "crm_cd", F.lit(0), "incidents", F.lit(0))
    )
    count_columns = ["crime_total", "near_repeats", "same_point_repeats"]
    return (
        partial_counts.toDF("year", "crm_cd", *count_columns)
        .groupBy("year", "crm_cd")
        .agg(*sum_counts(*count_columns))
    )


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts of incidents that follow the same offence within a quarter of a mile and two weeks."""
    return count_near_repeats(tables.incidents(spark, folder))
