"""Clustering of reporting districts by the time-of-day distribution of their incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_period
from blotter.functions.clock import PERIODS
from blotter.operators.kmeans import with_clusters
from blotter.sources import tables

SHARE_COLUMNS = ("morning_share", "afternoon_share", "evening_share", "night_share")


def cluster_time_profiles(
    incidents: DataFrame, num_clusters: int = 4, min_incidents: int = 50
) -> DataFrame:
    """Return the share per period and ``cluster_no`` for each district with at least ``min_incidents`` incidents."""
    shares = (
        (F.count_if(F.col("period") == period.label) / F.count("*")).alias(name)
        for period, name in zip(PERIODS, SHARE_COLUMNS, strict=True)
    )
    districts = (
        with_valid_period(incidents.dropna(subset="rpt_dist_no"))
        .groupBy("rpt_dist_no")
        .agg(F.count("*").alias("crime_total"), *shares)
        .filter(F.col("crime_total") >= min_incidents)
    )
    return with_clusters(districts, SHARE_COLUMNS, num_clusters, "cluster_no")


def district_time_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group reporting districts into four clusters by the time-of-day distribution of their incidents."""
    return cluster_time_profiles(tables.incidents(spark, folder))
