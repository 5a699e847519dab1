"""Metrics for the concentration of incidents by address."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_address
from blotter.sources import tables


def compute_concentration(incidents: DataFrame) -> DataFrame:
    """Compute each booking division's Gini coefficient and the fewest addresses that cover half its incidents.

    Both are derived from a histogram of incidents per address, which avoids sorting the addresses.
    A division with n incidents has at most sqrt(2n) distinct counts.
    """
    histogram = (
        with_valid_address(incidents.dropna(subset="area_name"))
        .groupBy("area_name", "address_key")
        .agg(F.count("*").alias("each"))
        .groupBy("area_name", "each")
        .agg(F.count("*").alias("addresses"), F.sum("each").alias("incidents"))
    )
    count_desc_window = Window.partitionBy("area_name").orderBy(F.desc("each"))
    full_window = count_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    address_count = F.col("addresses")
    incident_count = F.col("incidents")
    cumulative = histogram.withColumns(
        {
            "busier": F.sum(address_count).over(count_desc_window) - address_count,
            "short_of_half": F.sum(incident_count).over(full_window) / 2
            - (F.sum(incident_count).over(count_desc_window) - incident_count),
        }
    )
    addresses_for_half = F.when(
        F.col("short_of_half") > 0,
        F.col("busier") + F.ceil(F.col("short_of_half") / F.col("each")),
    )
    mean_rank = F.sum(incident_count * (F.col("busier") + address_count / 2)) / F.sum(
        incident_count
    )
    return cumulative.groupBy("area_name").agg(
        F.sum(incident_count).alias("crime_count"),
        F.sum(address_count).alias("address_count"),
        F.max(addresses_for_half).alias("addresses_for_half"),
        (1 - 2 * mean_rank / F.sum(address_count)).alias("gini"),
    )


def address_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Report incident concentration by address in each booking division, for sizing targeted patrols."""
    return compute_concentration(tables.incidents(spark, folder))
