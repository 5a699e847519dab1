"""Date normalization and coordinate imputation for incidents that the reports could not otherwise use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_address,
    has_valid_coordinates,
    with_valid_coordinates,
    with_coordinates,
)
from blotter.functions.dates import iso_timestamp, named_timestamp, slash_timestamp
from blotter.functions.text import address_key, is_blank
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.sources import tables


def normalize_dates(incidents: DataFrame) -> DataFrame:
    """Return each incident's ``date_form`` (iso, slash, named, missing or unreadable) and parsed ``occurred_at``."""
    raw_date = F.col("date_occ")
    parsed = with_computed(
        incidents,
        occurred_at=F.coalesce(
            iso_timestamp(raw_date),
            slash_timestamp(raw_date),
            named_timestamp(raw_date),
        ),
    )
    date_format = (
        F.when(
            F.col("occurred_at").isNull(),
            F.when(is_blank(raw_date), "missing").otherwise("unreadable"),
        )
        .when(raw_date.contains("-"), "iso")
        .when(raw_date.contains("/"), "slash")
        .otherwise("named")
    )
    return parsed.select(
        "dr_no", "date_occ", date_format.alias("date_form"), "occurred_at"
    )


def impute_coordinates(incidents: DataFrame) -> DataFrame:
    """Return incidents without valid coordinates, imputing the most frequent point for their address.

    ``support`` is the number of reports with that address and point. If there are none, it is 0 and the
    coordinates are null. Ties are broken by lowest latitude, then longitude.
    """
    point_counts = (
        with_valid_address(with_valid_coordinates(incidents))
        .groupBy("address_key", "lat", "lon")
        .agg(F.count("*").alias("support"))
    )
    most_frequent = F.min(F.struct(-F.col("support"), "lat", "lon", "support")).alias(
        "winner"
    )
    address_lookup = (
        point_counts.groupBy("address_key")
        .agg(most_frequent)
        .select("address_key", "winner.lat", "winner.lon", "winner.support")
    )
    invalid_incidents = with_coordinates(incidents).filter(
        ~F.coalesce(has_valid_coordinates(), F.lit(False))
    )
    to_impute = invalid_incidents.select(
        "dr_no", address_key("address").alias("address_key")
    )
    return lookup_join(to_impute, address_lookup, ["address_key"], "left").fillna(
        {"support": 0}
    )


def incident_dates_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse occurrence dates in all the formats that the extracts use."""
    return normalize_dates(tables.incidents(spark, folder))


def missing_coordinates_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing or invalid coordinates from other reports at the same address."""
    return impute_coordinates(tables.incidents(spark, folder))
