"""Jobs that convert the incident extracts to Parquet, with either string or typed columns."""

import logging
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date
from blotter.functions.clock import period_of
from blotter.functions.dates import iso_date
from blotter.functions.text import parse_int, parse_number
from blotter.sources import tables
from blotter.sources.files import SourceFiles
from blotter.sources.sinks import Destination, WriteResult, publish_table

_log = logging.getLogger(__name__)


class TypedTable(NamedTuple):
    """Write results for the typed incidents and the raw rows quarantined for a missing or invalid date."""

    typed: WriteResult
    quarantine: WriteResult


def convert_to_parquet(spark: SparkSession, files: SourceFiles) -> WriteResult:
    """Overwrite the Parquet copy with the CSV extracts, keeping every column as a string."""
    source_paths = files.required("incident_csv")
    target_path = files.required("incident_parquet")
    if any(PurePosixPath(path).is_relative_to(target_path) for path in source_paths):
        raise ValueError(
            f"Replacing {target_path} would destroy the extracts inside it."
        )
    _log.info("Converting %s", ", ".join(source_paths))
    return publish_table(lambda: files.incidents(spark, "csv"), target_path)


def cast_incident_columns(incidents: DataFrame) -> DataFrame:
    """Return incidents that have a valid date, with typed date, year, time, period and coordinate columns."""
    parsed_df = with_valid_date(incidents).withColumn("time_occ", parse_int("time_occ"))
    return parsed_df.select(
        "dr_no",
        F.col("day").alias("occurred_on"),
        F.year("day").alias("year"),
        "time_occ",
        period_of("time_occ").alias("period"),
        "premis_desc",
        parse_number("lat").alias("lat"),
        parse_number("lon").alias("lon"),
    )


def write_typed_table(incidents: DataFrame, destination: Destination) -> TypedTable:
    """Write typed incidents partitioned by year for partition pruning, and quarantine rows without a valid date."""
    folder = destination.folder(incidents.sparkSession, "crime_typed_table")
    return TypedTable(
        typed=publish_table(
            lambda: cast_incident_columns(incidents),
            f"{folder}/typed",
            partition_by=["year"],
        ),
        quarantine=publish_table(
            lambda: incidents.filter(iso_date("date_occ").isNull()),
            f"{folder}/quarantine",
        ),
    )


def crime_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return typed incidents partitioned by year, quarantining rows without a valid date."""
    return write_typed_table(
        tables.incidents(spark, folder), Destination.scratch(spark)
    ).typed.rows
