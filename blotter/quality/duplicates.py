"""Detection of duplicates that inflate counts: repeated report numbers, or one event under several numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import (
    with_valid_date,
    with_valid_coordinates,
    sum_counts,
    with_valid_time,
)
from blotter.functions.text import trim_whitespace
from blotter.operators.repeats import find_duplicate_candidates
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint
from blotter.sources import tables

# Two rows of a report are the same version if they match on these columns.
VERSION_COLUMNS = ("date_occ", "time_occ", "premis_desc", "lat", "lon")


def find_duplicate_report_numbers(archive: DataFrame, recent: DataFrame) -> DataFrame:
    """Return each duplicated ``dr_no`` with its row count per extract, version count and differing columns."""
    combined = archive.select(
        "dr_no", *VERSION_COLUMNS, F.lit(True).alias("archived")
    ).union(recent.select("dr_no", *VERSION_COLUMNS, F.lit(False)))
    versions = (
        find_duplicate_candidates(
            combined.filter(F.col("dr_no").isNotNull()), ["dr_no"]
        )
        .groupBy("dr_no", *VERSION_COLUMNS)
        .agg(
            F.count_if("archived").alias("archive_rows"),
            F.count_if(~F.col("archived")).alias("recent_rows"),
        )
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        versions.groupBy("dr_no")
        .agg(
            *sum_counts("archive_rows", "recent_rows"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(get_name_if_conflicting, VERSION_COLUMNS)).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("archive_rows") + F.col("recent_rows") > 1)
    )


def find_near_duplicate_reports(
    incidents: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Return each ``dr_no`` that matches a lower report number, with the lowest match as ``first_dr_no``.

    Rows match on day, offence and location with times at most ``tolerance_minutes`` apart. Matching is not
    transitive. Only the lowest number in each minute can be a ``first_dr_no``, so the window runs over
    at most 1,440 rows per day, offence and location, and no pairwise comparison is needed.
    """
    event_keys = ["day", "crm_cd", "lat", "lon"]
    # Duplicates also match on these leniently parsed blocking keys, so only candidates need strict parsing.
    blocking_keys = [
        F.substring(trim_whitespace("date_occ"), 1, len("yyyy-MM-dd")),
        "crm_cd",
    ]
    blocking_keys += [F.col(axis).try_cast("double") for axis in ("lat", "lon")]
    projected = incidents.select(
        "dr_no", "date_occ", "time_occ", "crm_cd", "lat", "lon"
    )
    candidates = find_duplicate_candidates(projected.dropna(), blocking_keys)
    parsed = checkpoint(
        with_valid_time(with_valid_date(with_valid_coordinates(candidates))).select(
            *event_keys, "minute", "dr_no"
        )
    )
    time_window = (
        Window.partitionBy(*event_keys)
        .orderBy("minute")
        .rangeBetween(-tolerance_minutes, tolerance_minutes)
    )
    first_reports = (
        parsed.groupBy(*event_keys, "minute")
        .agg(F.min("dr_no").alias("smallest"), F.max("dr_no").alias("largest"))
        .withColumn("first_dr_no", F.min("smallest").over(time_window))
        .filter(F.col("first_dr_no") < F.col("largest"))
        .drop("smallest", "largest")
    )
    duplicates = lookup_join(
        parsed,
        first_reports,
        [*event_keys, "minute"],
        condition=F.col("first_dr_no") < F.col("dr_no"),
    )
    return duplicates.groupBy("dr_no").agg(F.min("first_dr_no").alias("first_dr_no"))


def repeated_incident_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicated report numbers, distinguishing repeats of one version from conflicting versions."""
    return find_duplicate_report_numbers(*tables.read_extracts(spark, folder).values())


def double_entered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that were probably entered twice under different report numbers."""
    return find_near_duplicate_reports(tables.incidents(spark, folder))
