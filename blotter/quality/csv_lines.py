"""Parsing and schema drift detection for raw incident CSV files whose headers vary by source.

The input has one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Line 1 of a file
is its header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_fields import split_raw_fields, unquoted
from blotter.functions.text import ascii_upper, empty_to_null
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import store
from blotter.sources import tables
from blotter.sources.schemas import INCIDENT_HEADERS

REPORT_COLUMNS = ("dr_no", "date_occ", "time_occ", "premis_desc", "lat", "lon")

_BYTE_ORDER_MARK = "\ufeff"


def parse_lines(lines: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Parse each data line into its ``shape`` (ok, short, long or broken) and the requested columns.

    Columns are matched by header, ignoring case. Broken lines, and lines under a missing or malformed header,
    have null values. Column positions are resolved per file first, which avoids grouping a file into one task.
    """
    headers = _parse_headers(lines.filter(F.col("line_no") == 1)).withColumn(
        "names", F.transform("header", ascii_upper)
    )
    positions = (
        F.array_position("names", INCIDENT_HEADERS[name].upper())
        .cast("int")
        .alias(name)
        for name in columns
    )
    layouts = headers.select("file_name", F.size("header").alias("width"), *positions)
    joined = lookup_join(lines.filter(_is_data_line()), layouts, ["file_name"], "left")
    tokenized = with_computed(
        joined, fields=F.when(F.col("width").isNotNull(), split_raw_fields("line_text"))
    )
    parse_status = (
        F.when(F.col("fields").isNull(), "broken")
        .when(F.size("fields") < F.col("width"), "short")
        .when(F.size("fields") > F.col("width"), "long")
        .otherwise("ok")
    )
    values = (
        empty_to_null(unquoted(F.get("fields", F.col(name) - 1))).alias(name)
        for name in columns
    )
    return tokenized.select("line_id", parse_status.alias("shape"), *values)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """For each header name, count the files that contain it and the files and data lines that do not."""
    files = store(
        _parse_headers(lines, F.count_if(_is_data_line()).alias("lines")),
        lines=F.sum("lines"),
    )
    file_columns = files.frame.select(
        F.explode(F.array_distinct("header")).alias("column_name"), "lines"
    )
    return (
        file_columns.filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("files_with"),
            (files.rows - F.count("*")).alias("files_without"),
            ((files.totals["lines"] or 0) - F.sum("lines")).alias("lines_without"),
        )
    )


def crime_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw incident CSV files into one table by column name, flagging malformed lines."""
    return parse_lines(tables.read_csv_lines(spark, folder))


def crime_csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift across the incident files and how many lines a union would fill with nulls."""
    return detect_header_drift(tables.read_csv_lines(spark, folder))


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _parse_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with a valid header, with its column names in the ``header`` array."""
    first_line = F.min_by("line_text", F.when(F.col("line_no") == 1, F.col("line_id")))
    header_text = F.regexp_replace(first_line, f"^{_BYTE_ORDER_MARK}", "").alias("text")
    files = lines.groupBy("file_name").agg(header_text, *extra_aggs)
    parsed = with_computed(
        files.filter(F.col("text") != ""),
        header=F.transform(split_raw_fields("text"), unquoted),
    )
    return parsed.filter(F.col("header").isNotNull()).drop("text")
