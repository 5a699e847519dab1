"""Readers for source files in their published formats. Each returns the columns of the matching raw table.

A path may be a file, a directory or a glob on any file system that Spark can access.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from blotter.sources import schemas
from blotter.sources.geojson import read_census_geojson

SOURCE_FORMATS = ("csv", "parquet")

# Quotes inside a value are escaped by doubling; Spark expects a backslash by default. A file whose header
# differs from the others under its path fails the job instead of loading misaligned columns.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def read_incident_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read incident extracts as strings and union them by column name, filling missing columns with null.

    Records are single lines, which lets Spark split a large file across tasks.
    """
    extracts = [_read_csv(spark, path, schemas.INCIDENT_HEADERS) for path in paths]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), extracts)


def read_incident_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of the extracts that uses either the table's column names or the CSV headers."""
    return _with_column_names(spark.read.parquet(path), schemas.INCIDENT_HEADERS)


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-delimited income file as strings. Quoted values may span lines."""
    return _read_csv(spark, path, schemas.INCOME_HEADERS, sep=";", multiLine=True)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the police station file as strings."""
    return _read_csv(spark, path, schemas.STATION_HEADERS, multiLine=True)


class MissingSourceError(ValueError):
    """Raised when no path is configured for a source that a job requires."""

    def __init__(self, source: str) -> None:
        super().__init__(f"This job needs a path for {source}.")
        self.source = source


@dataclass(frozen=True)
class SourceFiles:
    """Source file paths. A job only needs paths for the sources that it reads."""

    incident_csv: Sequence[str] = ()
    incident_parquet: str | None = None
    census_geojson: str | None = None
    income_csv: str | None = None
    station_csv: str | None = None

    def incidents(self, spark: SparkSession, source_format: str) -> DataFrame:
        """Read incidents from the CSV extracts or their Parquet copy."""
        if source_format == "csv":
            return read_incident_csv(spark, self.required("incident_csv"))
        if source_format == "parquet":
            return read_incident_parquet(spark, self.required("incident_parquet"))
        raise ValueError(
            f"Unknown source format {source_format!r}; choose from {', '.join(SOURCE_FORMATS)}."
        )

    def blocks(self, spark: SparkSession) -> DataFrame:
        """Read the census block properties."""
        return read_census_geojson(spark, self.required("census_geojson"))

    def incomes(self, spark: SparkSession) -> DataFrame:
        """Read the income file."""
        return read_income_csv(spark, self.required("income_csv"))

    def stations(self, spark: SparkSession) -> DataFrame:
        """Read the police station file."""
        return read_station_csv(spark, self.required("station_csv"))

    def required(self, source: str) -> str | Sequence[str]:
        """Return the path or paths of a source, raising ``MissingSourceError`` if none is configured."""
        if not (paths := getattr(self, source)):
            raise MissingSourceError(source)
        return paths


def _read_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str], **options: str | bool
) -> DataFrame:
    return _with_column_names(
        spark.read.options(**CSV_READ_OPTIONS, **options).csv(path), headers
    )


def _with_column_names(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename known headers to their table column names, leaving other columns unchanged."""
    header_to_name = {header: name for name, header in headers.items()}
    return df.toDF(*(header_to_name.get(header, header) for header in df.columns))
