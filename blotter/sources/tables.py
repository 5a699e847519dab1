"""Readers for the raw tables, each stored as ``<folder>/<name>.parquet``.

Explicit schemas avoid one schema inference job per table. Parquet columns are resolved by name,
so a column missing from an extract is null in that extract's rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import schemas

EXTRACTS = ("crime_archive", "crime_recent")


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Read both incident extracts, unioned by column name."""
    return _read_tables(spark, folder, schemas.INCIDENT_SCHEMA, *EXTRACTS)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one incident extract with its own schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the incident extracts into a dict keyed by name."""
    return {name: read_extract(spark, folder, name) for name in EXTRACTS}


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change feed of inserted, updated and deleted reports."""
    return _read_tables(spark, folder, schemas.CHANGE_SCHEMA, "crime_updates")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed lines of the incident CSV files."""
    return _read_tables(spark, folder, schemas.CSV_LINE_SCHEMA, "crime_csv_lines")


def blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the census blocks and flatten them with `flatten_blocks`."""
    return flatten_blocks(
        _read_tables(spark, folder, schemas.BLOCK_SCHEMA, "census_blocks")
    )


def flatten_blocks(nested_df: DataFrame) -> DataFrame:
    """Flatten stored blocks for analysis into ``feature_id``, one column per property, and ``polygons``."""
    return nested_df.selectExpr(
        "feature_id", "properties.*", "geometry.coordinates AS polygons"
    )


def nest_blocks(flat_df: DataFrame) -> DataFrame:
    """Convert the output of `flatten_blocks` back to the nested storage schema."""
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), F.col("polygons").alias("coordinates")
    )
    return flat_df.select(
        "feature_id",
        F.struct(*schemas.BLOCK_PROPERTIES).alias("properties"),
        F.when(F.col("polygons").isNotNull(), geometry).alias("geometry"),
    )


def read_census_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed GeoJSON documents containing recounted census blocks."""
    return _read_tables(spark, folder, schemas.DOCUMENT_SCHEMA, "census_files")


def incomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the income table with all columns as strings."""
    return _read_tables(spark, folder, schemas.INCOME_SCHEMA, "zip_income")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the police station table with all columns as strings."""
    return _read_tables(spark, folder, schemas.STATION_SCHEMA, "police_stations")


def _read_tables(
    spark: SparkSession, folder: str, schema: str, *names: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *(f"{folder}/{name}.parquet" for name in names)
    )
