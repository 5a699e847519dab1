"""Test data builders and pure-Python reference implementations of library calculations."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.plans.literals import create_literal_table
from blotter.sources import schemas

# A few hours before daylight saving time starts in the test session's time zone.
FEED_START = datetime(2026, 3, 7, 22)

_FLAT_BLOCK_SCHEMA = ", ".join(
    [
        "feature_id bigint",
        *(
            f"{name} {data_type}"
            for name, data_type in schemas.BLOCK_PROPERTIES.items()
        ),
        f"polygons array<{schemas.POLYGON_TYPE}>",
    ]
)


def table(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_table(
        spark,
        [[record.get(name) for name in column_names] for record in records],
        schema,
    )


def incidents(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a raw incidents DataFrame, converting non-null values to strings."""
    string_records = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in records
    ]
    return table(spark, schemas.INCIDENT_SCHEMA, string_records)


def stations(spark: SparkSession, sites: list[tuple]) -> DataFrame:
    """Create a raw stations DataFrame from (division, lat, lon) tuples."""
    rows = [
        (division, *(None if value is None else str(value) for value in coordinates))
        for division, *coordinates in sites
    ]
    return create_literal_table(spark, rows, "division string, y string, x string")


def incomes(spark: SparkSession, zip_incomes: list[tuple]) -> DataFrame:
    """Create a raw incomes DataFrame from (ZIP code, median income) tuples."""
    return create_literal_table(
        spark, zip_incomes, "zip_code string, estimated_median_income string"
    )


def blocks(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a flattened census blocks DataFrame. ``feature_id`` defaults to the 1-based row number."""
    return table(
        spark,
        _FLAT_BLOCK_SCHEMA,
        [
            {"feature_id": feature_id, **row}
            for feature_id, row in enumerate(records, 1)
        ],
    )


def make_change_record(
    update_id: int,
    dr_no: str,
    op: str,
    hours: float,
    delay_hours: float = 0,
    **report: str,
) -> dict:
    """Build a record for a change made ``hours`` after ``FEED_START`` and published ``delay_hours`` later."""
    changed_at = FEED_START + timedelta(hours=hours)
    published_at = changed_at + timedelta(hours=delay_hours)
    return dict(
        update_id=update_id,
        dr_no=dr_no,
        op=op,
        changed_at=changed_at,
        published_at=published_at,
        **report,
    )


def changes(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a change feed DataFrame from records built by `make_change_record`."""
    return table(spark, schemas.CHANGE_SCHEMA, records)


def square(west: float, south: float, side: float = 1.0) -> list[list[float]]:
    """Return a closed, counter-clockwise square ring, with vertices rounded so adjacent squares share them exactly."""
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    return [
        [round(float(west + x * side), 6), round(float(south + y * side), 6)]
        for x, y in corners
    ]


def miles(lat: float, lon: float, to_lat: float, to_lon: float) -> float:
    """Compute the great-circle distance in miles using unit vectors, independently of the library's formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    a = to_unit_vector(lat, lon)
    b = to_unit_vector(to_lat, to_lon)
    return (
        3958.8
        * 2
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b]))
    )


def corrupt_non_matching_files(files: Iterable[Path], column: str, values: set) -> int:
    """Corrupt the Parquet files whose ``column`` contains none of ``values``, so a job fails unless it skips them."""
    non_matching_files = [
        file
        for file in files
        if not values & set(parquet.read_table(file)[column].to_pylist())
    ]
    for file in non_matching_files:
        file.write_bytes(b"spoilt for the test")
    return len(non_matching_files)


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
