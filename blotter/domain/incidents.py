"""Transformations of raw, string-typed incidents. Each ``with_valid_*`` adds parsed columns and drops invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import minute_of_day, period_of
from blotter.functions.dates import iso_date
from blotter.functions.geo import is_lat_lon_in_range
from blotter.functions.grids import map_cell
from blotter.functions.text import address_key, as_column, parse_int, parse_number
from blotter.plans.evaluation import with_computed

# The `premis_desc` value for street incidents. Matching is case- and whitespace-sensitive.
STREET = "STREET"


def with_valid_date(incidents: DataFrame) -> DataFrame:
    """Parse ``date_occ`` into ``day``, dropping rows without a valid ISO date."""
    return _with_non_null_column(incidents, "day", iso_date("date_occ"))


def with_valid_report_date(incidents: DataFrame) -> DataFrame:
    """Add ``day`` and ``reported``, keeping rows where both are valid ISO dates and ``reported >= day``."""
    return with_computed(
        with_valid_date(incidents), reported=iso_date("date_rptd")
    ).filter(F.col("reported") >= F.col("day"))


def with_valid_period(incidents: DataFrame) -> DataFrame:
    """Add the ``period`` of the day, dropping rows whose time matches no period."""
    parsed = with_computed(incidents, clock=parse_int("time_occ"))
    return (
        parsed.withColumn("period", period_of("clock"))
        .dropna(subset="period")
        .drop("clock")
    )


def with_valid_time(incidents: DataFrame) -> DataFrame:
    """Add ``minute`` (minutes since midnight), dropping rows without a valid time."""
    parsed = with_computed(incidents, minute=parse_int("time_occ"))
    return parsed.withColumn("minute", minute_of_day("minute")).dropna(subset="minute")


def with_valid_address(incidents: DataFrame) -> DataFrame:
    """Add the normalized ``address_key``, dropping rows without an address."""
    return _with_non_null_column(incidents, "address_key", address_key("address"))


def with_coordinates(incidents: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` as doubles, keeping all rows. Unparseable values become null."""
    return with_computed(incidents, lat=parse_number("lat"), lon=parse_number("lon"))


def has_valid_coordinates() -> Column:
    """Check that numeric ``lat`` and ``lon`` are in range and not (0, 0), the sentinel for an unknown location."""
    return is_lat_lon_in_range("lat", "lon") & (
        (F.col("lat") != 0) | (F.col("lon") != 0)
    )


def with_valid_coordinates(incidents: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` as doubles, dropping rows without valid coordinates."""
    return with_coordinates(incidents).filter(has_valid_coordinates())


def with_map_cells(incidents: DataFrame) -> DataFrame:
    """Add ``cell_y`` and ``cell_x`` on the 1/200-degree grid, dropping rows without valid coordinates."""
    valid_incidents = with_valid_coordinates(
        incidents.withColumns({"cell_y": F.col("lat"), "cell_x": F.col("lon")})
    )
    return valid_incidents.withColumns(
        {"cell_y": map_cell("lat", "cell_y"), "cell_x": map_cell("lon", "cell_x")}
    )


def count_incidents_per_location(incidents: DataFrame) -> DataFrame:
    """Return the ``crime_count`` for each distinct location (``lat``, ``lon``).

    Spatial operations start from this aggregate so their cost scales with locations rather than incidents.
    """
    return (
        with_valid_coordinates(incidents)
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("crime_count"))
    )


def street_count_aggs() -> tuple[Column, Column]:
    """Return the ``total_crimes`` and ``street_crimes`` aggregates. Unknown premises count as non-street."""
    return F.count("*").alias("total_crimes"), F.count_if(
        F.col("premis_desc") == STREET
    ).alias("street_crimes")


def sum_counts(*columns: str) -> list[Column]:
    """Return aggregates that sum partial counts, keeping the column names and defaulting to 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def incident_weighted_mean(value: Column | str) -> Column:
    """Return the mean of ``value`` across locations, weighted by ``crime_count``."""
    return F.sum(F.col("crime_count") * as_column(value)) / F.sum("crime_count")


def _with_non_null_column(incidents: DataFrame, name: str, value: Column) -> DataFrame:
    return with_computed(incidents, **{name: value}).filter(F.col(name).isNotNull())
