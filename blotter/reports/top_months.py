"""The months with the most incidents in each year, through the DataFrame API or Spark SQL.

``blotter top-months`` runs the report from the CSV extracts or their Parquet copy; see `blotter.jobs.cli`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date, sum_counts
from blotter.functions.dates import iso_timestamp
from blotter.operators.ranking import top_n_per_group
from blotter.sources import tables
from blotter.sources.sinks import Destination, WriteResult, publish_report

CRIME_VIEW = "crime"

TOP_MONTHS_STATEMENT = f"""
SELECT *
FROM (
    SELECT year, month, count(*) AS crime_total,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, month DESC) AS ranking
    FROM {CRIME_VIEW}
    GROUP BY year, month
)
WHERE ranking <= 3
"""


def extract_year_and_month() -> tuple[Column, Column]:
    """Return ``year`` and ``month`` columns derived from an incident's ``day``."""
    return F.year("day").alias("year"), F.month("day").alias("month")


def compute_monthly_totals(incidents: DataFrame) -> DataFrame:
    """Return ``crime_total`` for each ``year`` and ``month`` with at least one incident.

    Incidents are pre-aggregated by raw date string, so each distinct value is parsed once.
    """
    counts_by_date = incidents.groupBy("date_occ").agg(
        F.count("*").alias("crime_total")
    )
    return (
        with_valid_date(counts_by_date)
        .groupBy(*extract_year_and_month())
        .agg(*sum_counts("crime_total"))
    )


def rank_months(
    monthly_totals: DataFrame,
    top: int = 3,
    within: Sequence[str] = ("year",),
    total: str = "crime_total",
) -> DataFrame:
    """Return the ``top`` months per group (year by default) with their ``ranking``. Later months win ties."""
    return top_n_per_group(
        monthly_totals, within, [F.desc(total), F.desc("month")], top
    )


def top_months(incidents: DataFrame, top: int = 3) -> DataFrame:
    """Return ``year``, ``month``, ``crime_total`` and ``ranking`` for each year's top months by incident count."""
    return rank_months(compute_monthly_totals(incidents), top)


def register_crime_view(incidents: DataFrame) -> None:
    """Register incidents with valid dates as temp view ``crime``, adding ``occurred_at``, ``year`` and ``month``."""
    view = with_valid_date(incidents).select(
        "*", iso_timestamp("date_occ").alias("occurred_at"), *extract_year_and_month()
    )
    view.drop("day").createOrReplaceTempView(CRIME_VIEW)


def query_crime_view(
    incidents: DataFrame, statement: str = TOP_MONTHS_STATEMENT
) -> DataFrame:
    """Register the ``crime`` view and run a SQL statement against it."""
    register_crime_view(incidents)
    return incidents.sparkSession.sql(statement)


def write_top_months(
    incidents: DataFrame,
    destination: Destination,
    statement: str | None = None,
    explain: bool = False,
) -> WriteResult:
    """Write the report sorted by year, then by incident count descending.

    If given, ``statement`` defines the report as a SQL query on the ``crime`` view. A custom query may return
    any columns, and its ``ORDER BY`` determines the output order.
    """
    if statement is None:
        job_name = "top_months_per_year"
        build_report = partial(top_months, incidents)
    else:
        job_name = "top_months_per_year_sql"
        build_report = partial(query_crime_view, incidents, statement)
    sort_order = (
        ["year", F.desc("crime_total"), F.desc("ranking")]
        if statement in (None, TOP_MONTHS_STATEMENT)
        else []
    )
    return publish_report(
        build_report,
        sort_order,
        destination.folder(incidents.sparkSession, job_name),
        explain,
    )


def top_months_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report the three months with the most incidents in each year."""
    return write_top_months(
        tables.incidents(spark, folder), Destination.scratch(spark)
    ).rows


def top_months_per_year_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Report the three months with the most incidents in each year, using SQL on the ``crime`` view."""
    return write_top_months(
        tables.incidents(spark, folder),
        Destination.scratch(spark),
        TOP_MONTHS_STATEMENT,
    ).rows


def incidents_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full series of monthly incident counts used to rank the top months."""
    return compute_monthly_totals(tables.incidents(spark, folder))
