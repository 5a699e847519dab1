"""Median household income divided by census population, for each zip code.

``blotter zip-income`` runs the report from the GeoJSON and income files and prints a preview; see `blotter.jobs.cli`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incomes import clean_incomes
from blotter.functions.arithmetic import amount_per_capita
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import store
from blotter.sources import tables
from blotter.sources.sinks import Destination, WriteResult, publish_report

PREVIEW_ROWS = 20


def compute_zip_populations(blocks: DataFrame) -> DataFrame:
    """Sum block populations into ``population_2020`` per ``zip_code``, keeping only positive totals."""
    blocks_with_zip = blocks.filter(F.col("zcta20").isNotNull())
    totals = blocks_with_zip.groupBy(F.col("zcta20").alias("zip_code")).agg(
        F.sum("pop20").alias("population_2020")
    )
    return totals.filter(F.col("population_2020") > 0)


def compute_income_per_capita(
    blocks: DataFrame, incomes: DataFrame, strict: bool = False, strategy: str = "auto"
) -> DataFrame:
    """Return per capita income, rounded to cents, for each income row whose zip code has residents.

    By default, negative block populations reduce the total, and unknown incomes are kept with a null ratio.
    ``strict`` counts only blocks with a positive population and drops unknown incomes.
    """
    cleaned_incomes = clean_incomes(incomes)
    if strict:
        blocks = blocks.filter(F.col("pop20") > 0)
        cleaned_incomes = cleaned_incomes.dropna(subset="median_income")
    return lookup_join(
        cleaned_incomes,
        compute_zip_populations(blocks),
        ["zip_code"],
        strategy=strategy,
    ).select(
        "zip_code",
        "population_2020",
        "median_income",
        amount_per_capita("median_income", "population_2020").alias(
            "per_capita_income_2020_2021"
        ),
    )


def preview(report: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the report, numbered by ``row_no``, with the total row count as ``total_zips``."""
    materialized = store(report)
    first_rows = materialized.frame.orderBy(*_report_order()).limit(num_rows)
    row_no = F.row_number().over(Window.orderBy(*_report_order()))
    return first_rows.select(
        row_no.alias("row_no"),
        "*",
        F.lit(materialized.rows).cast("long").alias("total_zips"),
    )


def write_income_per_capita(
    blocks: DataFrame,
    incomes: DataFrame,
    destination: Destination,
    strict: bool = False,
    strategy: str = "auto",
    explain: bool = False,
) -> WriteResult:
    """Write the report sorted by zip code."""
    job_name = "zip_income_per_capita_strict" if strict else "zip_income_per_capita"
    path = destination.folder(blocks.sparkSession, job_name)
    return publish_report(
        lambda: compute_income_per_capita(blocks, incomes, strict, strategy),
        _report_order(),
        path,
        explain,
    )


def zip_income_per_capita(
    spark: SparkSession, folder: str, strict: bool = False, strategy: str = "auto"
) -> DataFrame:
    """Report median income divided by census population for each zip code."""
    blocks = tables.blocks(spark, folder)
    incomes = tables.incomes(spark, folder)
    return write_income_per_capita(
        blocks, incomes, Destination.scratch(spark), strict, strategy
    ).rows


def zip_income_per_capita_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Report per capita income by zip code, using only populated blocks and known incomes."""
    return zip_income_per_capita(spark, folder, strict=True)


def zip_population_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census population of every populated zip code, whether or not it is in the income file."""
    return compute_zip_populations(tables.blocks(spark, folder))


def zip_income_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 rows of the per capita income report, with its total row count."""
    return preview(
        compute_income_per_capita(
            tables.blocks(spark, folder), tables.incomes(spark, folder)
        )
    )


def _report_order() -> list[Column]:
    return [F.asc("zip_code"), F.asc_nulls_last("median_income")]
