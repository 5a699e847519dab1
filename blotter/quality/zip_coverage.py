"""Zip code reconciliation that explains missing rows and null ratios in the income report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incomes import clean_incomes
from blotter.sources import tables


def reconcile_zips(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    """Return every zip code in either source with its row count per source, population and ``verdict``.

    The sources are unioned and aggregated together, which replaces a full outer join with a single shuffle.
    """
    census_df = blocks.select(
        F.col("zcta20").alias("zip_code"), "pop20", F.lit(True).alias("is_block")
    )
    income_df = clean_incomes(incomes).withColumn("is_block", F.lit(False))
    block_count = F.count_if("is_block")
    income_rows = F.count_if(~F.col("is_block"))
    population = F.sum("pop20")
    coverage_status = (
        F.when(block_count == 0, "no_census")
        .when(income_rows == 0, "no_income")
        .when(population.isNull() | (population <= 0), "no_population")
        .when(F.count("median_income") == 0, "no_amount")
        .otherwise("ok")
    )
    return (
        census_df.dropna(subset="zip_code")
        .unionByName(income_df, allowMissingColumns=True)
        .groupBy("zip_code")
        .agg(
            block_count.alias("block_count"),
            income_rows.alias("income_rows"),
            population.alias("population"),
            coverage_status.alias("verdict"),
        )
    )


def zip_coverage_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile census and income zip codes, giving the reason for each gap in the income report."""
    return reconcile_zips(tables.blocks(spark, folder), tables.incomes(spark, folder))
