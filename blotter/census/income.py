"""Compare income with population and incident rates.

Population and incident counts are summed over the blocks in each zip code. A zip code's income is the
mean of its parseable income values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.blocks import join_points_to_blocks, block_population
from blotter.domain.incidents import (
    with_valid_date,
    with_valid_coordinates,
    street_count_aggs,
    sum_counts,
)
from blotter.domain.incomes import average_income_per_zip
from blotter.functions.arithmetic import per_thousand, clamp_non_negative
from blotter.operators.ordered import with_row_index
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store
from blotter.sources import tables


def compute_zip_demographics(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    """Return ``population`` and ``median_income`` (null if unknown) for each census ``zip_code``."""
    block_populations = blocks.select(
        F.col("zcta20").alias("zip_code"), block_population()
    ).dropna(subset="zip_code")
    return (
        block_populations.groupBy("zip_code")
        .agg(*sum_counts("population"))
        .join(average_income_per_zip(incomes), "zip_code", "left")
    )


def compute_crime_rates(
    incidents: DataFrame, blocks: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Return each census zip code's income and incidents per thousand residents across all years."""
    return _with_incident_counts(
        compute_zip_demographics(blocks, incomes), incidents, blocks
    ).select(
        "zip_code",
        "population",
        F.col("total_crimes").alias("crime_count"),
        "median_income",
        per_thousand("total_crimes", "population").alias("crimes_per_1000"),
    )


def compute_rates_by_income_decile(
    incidents: DataFrame, blocks: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Compute incident rates by zip code income decile, from lowest (1) to highest (10) income."""
    zips = store(
        _with_incident_counts(_get_eligible_zips(blocks, incomes), incidents, blocks)
    )
    return (
        with_row_index(zips.frame, ["median_income", "zip_code"], "position")
        .groupBy(
            F.expr(f"int(1 + 10 * position div {max(zips.rows, 1)})").alias("decile")
        )
        .agg(
            F.count("*").alias("zip_count"),
            *sum_counts("population", "total_crimes", "street_crimes"),
        )
        .withColumn("crimes_per_1000", per_thousand("total_crimes", "population"))
    )


def compute_yearly_correlation(
    incidents: DataFrame, blocks: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Compute the yearly Pearson correlation between zip code income and incidents per resident.

    Zip codes with no incidents in a year have a rate of 0. The formula accounts for them directly, which
    avoids a cross join of zip codes and years.
    """
    zips = store(
        _get_eligible_zips(blocks, incomes),
        mean=F.avg("median_income"),
        variance=F.var_pop("median_income"),
    )
    location_counts = checkpoint(
        with_valid_date(with_valid_coordinates(incidents))
        .groupBy("lat", "lon", F.year("day").alias("year"))
        .count()
    )
    counts_with_zip = lookup_join(
        location_counts,
        _with_zip_code(location_counts.select("lat", "lon").distinct(), blocks),
        ["lat", "lon"],
    )
    zip_counts = counts_with_zip.groupBy("zip_code", "year").agg(
        F.sum("count").alias("incidents")
    )

    n = zips.rows
    rate = F.col("incidents") / F.col("population")
    n_with_incidents = F.count("*")
    sum_cross_products = F.sum(
        (F.col("median_income") - (zips.totals["mean"] or 0.0)) * rate
    )
    income_sum_squares = n * (zips.totals["variance"] or 0.0)
    rate_sum_squares = n_with_incidents * (
        F.var_pop(rate)
        + F.pow(F.avg(rate), 2) * F.try_divide(n - n_with_incidents, F.lit(n))
    )
    return (
        lookup_join(zip_counts, zips, ["zip_code"], costly_facts=True)
        .groupBy("year")
        .agg(
            F.lit(n).cast("long").alias("zip_count"),
            F.try_divide(
                sum_cross_products, F.sqrt(rate_sum_squares * income_sum_squares)
            ).alias("correlation"),
        )
    )


def compute_community_incomes(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    """Compute per capita income by city and community as household income * housing units / population."""
    block_housing = blocks.select(
        "city",
        F.col("comm").alias("community"),
        F.col("zcta20").alias("zip_code"),
        block_population(),
        clamp_non_negative("housing20").alias("homes"),
    )
    covered_population = F.sum(
        F.when(F.col("median_income").isNotNull(), F.col("population")).otherwise(0)
    )
    return (
        lookup_join(
            block_housing, average_income_per_zip(incomes), ["zip_code"], "left"
        )
        .groupBy("city", "community")
        .agg(
            F.count("*").alias("block_count"),
            *sum_counts("population"),
            covered_population.alias("covered_population"),
            F.try_divide(
                F.sum(F.col("homes") * F.col("median_income")), covered_population
            ).alias("income_per_resident"),
        )
    )


def zip_crime_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incidents per thousand residents and median income for each zip code."""
    return compute_crime_rates(*_load_input_tables(spark, folder))


def income_decile_crime_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incident rates and street incident counts by zip code income decile."""
    return compute_rates_by_income_decile(*_load_input_tables(spark, folder))


def income_crime_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the yearly correlation between zip code income and incidents per resident."""
    return compute_yearly_correlation(*_load_input_tables(spark, folder))


def community_income_per_resident(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per capita income for each community, weighting zip code incomes by housing units."""
    return compute_community_incomes(
        tables.blocks(spark, folder), tables.incomes(spark, folder)
    )


def _load_input_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.incidents(spark, folder),
        tables.blocks(spark, folder),
        tables.incomes(spark, folder),
    )


def _get_eligible_zips(blocks: DataFrame, incomes: DataFrame) -> DataFrame:
    return compute_zip_demographics(blocks, incomes).filter(
        (F.col("population") > 0) & F.col("median_income").isNotNull()
    )


def _with_zip_code(points: DataFrame, blocks: DataFrame) -> DataFrame:
    return join_points_to_blocks(points, blocks, "zcta20").select(
        *points.columns, F.col("zcta20").alias("zip_code")
    )


def _with_incident_counts(
    zips: DataFrame, incidents: DataFrame, blocks: DataFrame
) -> DataFrame:
    location_counts = (
        with_valid_coordinates(incidents)
        .groupBy("lat", "lon")
        .agg(*street_count_aggs())
    )
    zip_counts = (
        _with_zip_code(location_counts, blocks)
        .groupBy("zip_code")
        .agg(*sum_counts("total_crimes", "street_crimes"))
    )
    return zips.join(zip_counts, "zip_code", "left").fillna(
        {"total_crimes": 0, "street_crimes": 0}
    )
