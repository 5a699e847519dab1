"""Cleaning and aggregation of raw income data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import digits_only, parse_money


def clean_incomes(incomes: DataFrame) -> DataFrame:
    """Return a digits-only ``zip_code`` and a nullable numeric ``median_income``, dropping rows without a ZIP code."""
    cleaned = incomes.select(
        digits_only("zip_code").alias("zip_code"),
        parse_money("estimated_median_income").alias("median_income"),
    )
    return cleaned.filter(F.col("zip_code") != "")


def average_income_per_zip(incomes: DataFrame) -> DataFrame:
    """Average ``median_income`` per ``zip_code``, ignoring unparseable amounts."""
    valid_incomes = clean_incomes(incomes).filter(F.col("median_income").isNotNull())
    return valid_incomes.groupBy("zip_code").agg(
        F.avg("median_income").alias("median_income")
    )
