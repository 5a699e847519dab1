"""Ratio expressions that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator. Multiplying first preserves exact halves for later rounding."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def per_thousand(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 1000 * numerator / denominator."""
    return F.try_divide(as_column(numerator) * 1000.0, denominator)


def amount_per_capita(amount: Column | str, population: Column | str) -> Column:
    """Return amount / population, rounded half up to cents.

    Uses decimal division because floating-point error can make an exact half cent round down.
    Amounts that overflow the decimal type fall back to double division.
    """
    amount = as_column(amount)
    population = as_column(population)
    decimal_quotient = F.try_divide(
        amount.try_cast("decimal(25,10)"), population.cast("decimal(19,0)")
    )
    return F.coalesce(
        F.round(decimal_quotient, 2).cast("double"),
        F.round(F.try_divide(amount, population), 2),
    )


def clamp_non_negative(count: Column | str) -> Column:
    """Replace null or negative counts with 0."""
    return F.greatest(count, F.lit(0))
