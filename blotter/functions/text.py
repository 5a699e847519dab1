"""Strict parsers for numbers and keys stored as strings. Invalid input returns null and never raises.

Spark's built-in casts are too permissive (``NaN``, ``1d``, hexadecimal) and reject other input by throwing
and catching an exception, so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIM_CHARS = " \t\r\n"

_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_SHORT_DECIMAL_PATTERN = r"-?+[0-9]{1,18}+\.?+[0-9]{0,18}+"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def matches_trimmed(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring leading and trailing whitespace."""
    return as_column(text).rlike(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return F.coalesce(trim_whitespace(text) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching how they are read from CSV."""
    return F.nullif(text, F.lit(""))


def parse_int(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer: ``0845`` returns 845, ``830.0`` returns null."""
    return F.when(
        matches_trimmed(text, _INTEGER_PATTERN), as_column(text).try_cast("int")
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double.

    Short decimals cannot overflow, so they skip the infinity check. Adding zero normalizes -0.0 to 0.0.
    """
    number = as_column(text).try_cast("double") + 0.0
    is_valid = matches_trimmed(text, _SHORT_DECIMAL_PATTERN) | (
        matches_trimmed(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    )
    return F.when(is_valid, number)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except 0-9, preserving leading zeros."""
    return F.regexp_replace(text, "[^0-9]", "")


def parse_money(text: Column | str) -> Column:
    """Parse an amount such as ``$58,240.50`` as a double. Only digits and dots are kept, so a minus sign is dropped."""
    amount = F.regexp_replace(text, "[^0-9.]", "").try_cast("double")
    return F.nullif(amount, F.lit(float("inf")))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z, leaving all other characters unchanged.

    ``translate`` is slow and most values contain no lowercase letters, so it only runs where needed.
    """
    text = as_column(text)
    return F.when(
        text.rlike("[a-z]"),
        F.translate(text, _ASCII_LOWERCASE, _ASCII_LOWERCASE.upper()),
    ).otherwise(text)


def address_key(address: Column | str) -> Column:
    """Normalize an address by trimming, collapsing repeated spaces and uppercasing. Return null if blank."""
    stripped = F.trim(address)
    upper = ascii_upper(stripped)
    return F.when(stripped.contains("  "), F.regexp_replace(upper, "  +", " ")).when(
        stripped != "", upper
    )
