"""Parsers for the date formats in incident extracts. No time zone conversion is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import (
    as_column,
    ascii_upper,
    matches_trimmed,
    trim_whitespace,
)

_MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_24H_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_12H_PATTERN = r"(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (?i:[AP]M)"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME_24H_PATTERN}(?:\.[0-9]++)?+)?+"
_SLASH_DATE_PATTERN = rf"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN} {_TIME_12H_PATTERN}"
_NAMED_MONTH_DATE_PATTERN = (
    rf"{_YEAR_PATTERN} (?i:{'|'.join(_MONTH_NAMES)}) [0-9]{{2}} {_TIME_12H_PATTERN}"
)


def iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as a date, or null if either part is invalid."""
    return F.when(
        matches_trimmed(text, _ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def iso_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as a timestamp truncated to seconds, or null if invalid."""
    truncated = F.substring_index(text, ".", 1)
    return F.when(
        matches_trimmed(text, _ISO_DATE_PATTERN), truncated.try_cast("timestamp_ntz")
    )


def slash_timestamp(text: Column | str) -> Column:
    """The moment of text like ``03/27/2021 04:05:00 PM``, month first; else null."""
    parts = F.split(trim_whitespace(text), "[/ :]")
    timestamp = _combine_date_and_12h_time(
        year=parts[2], month=parts[0], day=parts[1], parts=parts
    )
    return F.when(matches_trimmed(text, _SLASH_DATE_PATTERN), timestamp)


def named_timestamp(text: Column | str) -> Column:
    """Parse a timestamp such as ``2021 Mar 27 04:05:00 PM``, returning null if invalid."""
    parts = F.split(trim_whitespace(text), "[ :]")
    month = F.find_in_set(ascii_upper(parts[1]), F.lit(",".join(_MONTH_NAMES)))
    timestamp = _combine_date_and_12h_time(
        year=parts[0], month=month, day=parts[2], parts=parts
    )
    return F.when(matches_trimmed(text, _NAMED_MONTH_DATE_PATTERN), timestamp)


def absolute_month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def _combine_date_and_12h_time(
    year: Column, month: Column, day: Column, parts: Column
) -> Column:
    """Build a timestamp from the date fields and the trailing hour, minute, second and AM/PM in ``parts``."""
    hour = parts[3].cast("int") % 12 + F.when(parts[6].rlike("(?i)PM"), 12).otherwise(0)
    fields = (year, month, day, hour, parts[4], parts[5])
    return F.try_make_timestamp_ntz(*(field.cast("int") for field in fields))
