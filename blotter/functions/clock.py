"""Expressions for HHMM integer times and periods of the day."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column


class Period(NamedTuple):
    """A labelled, inclusive range of HHMM times. Wraps around midnight if first > last."""

    label: str
    first: int
    last: int


# Periods of the day with their Greek report labels: morning, afternoon, evening and night.
PERIODS = (
    Period("Πρωί", 500, 1159),
    Period("Απόγευμα", 1200, 1659),
    Period("Βράδυ", 1700, 2059),
    Period("Νύχτα", 2100, 459),
)


def period_of(clock: Column | str, periods: Sequence[Period] = PERIODS) -> Column:
    """Return the label of the period containing an HHMM time.

    Values between two periods, such as 1160, return null. A period that wraps around midnight has no
    outer bounds, so -1 and 2400 count as night.
    """
    clock = as_column(clock)

    def is_in_period(period: Period) -> Column:
        at_or_after_start = clock >= period.first
        at_or_before_end = clock <= period.last
        return (
            at_or_after_start & at_or_before_end
            if period.first <= period.last
            else at_or_after_start | at_or_before_end
        )

    return F.coalesce(
        *(F.when(is_in_period(period), period.label) for period in periods)
    )


def minute_of_day(clock: Column | str) -> Column:
    """Convert HHMM to minutes since midnight, or null if it is not a valid time from 0 to 2359."""
    clock = as_column(clock)
    minutes = clock % 100
    return F.when(
        clock.between(0, 2359) & (minutes < 60),
        (clock / 100).cast("int") * 60 + minutes,
    )
