"""Equi-joins with size-checked broadcasts and hot-key salting."""

import logging
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.scratch import Stored, checkpoint, store
from blotter.plans.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from blotter.plans.skew import SALT_COUNT_COLUMN, find_hot_keys, with_salt_count

# Supported join strategies. All except "auto" are named after Spark's join hints.
JOIN_STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash")

_SALT_COLUMN = "_salt"

_log = logging.getLogger(__name__)
_planned: ContextVar[list[str]] = ContextVar("planned")


def validate_join_strategy(name: str) -> str:
    """Return ``name`` if it is in `JOIN_STRATEGIES`; otherwise raise ``ValueError``."""
    if name in JOIN_STRATEGIES:
        return name
    message = f"Unknown join strategy {name!r}"
    if name == "shuffle_replicate_nl":
        message = f"{name} is not offered, because it compares every row with every other to find the same matches"
    raise ValueError(f"{message}; choose from {', '.join(JOIN_STRATEGIES)}.")


@contextmanager
def planned_strategies() -> Iterator[list[str]]:
    """Yield a list that records the strategy actually used by each `lookup_join` in the block."""
    token = _planned.set([])
    try:
        yield _planned.get()
    finally:
        _planned.reset(token)


def fits_broadcast(stored: Stored, num_partitions: int = 1) -> bool:
    """Return whether the measured size, divided evenly over ``num_partitions``, is within the broadcast threshold."""
    return stored.size <= num_partitions * BROADCAST_BYTES.of(stored.frame.sparkSession)


def lookup_join(
    facts_df: DataFrame,
    lookup: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    strategy: str = "auto",
    costly_facts: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    Join keys must have the same names and types on both sides and appear once in the result. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. Every strategy returns the same rows:

    * ``auto`` and ``broadcast`` broadcast the lookup to every executor.
    * ``merge`` and ``shuffle_hash`` shuffle both sides, salting each hot key to spread its fact rows over
      several tasks and replicating its lookup rows for each salt value.

    The lookup's size is checked before broadcasting. If it is too large, the join falls back to a shuffle hash
    join when each partition would fit the broadcast threshold, and to a sort-merge join otherwise. Detecting
    hot keys then takes a second pass over the facts; set ``costly_facts`` to checkpoint them first.
    """
    if validate_join_strategy(strategy) in ("auto", "broadcast"):
        lookup = lookup if isinstance(lookup, Stored) else store(lookup)
        if strategy == "broadcast" and not fits_broadcast(lookup):
            _log.warning(
                "%d bytes are too many for a broadcast join; shuffling by key instead.",
                lookup.size,
            )
        strategy = _choose_shuffle_strategy(lookup)
    _planned.get([]).append(strategy)
    lookup_df = lookup.frame if isinstance(lookup, Stored) else lookup
    if strategy == "broadcast":
        return _join(facts_df, F.broadcast(lookup_df), keys, how, condition)

    left_df, right_df, salted_keys = _salt_hot_keys(
        checkpoint(facts_df) if costly_facts else facts_df, lookup_df, keys
    )
    return _join(left_df, right_df.hint(strategy), salted_keys, how, condition).drop(
        _SALT_COLUMN
    )


def join_unskewed(left_df: DataFrame, right: Stored, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that cannot be skewed, choosing the strategy from the measured size of ``right``."""
    return _join(
        left_df, right.frame.hint(_choose_shuffle_strategy(right)), keys, "inner", None
    )


def _choose_shuffle_strategy(lookup: Stored) -> str:
    if fits_broadcast(lookup):
        return "broadcast"
    return (
        "shuffle_hash"
        if fits_broadcast(lookup, SHUFFLE_PARTITIONS.of(lookup.frame.sparkSession))
        else "merge"
    )


def _salt_hot_keys(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both DataFrames with the resulting join keys."""
    if facts_df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides of the join."
        )
    if (hot_keys := find_hot_keys(facts_df, keys)) is None:
        return facts_df, lookup_df, list(keys)
    left_df = with_salt_count(facts_df, keys, hot_keys)
    right_df = with_salt_count(lookup_df, keys, hot_keys)
    # Salting by source partition ID spreads even exact duplicates. Unlike a random salt, it is
    # deterministic across task retries.
    left_df = left_df.withColumn(
        _SALT_COLUMN, F.spark_partition_id() % F.col(SALT_COUNT_COLUMN)
    )
    right_df = right_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1))
    )
    return (
        left_df.drop(SALT_COUNT_COLUMN),
        right_df.drop(SALT_COUNT_COLUMN),
        [*keys, _SALT_COLUMN],
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), reduce(operator.and_, predicates), how
    )
    return joined_df.drop(*key_aliases.values())
