"""Hash-based prefiltering of rows with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.joins import lookup_join

_KEY_HASH_COLUMN = "_digest"


def find_duplicate_candidates(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return all rows with duplicate keys, plus occasional false positives from hash collisions.

    Only key hashes are counted. When most keys are unique, this is far cheaper than grouping full rows
    and leaves only a small part of the table for the exact comparison downstream.
    """
    hashed_df = df.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy(_KEY_HASH_COLUMN)
        .count()
        .filter(F.col("count") > 1)
        .select(_KEY_HASH_COLUMN)
    )
    return lookup_join(
        hashed_df, duplicate_hashes_df, [_KEY_HASH_COLUMN], "left_semi"
    ).drop(_KEY_HASH_COLUMN)
