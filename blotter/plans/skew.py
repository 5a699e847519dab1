"""Hot key detection and salt counts for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.scratch import checkpoint, store
from blotter.plans.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

KEY_HASH_COLUMN = "_key_hash"
SALT_COUNT_COLUMN = "_ways"

_SHARES_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 200


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys.

    A key is hot if it alone would fill a quarter of an average shuffle partition. There are at most
    four such keys per partition, each in a fixed-width row, so the result is always small enough
    to broadcast. Detection uses a sample; a misclassified key affects performance, not correctness.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.of(spark))
    sample = df.select(F.xxhash64(*keys).alias(KEY_HASH_COLUMN)).sample(
        fraction, seed=0
    )
    counts = store(
        sample.groupBy(KEY_HASH_COLUMN).count(),
        sampled=F.sum("count"),
        largest=F.max("count"),
    )
    relative_threshold = (counts.totals["sampled"] or 0) / (
        _SHARES_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    )
    threshold = max(relative_threshold, HOT_KEY_ROWS.of(spark) * fraction)
    if (counts.totals["largest"] or 0) <= threshold:
        return None
    hot_keys = counts.frame.filter(F.col("count") > threshold)
    return checkpoint(
        hot_keys.select(
            KEY_HASH_COLUMN, F.ceil(F.col("count") / threshold).alias(SALT_COUNT_COLUMN)
        )
    )


def with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt count for each row's key, defaulting to 1 for keys not in ``hot_keys``."""
    joined = df.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), KEY_HASH_COLUMN, "left"
    )
    return joined.drop(KEY_HASH_COLUMN).fillna({SALT_COUNT_COLUMN: 1})
