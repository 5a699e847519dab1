"""Street share estimates from a deterministic sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_period, street_count_aggs
from blotter.functions.arithmetic import percent
from blotter.plans.settings import SHUFFLE_PARTITIONS
from blotter.sources import tables

_Z_95_PERCENT = 1.96
# Duplicate rows are numbered and sampled in chunks of this size, distributed across tasks to avoid skew.
_DUPLICATES_PER_CHUNK = 10_000


def sample_deterministically(df: DataFrame, fraction: float) -> DataFrame:
    """Sample each row with probability ``fraction`` by hashing its values and its index among duplicates.

    Unlike ``DataFrame.sample``, the result is independent of row order, file layout and partitioning.
    """
    row_counts = df.select(F.struct("*").alias("row")).groupBy("row").count()
    chunks = row_counts.withColumn(
        "first", F.expr(f"explode(sequence(1, count, {_DUPLICATES_PER_CHUNK}))")
    )
    repartitioned = chunks.repartition(
        SHUFFLE_PARTITIONS.of(df.sparkSession), "row", "first"
    )
    numbered_rows = repartitioned.selectExpr(
        "row",
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_CHUNK} - 1, count))) AS n",
    )
    return numbered_rows.filter(
        F.shiftrightunsigned(F.xxhash64("row", "n"), 32) < fraction * 2**32
    ).select("row.*")


def estimate_street_share(sample: DataFrame) -> DataFrame:
    """Return ``sample_size``, ``street_pct`` and ``margin_pct`` (margin of error at 95% confidence) per period."""
    sample_size = F.col("total_crimes")
    street_pct = percent("street_crimes", "total_crimes")
    margin = _Z_95_PERCENT * F.sqrt(street_pct * (100 - street_pct) / sample_size)
    counts = with_valid_period(sample).groupBy("period").agg(*street_count_aggs())
    return counts.select(
        "period",
        sample_size.alias("sample_size"),
        street_pct.alias("street_pct"),
        margin.alias("margin_pct"),
    )


def approx_street_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the street share per period from a deterministic one-in-ten sample, with a margin of error."""
    incidents = tables.incidents(spark, folder).select("time_occ", "premis_desc")
    return estimate_street_share(sample_deterministically(incidents, 0.1))
