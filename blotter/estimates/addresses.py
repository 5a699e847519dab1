"""Sketch-based distinct counts and heavy hitters for addresses. Raw address rows are never shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_address, with_valid_date, sum_counts
from blotter.plans.scratch import make_scratch_path
from blotter.sources import tables
from blotter.sources.sinks import write_table

# A Theta sketch keeps the 2 ** 13 smallest hashes, for a standard error of 1.1%. Unlike HyperLogLog, its
# estimate depends only on the set of addresses, not on row order or partitioning.
_SKETCH_LG_K = 13
# A frequent-items sketch of this size overcounts by at most 0.03% of the rows.
_MAX_TRACKED_ADDRESSES = 10_000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 512


def build_address_summaries(incidents: DataFrame) -> DataFrame:
    """Compute the exact ``crime_count`` and a mergeable address ``sketch`` per booking division and year."""
    return (
        with_valid_address(with_valid_date(incidents.dropna(subset="area_name")))
        .groupBy("area_name", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("crime_count"),
            F.theta_sketch_agg("address_key", _SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_addresses_in_years(
    summaries: DataFrame, first_year: int = 1, last_year: int = 9999
) -> DataFrame:
    """Count incidents and estimate distinct addresses per booking division over an inclusive year range."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_LG_K)).alias(
        "address_estimate"
    )
    summaries_in_range = summaries.filter(F.col("year").between(first_year, last_year))
    return summaries_in_range.groupBy("area_name").agg(
        *sum_counts("crime_count"), estimate
    )


def estimate_distinct_addresses(incidents: DataFrame, summary_path: str) -> DataFrame:
    """Write the summaries, then derive each division's yearly estimates and an all-years rollup (null ``year``)."""
    summaries = write_table(build_address_summaries(incidents), summary_path)
    yearly = summaries.withColumn(
        "address_estimate", F.theta_sketch_estimate("sketch")
    ).drop("sketch")
    return yearly.unionByName(
        estimate_addresses_in_years(summaries), allowMissingColumns=True
    )


def find_frequent_addresses(incidents: DataFrame) -> DataFrame:
    """Return a ``count_estimate`` for every address with at least 0.2% of ``total_crimes``, and for none below 0.1%."""
    sketches = (
        with_valid_address(incidents)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(address_key, {_MAX_TRACKED_ADDRESSES})"
            ).alias("sketch"),
            F.count("*").alias("total_crimes"),
        )
    )
    top_addresses = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ADDRESSES}), 1000)"
    )
    return (
        sketches.groupBy(F.lit(True))
        .agg(top_addresses.alias("leaders"), *sum_counts("total_crimes"))
        .select(
            F.inline("leaders").alias("address_key", "count_estimate"), "total_crimes"
        )
        .filter(F.col("count_estimate") >= 0.0015 * F.col("total_crimes"))
    )


def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct incident addresses per booking division and year using mergeable sketches."""
    return estimate_distinct_addresses(
        tables.incidents(spark, folder), make_scratch_path(spark, "address-summaries")
    )


def approx_frequent_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent incident addresses (heavy hitters), with approximate counts."""
    return find_frequent_addresses(tables.incidents(spark, folder))
