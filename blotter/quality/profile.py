"""Column profiling for the incident extracts and an audit of the rows that the reports drop."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import period_of
from blotter.functions.dates import iso_date
from blotter.functions.text import is_blank, parse_int, parse_number
from blotter.plans.literals import create_literal_table
from blotter.sources import tables


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and exact distinct counts, maximum length and most frequent value per source and column.

    All statistics are derived from value counts computed in a single scan. During aggregation, columns are
    identified by an integer ID, which is much cheaper to hash and shuffle than the source and column names.
    """
    columns, unpivoted_dfs = [], []
    for source, df in sources.items():
        exploded = df.select(F.posexplode(F.array("*")).alias("index", "value"))
        unpivoted_dfs.append(
            exploded.select((F.col("index") + len(columns)).alias("number"), "value")
        )
        columns += [[source, name] for name in df.columns]
    counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("number", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a placeholder per column so that the columns of an empty source still appear in the profile.
    placeholders = [(column_id, None, 0) for column_id in range(len(columns))]
    counts = counts.union(
        create_literal_table(
            counts.sparkSession, placeholders, "number int, value string, rows bigint"
        )
    )

    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("fewness"), value))
    )
    stats = counts.groupBy("number").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["fewness"], F.lit(0)).alias("top_count"),
    )
    names = F.lit(columns)[F.col("number")]
    return stats.select(
        names[0].alias("source"), names[1].alias("column_name"), "*"
    ).drop("number")


def audit_dropped_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per source, report and outcome: ``kept``, ``missing``, ``unreadable`` or ``no_period``."""
    clock_time = parse_int("time_occ")
    outcomes = {
        "street_share": F.when(period_of("clock").isNotNull(), "kept")
        .when(F.col("clock").isNotNull(), "no_period")
        .when(is_blank("time_occ"), "missing"),
        "top_months": F.when(iso_date("date_occ").isNotNull(), "kept").when(
            is_blank("date_occ"), "missing"
        ),
        "nearest_station": F.when(
            parse_number("lat").isNotNull() & parse_number("lon").isNotNull(), "kept"
        ).when(is_blank("lat") | is_blank("lon"), "missing"),
    }
    combined = _union_sources(
        sources, lambda df: df.select("time_occ", "date_occ", "lat", "lon")
    )
    return (
        combined.withColumn("clock", clock_time)
        .groupBy(
            "source",
            *(
                outcome.otherwise("unreadable").alias(report)
                for report, outcome in outcomes.items()
            )
        )
        .count()
        .unpivot(["source", "count"], list(outcomes), "report", "outcome")
        .groupBy("source", "report", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )


def crime_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of both incident extracts."""
    return profile_columns(tables.read_extracts(spark, folder))


def report_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the rows that each incident report silently drops, by extract and reason."""
    return audit_dropped_rows(tables.read_extracts(spark, folder))


def _union_sources(
    sources: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tagged_dfs = (
        transform(df).withColumn("source", F.lit(source))
        for source, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
