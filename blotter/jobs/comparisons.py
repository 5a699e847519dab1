"""Benchmark reports across file formats and join strategies to find the fastest for a given dataset and cluster."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.joins import JOIN_STRATEGIES, planned_strategies
from blotter.plans.literals import create_literal_table
from blotter.reports.nearest_station import summarize_stations
from blotter.reports.top_months import top_months
from blotter.reports.zip_income import compute_income_per_capita
from blotter.sources import tables
from blotter.sources.files import SOURCE_FORMATS, SourceFiles
from blotter.sources.sinks import Destination, WriteResult, publish_table, write_table

_TIMINGS_SCHEMA = "requested string, used string, seconds double, path string"


class BenchmarkRun(NamedTuple):
    """The result of one benchmark variant. ``used`` differs from ``requested`` if the data size forced a fallback."""

    requested: str
    used: str | None
    written: WriteResult


def compare_formats(
    spark: SparkSession, files: SourceFiles, destination: Destination
) -> list[BenchmarkRun]:
    """Benchmark the top-months report on the CSV extracts and their Parquet copy, writing each result."""
    folder = destination.folder(spark, "top_months_format_comparison")

    def run_benchmark(fmt: str) -> BenchmarkRun:
        return BenchmarkRun(
            fmt,
            fmt,
            publish_table(
                lambda: top_months(files.incidents(spark, fmt)), f"{folder}/{fmt}"
            ),
        )

    return _write_timings(spark, [*map(run_benchmark, SOURCE_FORMATS)], folder)


def compare_income_joins(
    blocks: DataFrame, incomes: DataFrame, destination: Destination
) -> list[BenchmarkRun]:
    """Benchmark the zip income report with each join strategy, writing each result."""
    folder = destination.folder(blocks.sparkSession, "zip_income_join_comparison")
    return _benchmark_join_strategies(
        blocks.sparkSession,
        lambda strategy: compute_income_per_capita(blocks, incomes, strategy=strategy),
        folder,
    )


def compare_station_joins(
    incidents: DataFrame, stations: DataFrame, destination: Destination
) -> list[BenchmarkRun]:
    """Benchmark the nearest-station report with each join strategy, writing each result."""
    folder = destination.folder(
        incidents.sparkSession, "nearest_station_join_comparison"
    )
    return _benchmark_join_strategies(
        incidents.sparkSession,
        lambda strategy: summarize_stations(incidents, stations, strategy),
        folder,
    )


def union_run_results(runs: Sequence[BenchmarkRun], variant_column: str) -> DataFrame:
    """Union the results of all runs, adding the requested variant as ``variant_column``, ``used`` and ``seconds``."""

    def add_run_metadata(run: BenchmarkRun) -> DataFrame:
        df = run.written.rows.select(F.lit(run.requested).alias(variant_column), "*")
        return df.withColumns(
            {
                "used": F.lit(run.used).cast("string"),
                "seconds": F.lit(run.written.seconds),
            }
        )

    return reduce(DataFrame.union, map(add_run_metadata, runs))


def zip_income_join_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zip income report for each join strategy, with the actual strategy and elapsed seconds."""
    blocks = tables.blocks(spark, folder)
    incomes = tables.incomes(spark, folder)
    return union_run_results(
        compare_income_joins(blocks, incomes, Destination.scratch(spark)),
        "join_strategy",
    )


def nearest_station_join_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest-station report for each join strategy, with the actual strategy and elapsed seconds."""
    incidents = tables.incidents(spark, folder)
    stations = tables.stations(spark, folder)
    return union_run_results(
        compare_station_joins(incidents, stations, Destination.scratch(spark)),
        "join_strategy",
    )


def _benchmark_join_strategies(
    spark: SparkSession, build_report: Callable[[str], DataFrame], folder: str
) -> list[BenchmarkRun]:
    def run_benchmark(strategy: str) -> BenchmarkRun:
        with planned_strategies() as planned:
            result = publish_table(
                partial(build_report, strategy), f"{folder}/{strategy}"
            )
        # The strategy applies to a report's last join.
        return BenchmarkRun(strategy, planned[-1] if planned else None, result)

    return _write_timings(spark, [*map(run_benchmark, JOIN_STRATEGIES)], folder)


def _write_timings(
    spark: SparkSession, runs: list[BenchmarkRun], folder: str
) -> list[BenchmarkRun]:
    """Write the ``timings`` table alongside the results and return ``runs`` unchanged."""
    rows = [
        (run.requested, run.used, run.written.seconds, run.written.path) for run in runs
    ]
    write_table(
        create_literal_table(spark, rows, _TIMINGS_SCHEMA).coalesce(1),
        f"{folder}/timings",
    )
    return runs
