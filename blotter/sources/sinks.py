"""Writers for reports and tables. Each executes its query once and returns the written data."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.scratch import make_scratch_path

# Relative paths resolve against the user's home directory on HDFS and the working directory on a local disk.
DEFAULT_OUTPUT_BASE = "blotter-output"

# By default, Spark's CSV writer trims whitespace around values and escapes with a backslash.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Destination:
    """A job's output location: ``path`` if set, otherwise ``<base>/<job>_<application ID>``."""

    path: str | None = None
    base: str = DEFAULT_OUTPUT_BASE

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Destination":
        """Create a new destination in the shared scratch directory, for callers that only need the rows."""
        return cls(base=make_scratch_path(spark, "output"))

    def folder(self, spark: SparkSession, job_name: str) -> str:
        """Return the job's output directory for the current Spark application."""
        return (
            self.path
            or f"{self.base.rstrip('/')}/{job_name}_{spark.sparkContext.applicationId}"
        )


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: output path, seconds spent computing and writing, and the written rows."""

    path: str
    seconds: float
    rows: DataFrame


def publish_report(
    build_report: Callable[[], DataFrame],
    order_by: Sequence[Column | str],
    path: str,
    explain: bool = False,
) -> WriteResult:
    """Build a report, optionally print its plan, and write it as one sorted CSV file, recording the total time."""
    start_time = time.perf_counter()
    report = build_report()
    if explain:
        report.explain("formatted")
    return _finalize_write(write_csv_report(report, order_by, path), path, start_time)


def publish_table(
    build_table: Callable[[], DataFrame], path: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Build a table and write it as Parquet, recording the total time."""
    start_time = time.perf_counter()
    return _finalize_write(
        write_table(build_table(), path, partition_by), path, start_time
    )


def write_csv_report(
    report: DataFrame, order_by: Sequence[Column | str], path: str
) -> DataFrame:
    """Overwrite ``path`` with a single sorted CSV file with a header, and return the written rows.

    Only the final result is shuffled to a single partition; ``coalesce(1)`` would also run the query's
    last stage in a single task. If ``order_by`` is empty, the existing row order is preserved.
    """
    if order_by:
        sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    else:
        indexed_df = report.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("position"),
        )
        sorted_df = (
            indexed_df.repartition(1).sortWithinPartitions("position").select("row.*")
        )
    sorted_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    # Use a random null sentinel, since Spark otherwise reads quoted empty strings as null.
    reader = report.sparkSession.read.schema(report.schema).option(
        "nullValue", uuid.uuid4().hex
    )
    return reader.options(header=True, escape='"', multiLine=True, lineSep="\n").csv(
        path
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table, and return the written rows.

    Partitioned tables are rebalanced first, so small partitions get one file and large ones are split across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_feature_collections(features: DataFrame, json_col: str, path: str) -> None:
    """Overwrite ``path`` with GeoJSON files containing the JSON-encoded features in ``json_col``.

    Each task streams one FeatureCollection, one feature per line, to avoid holding a whole collection in memory.
    """

    def wrap_in_feature_collection(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": ['{"type": "FeatureCollection", "features": [']})
        for batch_index, batch in enumerate(
            batch for batch in batches if batch.num_rows
        ):
            if batch_index == 0:
                yield pa.record_batch(
                    {"line": [batch["line"][0].as_py().removeprefix(",")]}
                )
            yield pa.record_batch(
                {"line": batch["line"][1:] if batch_index == 0 else batch["line"]}
            )
        yield pa.record_batch({"line": ["]}"]})

    lines = features.select(F.concat(F.lit(","), json_col).alias("line"))
    lines.mapInArrow(wrap_in_feature_collection, "line string").write.mode(
        "overwrite"
    ).text(path)


def _finalize_write(df: DataFrame, path: str, start_time: float) -> WriteResult:
    result = WriteResult(path, time.perf_counter() - start_time, df)
    _log.info("Wrote %s in %.3f s", path, result.seconds)
    return result
