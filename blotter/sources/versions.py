"""Versioned Parquet directories for results that are updated while being read."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.literals import create_literal_table


def read_paths(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_table(spark, [], schema)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version: ``<path>/v0``, ``<path>/v1`` and so on.

    A version is committed once Spark writes its ``_SUCCESS`` marker. If a job fails mid-write, only
    the earlier versions are visible, and a retry writes the same version again.
    Old versions are never removed here; that is left to the owner's retention policy.
    """

    spark: SparkSession
    path: str
    schema: str

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.path}/v{version}"

    def numbers(self, before: int | None = None) -> list[int]:
        """List the committed versions in ascending order, optionally only those below ``before``."""
        markers = self._matching(f"{self.path}/v[0-9]*/_SUCCESS")
        committed = (
            int(re.search(r"/v([0-9]+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            version for version in committed if before is None or version < before
        )

    def newest(self) -> int:
        """Return the latest committed version number."""
        if not (versions := self.numbers()):
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        return versions[-1]

    def write(self, df: DataFrame, version: int, **options: int) -> None:
        """Write ``df`` as the given version, overwriting any earlier attempt."""
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(self.folder(version))

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given versions."""
        return read_paths(
            self.spark, self.schema, [self.folder(version) for version in versions]
        )

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, optionally below ``before``. The result is empty if none exists."""
        if before and self._matching(f"{self.folder(before - 1)}/_SUCCESS"):
            return self.read(before - 1)
        return self.read(*self.numbers(before)[-1:])

    def _matching(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern on any Hadoop-compatible file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
            path
        )
        return [status.getPath().toString() for status in statuses or ()]
