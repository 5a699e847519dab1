"""File stream readers and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from blotter.sources.files import CSV_READ_OPTIONS, read_incident_csv
from blotter.sources.schemas import CURRENT_COLUMNS, INCIDENT_HEADERS, text_schema


def read_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = CURRENT_COLUMNS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream incident CSV files as string columns. The files must have exactly ``columns``, in that order."""
    schema = text_schema(INCIDENT_HEADERS.get(name, name) for name in columns)
    return (
        _create_stream_reader(spark, schema, files_per_batch)
        .options(**CSV_READ_OPTIONS)
        .csv(path)
        .toDF(*columns)
    )


def read_extracts_stream(
    spark: SparkSession, paths: Sequence[str], files_per_batch: int | None = None
) -> DataFrame:
    """Read incident CSV files from several folders as one stream, unioned by column name.

    Each folder has one schema, inferred from its existing files. Empty folders default to the current schema.
    """

    def infer_columns(path: str) -> Sequence[str]:
        return (
            read_incident_csv(spark, [path]).columns
            if spark.read.text(path).inputFiles()
            else CURRENT_COLUMNS
        )

    streams = (
        read_csv_stream(spark, path, infer_columns(path), files_per_batch)
        for path in paths
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``path``.

    Restarting a job with the same path resumes it. Spark replays at most the last batch, with its
    original batch ID. Every job keys its writes by that ID, so no data is lost or duplicated.
    """

    spark: SparkSession
    path: str

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a ``trigger_interval`` such as "1 minute"."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._writer(stream)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
