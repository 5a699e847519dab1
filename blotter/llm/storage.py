"""Read and write tables and files on storage shared by the whole cluster."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from blotter.plans.scratch import make_scratch_path, get_checkpoint_dir

VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage like a checkpoint, but also allows column pruning in later scans.
    """
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return table_reader(df.sparkSession).schema(df.schema).parquet(path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI as Spark would, so that tasks use the same location."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        location.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(location)
        .toUri()
        .toASCIIString()
    )


def is_mounted(uri: str) -> bool:
    """Check whether the URI is on a mounted file system, which unlike an object store supports memory mapping."""
    return uri.startswith("file:")


def table_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that disables Parquet vectored reads on mounted shared storage, unless explicitly configured.

    Vectored reads hide object store latency. On a mounted file system they use a thread pool in which each thread
    retains an off-heap buffer the size of the largest column chunk it has read. A job with many text scans can
    accumulate hundreds of megabytes this way.
    """
    return (
        spark.read.option(VECTORED_READS_KEY, "false")
        if _should_use_plain_reads(spark)
        else spark.read
    )


def prefer_plain_reads(spark: SparkSession) -> None:
    """Apply the `table_reader` vectored read setting session-wide, to cover tables the caller has already opened."""
    if _should_use_plain_reads(spark):
        spark.conf.set(VECTORED_READS_KEY, "false")


def require_empty_folder(uri: str) -> None:
    """Raise `FileExistsError` if the folder is not empty."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{uri} is not empty.")


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream of the file's raw bytes, without decompression."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(path, compression=None)


def mmap_or_read_file(uri: str) -> pa.Buffer:
    """Memory-map the file if the file system supports it, otherwise read it into a buffer."""
    if not is_mounted(uri):
        with open_file(uri) as stream:
            return pa.py_buffer(stream.read())
    with pa.memory_map(fs.FileSystem.from_uri(uri)[1]) as mapped:
        return mapped.read_buffer()


def _should_use_plain_reads(spark: SparkSession) -> bool:
    setting = spark.conf.get(
        VECTORED_READS_KEY, None
    ) or spark._jsc.hadoopConfiguration().get(VECTORED_READS_KEY)
    return setting is None and is_mounted(full_uri(spark, get_checkpoint_dir(spark)))
