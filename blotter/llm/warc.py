"""Read and write WARC files as DataFrames of payload chunks.

Each record spans one or more rows, each with ``record_id``, ``chunk_no``, at most ``chunk_bytes`` of ``data``,
and the record's header fields. Both the writer and the reader stream these rows, so memory use is bounded
regardless of payload size.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from gzip import BadGzipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.columns import iter_slices_by_bytes, text_or_empty
from blotter.llm.storage import full_uri, new_file, open_file, require_empty_folder
from blotter.llm.warc_format import (
    HEADER_FIELDS,
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    CorruptArchiveError,
    read_chunks,
    write_record,
)
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint

CHUNK_BYTES = 64 << 10

_WRITE_COLUMNS = (
    *HEADER_FIELDS,
    "http_head",
    "payload_bytes",
    "chunk_no",
    "is_last",
    "data",
)
_READ_SCHEMA = ", ".join(
    [
        "archive string, record_no bigint",
        *(f"{column} string" for column in (*HEADER_FIELDS, "http_head")),
        "payload_bytes bigint, chunk_no bigint, is_last boolean, data binary, running_digest string",
    ]
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2_000


def build_page_chunks(
    pages: DataFrame,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per page (``page_id``, ``url``, ``html``); other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    and the others become revisit records. Null ids sort last, and rows tied for the smallest id are all responses.
    Record ids are deterministic, so rows that match on all three columns produce identical records.
    Null html becomes an empty payload and a null URL ``about:blank``. Only digests are shuffled to find duplicates.
    """
    payload = text_or_empty("html").cast("binary")
    url = F.make_valid_utf8(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    )
    records = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    records = records.withColumn(
        "record_id", _build_uuid_urn(F.to_json(F.struct("page_id", "url", "digest")))
    )

    dedup_candidates = records.where(F.length("payload") >= min_revisit_bytes)
    sort_key = F.struct(
        F.col("page_id").isNull().alias("unnumbered"), "page_id", "record_id"
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        records, originals.where("copies > 1").drop("copies"), ["digest"], "left"
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    with_headers = joined.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "date": F.lit(date),
            "declared_digest": F.concat(F.lit("sha256:"), "digest"),
            "refers_to_record": F.when(is_revisit, F.col("original.record_id")),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "content_type": F.lit(HTTP_RESPONSE),
            "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")),
            "payload_bytes": F.when(is_revisit, 0)
            .otherwise(F.length("payload"))
            .cast("long"),
        }
    )
    last_chunk_no = F.greatest(
        F.ceil(F.col("payload_bytes") / chunk_bytes) - 1, F.lit(0)
    )
    exploded = with_headers.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    start = F.col("chunk_no") * chunk_bytes + 1
    length = F.least("payload_bytes", F.lit(chunk_bytes))
    chunks = exploded.withColumns(
        {
            "is_last": F.col("chunk_no") == last_chunk_no,
            "data": F.substr("payload", start, length),
        }
    )
    return chunks.select(*_WRITE_COLUMNS)


def write_archives(
    chunks: DataFrame,
    folder: str,
    file_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files in an empty shared folder and return the manifest (`read_archive_manifest`).

    A record's chunks must be consecutive within one partition, as they are after `build_page_chunks`,
    `read_archives` and any record-level filter; after a shuffle, use `sort_chunks_by_record`. A file is closed after
    the record that brings it to ``file_bytes``. Spark commits the manifest, so it excludes files from failed task
    attempts.
    """
    spark = chunks.sparkSession
    uri = full_uri(spark, folder)
    require_empty_folder(uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_slices_by_bytes(batch["data"])
            for row in batch[part].to_pylist()
        )
        first_chunk = next(rows, None)
        while first_chunk is not None:
            name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
            with new_file(f"{uri}/{name}") as stream:
                while first_chunk is not None and stream.tell() < max(file_bytes, 1):
                    write_record(stream, first_chunk, rows, compression_level)
                    first_chunk, n_records = next(rows, None), n_records + 1
                n_bytes = stream.tell()
            yield pa.record_batch(
                {"name": [name], "records": [n_records], "bytes": [n_bytes]}
            )

    manifest = chunks.select(*_WRITE_COLUMNS).mapInArrow(
        write_partition, "name string, records bigint, bytes bigint"
    )
    manifest.write.parquet(f"{folder}/archive-list")
    return read_archive_manifest(spark, folder)


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each file that `write_archives` wrote to the folder."""
    path = F.concat_ws("/", F.lit(full_uri(spark, folder).rstrip("/")), "name")
    return spark.read.parquet(f"{folder}/archive-list").select(
        path.alias("path"), "records", "bytes"
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file matching a glob pattern. Use this for externally produced archives."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(F.col("_metadata.file_path").alias("path"))
    )


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records as chunks from the files in the ``path`` column, with one task per file.

    In addition to the columns that `write_archives` expects, each chunk has its ``archive``, its ``record_no`` in
    that archive, and the ``running_digest`` of the payload through that chunk. A truncated or corrupt file fails
    the job with an error that includes its path.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with open_file(path) as stream:
                    for rows in _batch_rows(
                        {**row, "archive": path}
                        for row in read_chunks(stream, chunk_bytes)
                    ):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                raise CorruptArchiveError(f"{path} is damaged: {error}") from error

    chunks = (
        files.select("path")
        .repartition(max(files.count(), 1))
        .mapInArrow(read_partition, schema)
    )
    return chunks.withColumn("page_id", F.col("page_id").try_cast("long"))


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort shuffled `read_archives` chunks for `write_archives`. Spark's sort can spill to disk."""
    return chunks.repartition("archive", "record_no").sortWithinPartitions(
        "archive", "record_no", "chunk_no"
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_archives`, with the ``payload_bytes`` and ``payload_digest`` as read.

    A revisit takes both values from the record it references, along with that record's page id as ``refers_to``.
    All three are null if the referenced record is not in ``chunks``.
    """
    record_columns = (
        "archive",
        "record_no",
        "record_id",
        "record_type",
        "page_id",
        "url",
        "date",
    )
    payload = F.struct(
        "payload_bytes", F.col("running_digest").alias("payload_digest")
    ).alias("payload")
    records = checkpoint(
        chunks.where("is_last").select(*record_columns, "refers_to_record", payload)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    originals = lookup_join(
        records.where(~is_revisit), referenced_ids, ["record_id"], "left_semi"
    )
    originals = originals.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min(F.struct("page_id", "payload")).alias("original")
    )
    resolved = lookup_join(records, originals, ["refers_to_record"], "left")
    resolved = resolved.withColumn(
        "payload",
        F.when(is_revisit, F.col("original.payload")).otherwise(F.col("payload")),
    )
    return resolved.select(
        *record_columns,
        "payload.*",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row["data"])
        if n_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _build_uuid_urn(name: Column) -> Column:
    """Build a name-based (version 3) UUID, formatted as a URN."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
