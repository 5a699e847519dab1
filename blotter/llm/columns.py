"""Helpers for adding result columns to a DataFrame without column name collisions.

While an operator runs, the input columns are packed into the ``row`` struct so they cannot collide with
intermediate columns. In the output, a result column replaces any input column of the same name.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROW_STRUCT_COLUMN = "row"

# Bytes of text per NumPy kernel call. The kernel's intermediate arrays are about 20 times as large.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_input_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into one struct and add ``extra_columns`` alongside it."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the input columns from their struct, followed by ``result_columns``."""
    input_columns = [
        name
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col(ROW_STRUCT_COLUMN)[name].alias(name) for name in input_columns),
        *result_columns
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Lower the Arrow batch size from 64 MiB to 8 MiB, unless the session already sets it.

    Each task holds several batches off-heap. The setting is not restored because the DataFrame is evaluated lazily.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))
    return docs


def iter_slices_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` each, never splitting an individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def compute_text_metrics(
    kernel: Callable[[pa.Array], dict], schema_ddl: str, text: Column
) -> Column:
    """Compute a ``schema_ddl`` struct per text. ``kernel`` maps a bounded batch of texts to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices_by_bytes(texts):
                metrics = kernel(texts[row_slice])
                arrays = [
                    pa.array(metrics[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it for each one.
    return F.arrow_udf(compute_metrics, schema).asNondeterministic()(text)


def with_text_metrics(
    docs: DataFrame, kernel: Callable[[pa.Array], dict], schema_ddl: str
) -> DataFrame:
    """Add the `compute_text_metrics` fields for ``text``. Only that column is sent to Python, with no shuffle."""
    metrics_df = pack_input_columns(
        docs, measures=compute_text_metrics(kernel, schema_ddl, text_or_empty())
    )
    return unpack_input_columns(
        metrics_df.select(ROW_STRUCT_COLUMN, "measures.*"),
        *StructType.fromDDL(schema_ddl).names
    )
