"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

_SLOT_BYTES = 8


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with its row count, size in bytes and any additional aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    def narrowed(self, df: DataFrame, added_columns: int = 0) -> "Stored":
        """Wrap a filter or projection of this data, allowing for added numeric columns. The size stays an upper bound."""
        return Stored(
            df,
            self.rows,
            self.size + self.rows * added_columns * _SLOT_BYTES,
            self.totals,
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(_get_local_temp_dir().name).as_uri()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, **aggregates: Column) -> Stored:
    """Checkpoint the DataFrame, computing its row count, size and ``aggregates`` in the same pass."""
    row_size = sum(
        (
            _estimate_value_bytes(df[column.name], column.dataType)
            for column in df.schema
        ),
        start=_SLOT_BYTES,
    )
    metric_exprs = {"rows": F.count("*"), "size": F.sum(F.lit(row_size)), **aggregates}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = dict(observation.get)
    return Stored(
        checkpointed_df, metrics.pop("rows"), metrics.pop("size") or 0, metrics
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, as a plain int for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("long")
    elif isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[subfield.name], subfield.dataType)
                for subfield in data_type
            ),
            2 * _SLOT_BYTES,
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = _estimate_array_bytes(value, data_type.elementType)
    else:
        return _SLOT_BYTES
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _SLOT_BYTES


def _estimate_array_bytes(array_col: Column, element_type: DataType) -> Column:
    element_bytes = _estimate_value_bytes(F.get(array_col, 0), element_type)
    if isinstance(element_bytes, int):
        return F.array_size(array_col).cast("long") * element_bytes
    return F.aggregate(
        array_col,
        F.lit(0).cast("long"),
        lambda acc, x: acc + _estimate_value_bytes(x, element_type),
    )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="blotter-", ignore_cleanup_errors=True)
