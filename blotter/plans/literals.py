"""Small DataFrames built from driver-side rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema string.

    Passing the rows as an Arrow table embeds them in the query plan; a plain list would start Python
    workers on every use.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
