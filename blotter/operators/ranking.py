"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies limits of up to 1000 on the map side, so a hot group shuffles at most ``n`` rows
    from each input partition. End ``order_by`` with a unique column for a deterministic result.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
