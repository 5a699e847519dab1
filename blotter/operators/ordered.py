"""Skew-tolerant window calculations over ordered groups of any size.

A window function processes each group in a single task. Here the rows of hot keys, or the whole table
when there is no key, are range-partitioned. Each partition evaluates its own window, then combines
the result with an aggregate of the preceding partitions.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.plans.scratch import checkpoint, store
from blotter.plans.settings import HOT_KEY_ROWS
from blotter.plans.skew import SALT_COUNT_COLUMN, find_hot_keys, with_salt_count

_PARTITION_ID_COLUMN = "_slice"
_OFFSET_COLUMN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    ``whole`` holds the groups that fit in one task and ``sliced`` the range-partitioned ones; either may be None.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Prepare a DataFrame for window calculations, range-partitioning oversized groups."""
        if not keys:
            return cls(keys, order_cols, None, _partition_by_range(df, order_cols))
        stored = store(df)
        if (
            stored.rows <= HOT_KEY_ROWS.of(df.sparkSession)
            or (hot_keys := find_hot_keys(stored.frame, keys)) is None
        ):
            return cls(keys, order_cols, stored.frame, None)
        flagged = with_salt_count(stored.frame, keys, hot_keys)
        cold_rows, hot_rows = (
            flagged.filter(predicate).drop(SALT_COUNT_COLUMN)
            for predicate in (
                F.col(SALT_COUNT_COLUMN) == 1,
                F.col(SALT_COUNT_COLUMN) > 1,
            )
        )
        return cls(
            keys,
            order_cols,
            cold_rows,
            _partition_by_range(hot_rows, [*keys, *order_cols]),
        )

    @property
    def frame(self) -> DataFrame:
        """All rows, with the columns added so far."""
        parts = [
            part.drop(_PARTITION_ID_COLUMN)
            for part in (self.whole, self.sliced)
            if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def with_previous(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` among the preceding rows of the group."""
        return self._with_neighbour(output_col, value, F.asc, F.max_by)

    def with_next(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the first non-null ``value`` among the following rows of the group."""
        return self._with_neighbour(output_col, value, F.desc, F.min_by)

    def with_sum_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the sum of ``value`` over the preceding rows of the group, or 0 for the first row."""

        def null_safe_add(*terms: Column) -> Column:
            return reduce(operator.add, (F.coalesce(term, F.lit(0)) for term in terms))

        return self._with_fold(
            output_col,
            value,
            F.asc,
            fold=F.sum,
            slice_total=F.sum(value),
            combine=null_safe_add,
        )

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        direction: Callable[[str], Column],
        agg_func: Callable[..., Column],
    ) -> "OrderedGroups":
        return self._with_fold(
            output_col,
            value,
            direction,
            fold=lambda column: F.last(column, ignorenulls=True),
            slice_total=agg_func(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
        )

    def _with_fold(
        self,
        output_col: str,
        value: Column,
        direction: Callable[[str], Column],
        fold: Callable[[Column], Column],
        slice_total: Column,
        combine: Callable[..., Column],
    ) -> "OrderedGroups":
        """Aggregate ``value`` over the preceding rows in ``direction`` order, within and across partitions."""

        def build_preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        cold_rows, hot_rows = self.whole, self.sliced
        if cold_rows is not None:
            cold_rows = cold_rows.withColumn(
                output_col,
                combine(
                    fold(value).over(build_preceding_window(self.keys, self.order))
                ),
            )
        if hot_rows is not None:
            partition_keys = [*self.keys, _PARTITION_ID_COLUMN]
            # One row per partition and hot key. Both are bounded by the number of shuffle partitions.
            partition_totals = hot_rows.groupBy(*partition_keys).agg(
                slice_total.alias(_OFFSET_COLUMN)
            )
            offsets = partition_totals.select(
                F.struct(*partition_keys).alias("_piece"),
                fold(F.col(_OFFSET_COLUMN))
                .over(build_preceding_window(self.keys, [_PARTITION_ID_COLUMN]))
                .alias(_OFFSET_COLUMN),
            )
            hot_rows = (
                hot_rows.withColumn(
                    output_col,
                    fold(value).over(
                        build_preceding_window(partition_keys, self.order)
                    ),
                )
                .join(
                    F.broadcast(checkpoint(offsets)),
                    F.struct(*partition_keys) == F.col("_piece"),
                )
                .withColumn(
                    output_col, combine(F.col(output_col), F.col(_OFFSET_COLUMN))
                )
                .drop("_piece", _OFFSET_COLUMN)
            )
        return replace(self, whole=cold_rows, sliced=hot_rows)


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index, ascending by ``order_cols``, without moving all rows to a single partition."""
    return (
        OrderedGroups.of(df, [], order_cols).with_sum_before(output_col, F.lit(1)).frame
    )


def _partition_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows. Boundaries are sampled, so checkpointing keeps them stable across reads."""
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
