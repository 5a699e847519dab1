"""Helpers to avoid repeated expression evaluation and to isolate SQL config overrides."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.scratch import checkpoint

_COMPUTED_COLUMN = "_computed"


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projected expression everywhere the filter references it, so a parsed
    and range-checked number is parsed three or four times. Exploding a single-element array acts as a
    pushdown barrier while staying within whole-stage codegen.
    """
    exploded_df = df.withColumns(columns).withColumn(
        _COMPUTED_COLUMN, F.explode(F.array(F.struct(*columns)))
    )
    return exploded_df.withColumns(
        {name: F.col(f"{_COMPUTED_COLUMN}.{name}") for name in columns}
    ).drop(_COMPUTED_COLUMN)


def checkpoint_with_settings(
    settings: Mapping[str, str],
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Eagerly apply ``transform`` with the given SQL config overrides and return the checkpointed result.

    It runs in a copy of the session, so the overrides never affect concurrent queries.
    """
    spark = df.sparkSession
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    return _move_to_session(
        checkpoint(transform(_move_to_session(df, isolated_session))), spark
    )


def _move_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``. A union uses its left side's session, and the optimizer prunes that empty side."""
    empty_df = (
        session.range(0)
        .limit(0)
        .select(*(F.lit(None).alias(name) for name in df.columns))
    )
    return empty_df.union(df)
