"""Process the change feed: ``update_id``, ``op``, ``changed_at``, ``published_at`` and the report columns.

Changes can arrive out of order and more than once. Each report's changes are applied in order of
``changed_at``, then ``update_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordered import OrderedGroups
from blotter.operators.ranking import top_n_per_group
from blotter.sources import tables

CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")


def is_delete() -> Column:
    """Return whether a change deletes its report. All other operations carry the full new row."""
    return F.col("op") == "delete"


def is_insert() -> Column:
    """Return whether a change inserts a new report."""
    return F.col("op") == "insert"


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``dr_no``."""
    return top_n_per_group(
        changes, ["dr_no"], [F.desc(name) for name in CHANGE_ORDER_COLUMNS], 1
    ).drop("ranking")


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of report statuses, each valid from its first change until the next version.

    The tracked columns are ``deleted`` and ``status_desc``; a change that alters neither extends the current version.
    """
    states = changes.select(
        "dr_no",
        *CHANGE_ORDER_COLUMNS,
        is_delete().alias("deleted"),
        F.when(~is_delete(), F.col("status_desc")).alias("status_desc"),
    ).distinct()
    state = F.struct("deleted", "status_desc")
    is_new_version = (~state.eqNullSafe(F.col("previous"))).cast("int")
    versioned_states = (
        OrderedGroups.of(states, ["dr_no"], CHANGE_ORDER_COLUMNS)
        .with_previous("previous", state)
        .with_sum_before("earlier_versions", is_new_version)
        .with_next("next_at", F.col("changed_at"))
        .frame.withColumn(
            "version_no", (F.col("earlier_versions") + is_new_version).cast("int")
        )
    )
    return versioned_states.groupBy(
        "dr_no", "version_no", "deleted", "status_desc"
    ).agg(
        F.min("changed_at").alias("valid_from"),
        F.when(F.count("next_at") == F.count("*"), F.max("next_at")).alias("valid_to"),
        F.count("*").alias("change_count"),
    )


def find_first_corrections(changes: DataFrame, max_delay_hours: int = 168) -> DataFrame:
    """Match each insert to its report's next non-insert change within ``max_delay_hours``, or to nulls if none.

    ``update_id`` must be unique. This is a sort-based as-of join: inserts sort before other changes with
    the same timestamp, and each looks ahead to the next correction, which avoids a self-join.
    """
    events = changes.select(
        "dr_no", "op", *CHANGE_ORDER_COLUMNS, (~is_insert()).alias("corrects")
    )
    ordered = OrderedGroups.of(
        events, ["dr_no"], ["changed_at", "corrects", "update_id"]
    )
    with_next_correction = ordered.with_next(
        "following", F.when(F.col("corrects"), F.struct("op", *CHANGE_ORDER_COLUMNS))
    ).frame
    delay = F.col("following.changed_at") - F.col("changed_at")
    is_within_window = delay <= F.make_dt_interval(hours=F.lit(max_delay_hours))
    return with_next_correction.filter(is_insert()).select(
        F.col("update_id").alias("insert_id"),
        "dr_no",
        F.when(is_within_window, F.col("following.update_id")).alias("correction_id"),
        F.when(is_within_window, F.col("following.op")).alias("correction_op"),
        F.when(is_within_window, delay.cast("long")).alias("delay_seconds"),
    )


def incident_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build validity intervals for each report's status to support point-in-time lookups."""
    return build_status_history(tables.changes(spark, folder))
