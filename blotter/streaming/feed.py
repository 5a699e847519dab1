"""Streaming jobs on the change feed.

A change may be redelivered after any length of time, so each job keeps every ``update_id`` in Spark's
state store and deduplicates without a watermark. For long feeds, use the RocksDB state store, which
keeps that state on disk. The CLI already does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.changes.feed import (
    CHANGE_ORDER_COLUMNS,
    find_first_corrections,
    is_delete,
    is_insert,
)
from blotter.domain.incidents import sum_counts
from blotter.operators.ranking import top_n_per_group
from blotter.plans.scratch import checkpoint, store
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.schemas import CHANGE_SCHEMA, text_schema
from blotter.sources.versions import read_paths
from blotter.streaming.runner import StreamJob

STATE_COLUMNS = ("date_occ", "time_occ", "premis_desc", "status_desc", "lat", "lon")

_STATE_SCHEMA = (
    "dr_no string, update_id bigint, changed_at timestamp_ntz, op string, "
    f"{text_schema(STATE_COLUMNS)}, change_count bigint, bucket int"
)
# Report numbers that differ only in the last _BUCKET_DIGITS digits share one of at most _BUCKETS buckets.
_BUCKET_DIGITS, _BUCKETS = 6, 16_384


class IncidentState(StreamJob):
    """Maintains the latest version of every changed report, regardless of arrival order.

    ``<path>/current`` is a plain Parquet table of non-deleted reports. It is partitioned into buckets of
    adjacent report numbers, and each batch overwrites only the affected partitions. These are rebuilt from a
    log of report states, so an interrupted overwrite loses no data.
    """

    def result(self) -> DataFrame:
        """Return the latest state of each non-deleted report, with its ``change_count``."""
        published_paths = [f"{self.path}/current"] if self._states.next_number() else []
        return read_paths(self.spark, _STATE_SCHEMA, published_paths).drop(
            "op", "bucket"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        change = F.struct(*CHANGE_ORDER_COLUMNS, "op", *STATE_COLUMNS)
        bucket = F.expr(
            f"pmod(hash(left(dr_no, length(dr_no) - {_BUCKET_DIGITS})), {_BUCKETS})"
        )
        states = (
            _deduplicate_changes(
                stream.select("update_id", "dr_no", change.alias("change"))
            )
            .groupBy("dr_no")
            .agg(F.max("change").alias("last"), F.count("*").alias("change_count"))
            .select("dr_no", "last.*", "change_count", bucket.alias("bucket"))
        )
        return states.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, states: DataFrame, batch_id: int) -> None:
        updates = store(states, buckets=F.collect_set("bucket"))
        self._states.append(updates.frame, batch_id)
        affected_states = self._states.matching(updates.frame, before=batch_id + 1)
        current = store(
            affected_states.filter(~is_delete()).drop("op"),
            buckets=F.collect_set("bucket"),
        )
        writer = current.frame.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.path}/current", "overwrite", "bucket")
        # Dynamic overwrite only replaces partitions that have rows, so clear the empty ones explicitly.
        for empty_bucket in set(updates.totals["buckets"]) - set(
            current.totals["buckets"]
        ):
            current.frame.drop("bucket").limit(0).write.parquet(
                f"{self.path}/current/bucket={empty_bucket}", "overwrite"
            )

    @property
    def _states(self) -> KeyedLog:
        def get_latest_states(states: DataFrame) -> DataFrame:
            return top_n_per_group(states, ["dr_no"], [F.desc("change_count")], 1).drop(
                "ranking"
            )

        return KeyedLog(
            self.spark,
            f"{self.path}/states",
            _STATE_SCHEMA,
            "bucket",
            get_latest_states,
        )


class AreaWindowCounts(StreamJob):
    """Counts changes per booking division in 24-hour windows that slide every six hours.

    A change published more than 24 hours after it happened is overdue: it is logged separately and not counted.
    This rule depends only on the record itself, whereas a watermark would depend on arrival order.
    """

    def result(self) -> DataFrame:
        """Return ``change_count`` and ``new_reports`` for each ``area_name`` and ``window_start``."""
        return self._counts.read()

    def overdue(self) -> DataFrame:
        """Return the late changes that were excluded from the counts."""
        return self._overdue.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return _deduplicate_changes(stream).writeStream.foreachBatch(self._store)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        changes = checkpoint(changes)
        is_overdue = F.expr("published_at > changed_at + INTERVAL 24 HOURS")
        counts = (
            changes.filter(~is_overdue & F.col("area_name").isNotNull())
            .groupBy(
                "area_name",
                F.window("changed_at", "24 hours", "6 hours")["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                F.count("*").alias("change_count"),
                F.count_if(is_insert()).alias("new_reports"),
            )
        )
        self._overdue.append(changes.filter(is_overdue), batch_id)
        self._counts.append(counts, batch_id)

    @property
    def _counts(self) -> KeyedLog:
        def merge_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy("area_name", "window_start").agg(
                *sum_counts("change_count", "new_reports")
            )

        schema = "area_name string, window_start timestamp_ntz, change_count bigint, new_reports bigint"
        return KeyedLog(
            self.spark, f"{self.path}/counts", schema, "window_start", merge_counts
        )

    @property
    def _overdue(self) -> KeyedLog:
        return KeyedLog(self.spark, f"{self.path}/overdue", CHANGE_SCHEMA, "update_id")


class FirstCorrections(StreamJob):
    """Pairs each new report with its first correction or deletion within a week.

    A stream-stream join cannot emit an unmatched insert without a watermark, and would pair all
    changes of a report. Instead, each batch recomputes the as-of join for the affected reports,
    reading only the stored files that may contain them.
    """

    def result(self) -> DataFrame:
        """Return one row per insert. The three correction columns are null until a correction is matched."""
        return self._pairs.read().drop("batch")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return _deduplicate_changes(
            stream.select("dr_no", "op", *CHANGE_ORDER_COLUMNS)
        ).writeStream.foreachBatch(self._store)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        new_changes = checkpoint(changes)
        self._history.append(new_changes, batch_id)
        pairs = find_first_corrections(
            self._history.matching(new_changes, before=batch_id).unionByName(
                new_changes
            )
        )
        self._pairs.append(
            pairs.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
        )

    @property
    def _history(self) -> KeyedLog:
        schema = "dr_no string, op string, changed_at timestamp_ntz, update_id bigint"
        return KeyedLog(self.spark, f"{self.path}/history", schema, "dr_no")

    @property
    def _pairs(self) -> KeyedLog:
        def get_latest_pairs(pairs: DataFrame) -> DataFrame:
            return top_n_per_group(pairs, ["insert_id"], [F.desc("batch")], 1).drop(
                "ranking"
            )

        pair_schema = "insert_id bigint, dr_no string, correction_id bigint, correction_op string, delay_seconds bigint"
        return KeyedLog(
            self.spark,
            f"{self.path}/pairs",
            f"{pair_schema}, batch bigint",
            "insert_id",
            get_latest_pairs,
        )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["update_id"])
