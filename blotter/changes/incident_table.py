"""A persistent incident table updated from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from blotter.changes.feed import CHANGE_ORDER_COLUMNS, is_delete, last_changes
from blotter.plans.joins import lookup_join
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import make_scratch_path
from blotter.sources import tables
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.schemas import INCIDENT_HEADERS, INCIDENT_SCHEMA
from blotter.sources.versions import VersionedTable

_CHANGE_SCHEMA = (
    f"{INCIDENT_SCHEMA}, changed_at timestamp_ntz, update_id bigint, op string"
)


class IncidentTable:
    """A merge-on-read Parquet table: merges append to a change log, and reads apply it to the base snapshot.

    Changes are scattered across the table's files, so copy-on-write would rewrite nearly everything.
    Changed reports keep their change metadata, and deleted reports are kept as tombstones. Merges are therefore
    idempotent and independent of ordering and batching. They are also atomic: an interrupted merge has no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._originals = VersionedTable(spark, f"{path}/originals", INCIDENT_SCHEMA)
        self._changed = KeyedLog(
            spark, f"{path}/changed", _CHANGE_SCHEMA, "dr_no", last_changes
        )

    def exists(self) -> bool:
        """Return whether a base snapshot has been committed."""
        return bool(self._originals.numbers())

    def create(self, incidents: DataFrame) -> None:
        """Write the initial base snapshot."""
        if self.exists():
            raise FileExistsError(
                f"There already is a table in {self._originals.path}."
            )
        self._originals.write(self._conformed(incidents), 0)

    def merge(self, changes: DataFrame) -> None:
        """Replace each report's stored rows with its latest change, unless a newer one was already applied."""
        self._changed.append(
            self._conformed(last_changes(changes), *CHANGE_ORDER_COLUMNS, "op"),
            self._changed.next_number(),
        )

    def compact(self) -> None:
        """Rewrite the base snapshot without superseded rows, so reads no longer need to filter them out.

        This costs one full rewrite and does not affect query results. The new version takes the next merge's number.
        """
        if (next_merge_number := self._changed.next_number()) > (
            version := self._originals.newest()
        ):
            self._originals.write(
                self._untouched(version, next_merge_number), next_merge_number
            )

    def rows(self) -> DataFrame:
        """Return the current incidents with the ``update_id`` and ``changed_at`` of their latest change, if any."""
        version = self._originals.newest()
        next_merge_number = self._changed.next_number()
        upserts = (
            self._changed.read(before=next_merge_number).filter(~is_delete()).drop("op")
        )
        return self._untouched(version, next_merge_number).unionByName(
            upserts, allowMissingColumns=True
        )

    def _untouched(self, version: int, next_merge_number: int) -> DataFrame:
        changed_keys = self._changed.keys_since(version, before=next_merge_number)
        return lookup_join(
            self._originals.read(version), changed_keys, ["dr_no"], "left_anti"
        )

    def _conformed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        empty_df = create_literal_table(self._spark, [], INCIDENT_SCHEMA)
        return empty_df.unionByName(df, allowMissingColumns=True).select(
            *INCIDENT_HEADERS, *extra_columns
        )


def crime_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge inserts, corrections and deletions into the incident table and return the result."""
    table = IncidentTable(spark, make_scratch_path(spark, "incidents"))
    table.create(tables.incidents(spark, folder))
    table.merge(tables.changes(spark, folder))
    return table.rows().select(
        "dr_no",
        "date_occ",
        "time_occ",
        "premis_desc",
        "status_desc",
        "lat",
        "lon",
        "update_id",
    )
