"""Streaming versions of the Parquet conversion and the incident reports.

Incidents may arrive years late and must still be counted, so none of these jobs uses a watermark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.domain.incidents import (
    with_valid_date,
    with_valid_period,
    street_count_aggs,
)
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, store
from blotter.reports.nearest_station import (
    closest_per_incident,
    build_match_struct,
    find_nearest_stations,
)
from blotter.reports.street_share import with_street_pct
from blotter.reports.top_months import rank_months, extract_year_and_month
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.versions import VersionedTable
from blotter.streaming.runner import StreamJob

# Add and retract distances as decimals, so totals do not drift or depend on batch boundaries.
_MILES_TYPE = "decimal(28,12)"


class ParquetConversion(StreamJob):
    """Appends each incoming row to a Parquet table exactly once."""

    def result(self) -> DataFrame:
        """Read the output table. The file sink's metadata log hides files from uncommitted batches."""
        return self.spark.read.parquet(f"{self.path}/table")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", f"{self.path}/table")


class StreetShare(StreamJob):
    """Maintains the street crime share per period. The state holds two counts per period."""

    def result(self) -> DataFrame:
        """Return the latest report, with the same columns as the batch report."""
        return self._reports.read_newest()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = with_valid_period(stream).groupBy("period").agg(*street_count_aggs())
        return (
            with_street_pct(counts)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def _store(self, report: DataFrame, batch_id: int) -> None:
        self._reports.write(report, batch_id)

    @property
    def _reports(self) -> VersionedTable:
        schema = "period string, street_pct double, total_crimes bigint, street_crimes bigint"
        return VersionedTable(self.spark, f"{self.path}/report", schema)


class TopMonths(StreamJob):
    """Maintains each year's top three months by incident count. The state holds one count per month."""

    def result(self) -> DataFrame:
        """Return the latest report, with the same columns as the batch report."""
        return self._reports.read_newest()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        monthly_counts = (
            with_valid_date(stream)
            .groupBy(*extract_year_and_month())
            .agg(F.count("*").alias("crime_total"))
        )
        return monthly_counts.writeStream.outputMode("complete").foreachBatch(
            self._store
        )

    def _store(self, monthly_counts: DataFrame, batch_id: int) -> None:
        self._reports.write(rank_months(monthly_counts), batch_id)

    @property
    def _reports(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.path}/report",
            "year int, month int, crime_total bigint, ranking int",
        )


@dataclass(frozen=True)
class NearestStationSummary(StreamJob):
    """Maintains the incident count and mean distance per nearest division, using each incident's closest match.

    Each batch adds its matches to the running totals, then retracts the farther of the two matches for any
    previously seen incident. It reads only the stored files that may contain its incidents.
    """

    stations: DataFrame

    def result(self) -> DataFrame:
        """Return the latest summary, with the same columns as the batch report."""
        return self._summaries.read_newest().drop("total_miles")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("dr_no", "lat", "lon").writeStream.foreachBatch(
            self._store
        )

    def _store(self, incidents: DataFrame, batch_id: int) -> None:
        # Report numbers are never empty here, so the empty string is a safe sentinel for a null join key.
        new_matches = store(
            find_nearest_stations(incidents, self.stations).fillna({"crime_id": ""})
        )
        self._matches.append(new_matches.frame, batch_id)

        totals = self._summaries.read_newest(before=batch_id).drop("average_distance")
        for matches, sign in (
            (new_matches.frame, 1),
            (self._outdone(new_matches, batch_id), -1),
        ):
            miles = (sign * F.col("distance_miles")).cast(_MILES_TYPE)
            totals = totals.union(matches.select("division", F.lit(sign), miles))
        summary = (
            totals.groupBy("division")
            .agg(
                F.sum("crime_count").alias("crime_count"),
                F.sum("total_miles").cast(_MILES_TYPE).alias("total_miles"),
            )
            .filter(F.col("crime_count") > 0)
            .withColumn(
                "average_distance",
                F.round(F.col("total_miles").cast("double") / F.col("crime_count"), 3),
            )
        )
        self._summaries.write(summary, batch_id)

    def _outdone(self, new_matches: Stored, batch_id: int) -> DataFrame:
        """Return the matches to retract: the farther of the old and new match for each previously seen incident."""
        crime_ids = new_matches.narrowed(new_matches.frame.select("crime_id"))
        previous_matches = self._matches.matching(
            crime_ids, before=batch_id, mostly_new=True
        )
        # Previously seen incidents are a subset of the batch, so they are the smaller side of the join.
        joined = lookup_join(
            new_matches.frame,
            previous_matches.select("crime_id", build_match_struct().alias("earlier")),
            ["crime_id"],
        )
        return joined.select(
            F.greatest(build_match_struct(), "earlier").alias("worse")
        ).select("worse.*")

    @property
    def _matches(self) -> KeyedLog:
        schema = "crime_id string, division string, distance_miles double"
        return KeyedLog(
            self.spark, f"{self.path}/matches", schema, "crime_id", closest_per_incident
        )

    @property
    def _summaries(self) -> VersionedTable:
        schema = f"division string, crime_count bigint, total_miles {_MILES_TYPE}, average_distance double"
        return VersionedTable(self.spark, f"{self.path}/report", schema)
