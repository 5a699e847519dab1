"""A log-structured table in which the cost of an append is roughly proportional to the batch size."""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from blotter.operators.ordered import OrderedGroups
from blotter.plans.joins import fits_broadcast, lookup_join
from blotter.plans.scratch import Stored, checkpoint, store
from blotter.plans.settings import FILE_ROWS
from blotter.sources.versions import VersionedTable, read_paths


class KeyedLog:
    """Stores each batch as a *run* of Parquet files sorted by ``key``, with a manifest of the live files.

    The manifest records each file's key range, so lookups can skip irrelevant files. Compaction is size-tiered:
    once there are ``runs_per_tier`` runs of similar size, the next append merges them into its own run. Both the
    number of rewrites per row and the number of runs therefore grow logarithmically.

    ``merge`` reduces rows to those that must be retained. It must give the same result whether it is applied to all
    rows at once or to a subset first. A batch is committed once its manifest is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        runs_per_tier: int = 8,
    ) -> None:
        key_type = StructType.fromDDL(schema)[key].dataType.simpleString()
        manifest_schema = (
            f"run int, file string, low {key_type}, high {key_type}, rows bigint"
        )
        self._runs = VersionedTable(spark, f"{path}/runs", schema)
        self._manifests = VersionedTable(spark, f"{path}/manifests", manifest_schema)
        self._spark = spark
        self._key = key
        self._merge = merge
        self._runs_per_tier = runs_per_tier

    def next_number(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        return max(self._manifests.numbers(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any earlier batch with the same ID."""
        manifest = self._manifests.read_newest(before=batch_id)
        # Range partitioning scans its input twice, but a streaming batch must only be read once.
        df = checkpoint(df)
        if runs_to_compact := (
            self._crowded_runs(manifest) if batch_id >= self._runs_per_tier else []
        ):
            df = self._merge(df.unionByName(self._runs.read(*runs_to_compact)))
        # The row hash acts as a salt, so a hot key can be split across tasks.
        sorted_df = df.repartitionByRange(
            self._key, F.xxhash64(*df.columns)
        ).sortWithinPartitions(self._key)
        self._runs.write(
            sorted_df, batch_id, maxRecordsPerFile=FILE_ROWS.of(self._spark)
        )
        by_file = self._runs.read(batch_id).groupBy(
            F.lit(batch_id).alias("run"), F.col("_metadata.file_name")
        )
        file_stats = by_file.agg(F.min(self._key), F.max(self._key), F.count("*"))
        self._manifests.write(
            manifest.filter(~F.col("run").isin(runs_to_compact)).union(file_stats),
            batch_id,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged rows of all batches, or of those with an ID below ``before``."""
        return self._merge(self._runs.read(*self._live_runs(before)))

    def keys_since(self, start: int, before: int) -> DataFrame:
        """Return the distinct keys of the batches in ``[start, before)``, including runs compacted into them."""
        return (
            self._runs.read(*(run for run in self._live_runs(before) if run >= start))
            .select(self._key)
            .distinct()
        )

    def matching(
        self, lookup_keys: DataFrame | Stored, before: int, mostly_new: bool = False
    ) -> DataFrame:
        """Return the merged rows whose key is in ``lookup_keys``, from batches with an ID below ``before``.

        If ``lookup_keys`` is already materialized, it must contain only distinct, non-null keys. If the keys are too
        large to broadcast but ``mostly_new``, they are first filtered to existing keys, which shuffles only the key
        column instead of full rows.
        """
        keys = (
            lookup_keys
            if isinstance(lookup_keys, Stored)
            else store(lookup_keys.select(self._key).dropna().distinct())
        )
        candidates = read_paths(
            self._spark,
            self._runs.schema,
            self._files_for(keys.frame, before) if before else [],
        )
        if mostly_new and not fits_broadcast(keys):
            keys = store(
                lookup_join(
                    candidates.select(self._key), keys, [self._key], "left_semi"
                ).distinct()
            )
        return self._merge(lookup_join(candidates, keys, [self._key], "left_semi"))

    def _files_for(self, keys: DataFrame, before: int) -> list[str]:
        manifest = self._manifests.read_newest(before)
        # A file must be read if the smallest lookup key at or above its lower bound is within its key range.
        file_ranges = manifest.withColumn("is_key", F.lit(False))
        probe_keys = (
            self._deciding_keys(keys, manifest)
            .toDF("low")
            .withColumn("is_key", F.lit(True))
        )
        ordered = OrderedGroups.of(
            file_ranges.unionByName(probe_keys, True),
            [],
            ["low", "is_key", "run", "file"],
        )
        with_next_key = ordered.with_next(
            "next_key", F.when(F.col("is_key"), F.col("low"))
        ).frame
        matching_files = (
            with_next_key.filter("next_key <= high").select("run", "file").collect()
        )
        return [f"{self._runs.folder(run)}/{file}" for run, file in matching_files]

    def _deciding_keys(self, keys: DataFrame, manifest: DataFrame) -> DataFrame:
        """Reduce ``keys`` to a subset that selects exactly the same files.

        String keys are grouped by a prefix longer than the common prefix of any file's min and max keys. No file's
        range then fits inside a group, so a range containing any key of a group also contains the group's min or max.
        """
        if keys.schema[self._key].dataType != StringType():
            return keys
        common_prefix_len = F.expr(
            "array_max(filter(sequence(0, length(low)), n -> left(low, n) = left(high, n)))"
        )
        max_prefix_len = manifest.agg(F.max(common_prefix_len)).first()[0] or 0
        by_prefix = keys.groupBy(F.substring(self._key, 1, max_prefix_len + 1))
        bounds = by_prefix.agg(
            F.min(self._key).alias("first"), F.max(self._key).alias("last")
        )
        return bounds.select(F.explode(F.array_distinct(F.array("first", "last"))))

    def _live_runs(self, before: int | None) -> list[int]:
        return [
            row.run
            for row in self._manifests.read_newest(before)
            .select("run")
            .distinct()
            .collect()
        ]

    def _crowded_runs(self, manifest: DataFrame) -> list[int]:
        tiers = defaultdict(list)
        for run, row_count in manifest.groupBy("run").sum("rows").collect():
            tiers[int(math.log(row_count, self._runs_per_tier))].append(run)
        return [
            run
            for runs in tiers.values()
            if len(runs) >= self._runs_per_tier
            for run in runs
        ]
