"""Tuning settings read from the Spark session. They affect plan selection but never change exact results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark setting with its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Setting("spark.blotter.broadcastBytes", 64 << 20)
# A key with fewer rows than this is never treated as hot.
HOT_KEY_ROWS = Setting("spark.blotter.hotKeyRows", 25_000)
# Maximum number of sites for which nearest-site jobs use a grid lookup instead of a search.
GRID_SITES = Setting("spark.blotter.gridSites", 1_000)
# A map cell with more sites than this is subdivided instead of being compared site by site.
CELL_SITES = Setting("spark.blotter.cellSites", 64)
# Maximum number of graph edges that one task holds in memory.
TASK_EDGES = Setting("spark.blotter.taskEdges", 250_000)
# Maximum rows per file for tables used in key lookups.
FILE_ROWS = Setting("spark.blotter.fileRows", 1_000_000)
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
