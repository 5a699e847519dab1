"""Census block adjacency. Assumes adjacent blocks have identical vertices along their shared border."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.domain.blocks import block_rings
from blotter.operators.edges import (
    ENDPOINT_COLUMNS,
    explode_edges,
    normalize_edge_direction,
)
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, checkpoint, store

# Cost of moving between two adjacent blocks in `crossings`.
CROSSING_COST = 2
# Height of the latitude bands in the `crossings` sort key. Each band is ordered west to east.
_BAND_DEGREES = 0.5


def explode_segments(blocks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ring segment with the given columns. A block may have duplicate segments."""
    rings = blocks.select(*columns, F.explode(block_rings()).alias("ring"))
    return normalize_edge_direction(explode_edges(rings, close=False)).drop("reversed")


def block_node_id(feature_id: str) -> Column:
    """Return a block's node ID in the `Borders.crossings` graph."""
    return F.col(feature_id).cast("string")


class Borders:
    """Border segments shared between census blocks.

    A segment normally belongs to two blocks, so its minimum and maximum ``feature_id`` identify both
    without a join. Duplicate or overlapping blocks can make a segment occur more than twice, which flags
    it as ``crowded``. Only `pairs` enumerates all block pairs on such segments, as its output requires it.
    """

    def __init__(self, blocks: DataFrame) -> None:
        self._sides = explode_segments(blocks, "feature_id")
        self._shared = checkpoint(
            self._sides.groupBy(*ENDPOINT_COLUMNS)
            .agg(
                F.min("feature_id").alias("a"),
                F.max("feature_id").alias("b"),
                (F.count("*") > 2).alias("crowded"),
            )
            .filter(F.col("a") < F.col("b"))
            .withColumn("segment_id", F.monotonically_increasing_id())
        )

    def pairs(self) -> DataFrame:
        """Return one row per segment and pair of blocks sharing it, with ``a`` < ``b``."""
        left = self._in_crowds.frame.select(
            "segment_id", *ENDPOINT_COLUMNS, F.col("feature_id").alias("a")
        )
        right = self._in_crowds.narrowed(
            self._in_crowds.frame.selectExpr("segment_id", "feature_id AS b")
        )
        multi_block_pairs = lookup_join(
            left, right, ["segment_id"], condition=F.col("a") < F.col("b")
        )
        return self._between_two().unionByName(multi_block_pairs.drop("segment_id"))

    def links(self) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connected components as the full adjacency graph."""
        return (
            self._between_two()
            .select("a", "b")
            .union(self._in_crowds.frame.select("a", "feature_id"))
        )

    def links_within(self, groups: DataFrame, column: str) -> DataFrame:
        """Like `links`, but only connect blocks with the same ``column`` value in ``groups``, keyed by ``feature_id``."""
        groups_a, groups_b = (
            groups.select(F.col("feature_id").alias(endpoint), column)
            for endpoint in ("a", "b")
        )
        direct_edges = (
            self._between_two().join(groups_a, "a").join(groups_b, ["b", column])
        )
        segment_blocks = self._in_crowds.frame.selectExpr(
            "segment_id", "feature_id AS b"
        ).join(groups_b, "b")
        min_block_ids = segment_blocks.groupBy("segment_id", column).agg(
            F.min("b").alias("a")
        )
        return direct_edges.select("a", "b").union(
            lookup_join(segment_blocks, min_block_ids, ["segment_id", column]).select(
                "a", "b"
            )
        )

    def crossings(self) -> DataFrame:
        """Return weighted edges (``node``, ``neighbour``, ``step``) between blocks, identified by `block_node_id`.

        Each ``crowded`` segment becomes a hub node, linked to its blocks at half the crossing cost. Sorting by
        ``locality`` clusters edges that are geographically close.
        """
        locality = F.struct(F.floor(F.col("y1") / _BAND_DEGREES).alias("band"), "x1")
        neighbours = (
            self._between_two()
            .groupBy("a", "b")
            .agg(F.min("y1").alias("y1"), F.min("x1").alias("x1"))
        )
        direct_edges = neighbours.select(
            block_node_id("a"), block_node_id("b"), F.lit(CROSSING_COST), locality
        )
        hub_id = F.format_string("segment %d", "segment_id")
        hub_edges = self._in_crowds.frame.select(
            block_node_id("feature_id"), hub_id, F.lit(CROSSING_COST // 2), locality
        )
        undirected_edges = direct_edges.union(hub_edges).toDF(
            "a", "b", "step", "locality"
        )
        return undirected_edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)", "step", "locality"
        )

    def _between_two(self) -> DataFrame:
        return self._shared.filter("NOT crowded").select(*ENDPOINT_COLUMNS, "a", "b")

    @cached_property
    def _in_crowds(self) -> Stored:
        multi_block_segments = self._shared.filter("crowded").select(
            *ENDPOINT_COLUMNS, "segment_id", "a"
        )
        return store(
            lookup_join(self._sides, multi_block_segments, ENDPOINT_COLUMNS).distinct()
        )
