"""CRUSH-style shard assignment over a weighted hierarchy of regions, racks and shards (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child of the current node gets a hash of the row key, scaled by
its weight, and the highest score wins. Shards receive rows in proportion to their weights without a lookup table.
When weights change, a row only moves into a subtree that gained weight or out of one that lost weight.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from blotter.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_input_columns,
    uniform,
    unpack_input_columns,
)
from blotter.operators.ordered import OrderedGroups


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region moves rows into
    that region, where they are distributed across its shards.
    """
    racks = (shard_id // shards_per_rack for shard_id in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a nullable key. Each row costs one hash per child of the nodes on its path."""
    if len({shard.number for shard in tree}) < len(tree) or not all(
        0 <= shard.weight < math.inf for shard in tree
    ):
        raise ValueError(
            "Shards need distinct numbers and finite weights of 0 or more."
        )
    weights: dict[str, Counter] = defaultdict(Counter)
    for shard in (shard for shard in tree if shard.weight):
        path = [
            "root",
            json.dumps([shard.region]),
            json.dumps([shard.region, shard.rack]),
            str(shard.number),
        ]
        for parent, child in zip(path, path[1:], strict=False):
            weights[parent][child] += shard.weight
    if not weights:
        raise ValueError("At least one shard must have a positive weight.")
    children = F.from_json(
        F.lit(json.dumps(weights)), "map<string, map<string, double>>"
    )

    def score_child(child: Column) -> Column:
        score = F.ln(uniform(key.cast("string"), child.key)) / child.value
        return F.struct(score.alias("draw"), child.key.alias("id"))

    node = F.lit("root")
    for _level in ("region", "rack", "shard"):
        node = F.array_max(
            F.transform(F.map_entries(F.element_at(children, node)), score_child)
        ).id
    return node.cast("int")


def with_shards(df: DataFrame, tree: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, so each shard has a reproducible pseudorandom order. A shard is indexed
    by many tasks in parallel. Rows with the same key, including null, share a shard but get distinct slots.
    """
    return unpack_input_columns(_assign_shard_slots(df, tree, key), "shard", "slot")


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write `with_shards` output to new ``<path>/shard=<n>`` partitions. Each file holds a sorted range of slots."""
    with_shards(df, tree, key).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_shard_slots(df: DataFrame, tree: Sequence[Shard], key: str) -> DataFrame:
    sharded = pack_input_columns(
        df, shard=shard_of(F.col(key), tree), draw=F.xxhash64(F.col(key).cast("string"))
    )
    scalars = [
        F.col(ROW_STRUCT_COLUMN)[field.name]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    keyed = sharded.withColumns(
        {
            "content": F.xxhash64("draw", *scalars),
            "copy": F.monotonically_increasing_id(),
        }
    )
    shard_groups = OrderedGroups.of(keyed, ["shard"], ["draw", "content", "copy"])
    return shard_groups.with_sum_before("slot", F.lit(1)).frame
