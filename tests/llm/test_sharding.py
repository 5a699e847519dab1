"""Test shard distribution, rebalancing and slot numbering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm.sharding import (
    Shard,
    build_uniform_tree,
    shard_of,
    with_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)

NUM_KEYS = 40_000
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    *((n, "x") for n in range(20, 200)),
    *[(7, "copy"), (None, None)] * 60,
]


def count_shard_transitions(spark, old_tree, new_tree):
    assignments_df = (
        spark.range(NUM_KEYS)
        .select(shard_of(F.col("id"), old_tree), shard_of(F.col("id"), new_tree))
        .toDF("old", "new")
    )
    return {
        (row.old, row.new): row[2]
        for row in assignments_df.groupBy("old", "new").count().collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        shard._replace(weight=weight)
        for shard, weight in zip(
            build_uniform_tree(7), (1, 3, 2, 0, 4, 1, 9), strict=True
        )
    ]
    fractions = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_transitions(spark, tree, tree).items()
    }
    assert fractions == pytest.approx(
        {shard.number: shard.weight / 20 for shard in tree if shard.weight}, abs=0.01
    )


def test_adding_shard_in_new_region_moves_rows_only_to_new_shard(spark):
    moved_counts = {
        pair: count
        for pair, count in count_shard_transitions(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved_counts} == {8}
    assert sum(moved_counts.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_tree = [
        build_uniform_tree(8)[0]._replace(weight=3),
        *build_uniform_tree(8)[1:],
    ]
    for old, new in count_shard_transitions(
        spark, build_uniform_tree(8), reweighted_tree
    ):
        changed_subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert changed_subtree_size is None or new // changed_subtree_size == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, -1)], [Shard("a", "a", 0), Shard("b", "b", 0)]]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_of(F.col("id"), tree)


def test_slots_are_contiguous_and_independent_of_row_order(spark, either_plans):
    sharded_rows = with_shards(
        with_conflicting_columns(documents(spark, ROWS), "shard", "slot", "draw"),
        build_uniform_tree(8),
    ).collect()
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert {(row.shard, row.slot) for row in sharded_rows} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }
    assert Counter(row[:2] for row in sharded_rows) == Counter(ROWS)
    assert {(row.draw, row["a.b c"]) for row in sharded_rows} == {("mine", "mine")}
    reordered_df = with_shards(
        documents(spark, ROWS[::-1]).repartition(3), build_uniform_tree(8)
    )
    assert_rows_equal(
        reordered_df.select("doc_id", "text", "shard", "slot"),
        [(*row[:2], row.shard, row.slot) for row in sharded_rows],
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        documents(spark, ROWS), build_uniform_tree(4), str(tmp_path / "shards")
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), ROWS
    )


def test_handles_empty_input(spark):
    assert with_shards(documents(spark, []), build_uniform_tree(8)).collect() == []
