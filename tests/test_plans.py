"""Tests for checkpointing, size estimation and skewed joins."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter.plans import settings
from blotter.plans.evaluation import checkpoint_with_settings, with_computed
from blotter.plans.joins import JOIN_STRATEGIES, lookup_join
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import make_scratch_path, get_checkpoint_dir, store
from blotter.plans.skew import find_hot_keys
from tests.comparing import assert_rows_equal
from tests.rows import get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are identical and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END")
    return spark.range(3000).select(key.alias("key"), (key % 5).alias("value"))


@pytest.fixture
def lookup(spark):
    return spark.range(2000).selectExpr("id div 2 AS key", "id % 4 AS bound")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_scratch_path(spark, "x")
    second = make_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_store_size_includes_nested_strings(spark):
    rows = [(1, [{"name": "x" * 1000}] * 10), (2, None), (3, [None])]
    stored = store(
        create_literal_table(spark, rows, "id int, parts array<struct<name: string>>"),
        highest=F.max("id"),
    )
    assert (stored.rows, stored.totals) == (3, {"highest": 3})
    assert 10_000 < stored.size < 11_000


def test_computed_columns_are_not_inlined_into_filters(spark, capsys):
    df = with_computed(spark.range(9), wave=F.sin("id")).filter(
        (F.col("wave") > 0) & (F.col("wave") < 0.9)
    )
    assert get_physical_plan(df, capsys).count("SIN(") == 1


def test_find_hot_keys_returns_only_skewed_keys(facts, lookup, configure):
    configure(settings.HOT_KEY_ROWS.key, 10)
    assert sorted(row[1] for row in find_hot_keys(facts, ["key"]).collect()) == [6, 11]
    assert find_hot_keys(lookup, ["key"]) is None


@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_every_strategy_matches_plain_join(facts, lookup, configure, strategy):
    configure(settings.HOT_KEY_ROWS.key, 10)
    assert_rows_equal(
        lookup_join(facts, lookup, ["key"], strategy=strategy),
        facts.join(lookup, "key").collect(),
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_types_with_a_condition(facts, lookup, either_plans, how):
    right_df = lookup.withColumnRenamed("key", "other")
    expected = facts.join(right_df, F.expr("key = other AND value < bound"), how).drop(
        "other"
    )
    assert_rows_equal(
        lookup_join(facts, lookup, ["key"], how, condition=F.expr("value < bound")),
        expected.collect(),
    )


def test_duplicate_rows_are_spread_across_partitions(
    facts, lookup, large_plans, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined = lookup_join(facts, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = [
        row["count"]
        for row in joined.filter("key = 0").groupBy("task").count().collect()
    ]
    assert (
        len(partition_counts) >= 4 and max(partition_counts) < sum(partition_counts) / 2
    )


def test_oversized_lookup_is_not_broadcast_even_when_requested(
    facts, lookup, configure, capsys, caplog
):
    configure(settings.BROADCAST_BYTES.key, 1000)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, lookup, ["key"], strategy="broadcast"), capsys
    )
    assert "too many for a broadcast join" in caplog.text


@pytest.mark.parametrize(
    ("limit", "operator"),
    [
        (48_000, "BroadcastHashJoin"),
        (47_999, "ShuffledHashJoin"),
        (5_999, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_size(
    facts, lookup, configure, capsys, limit, operator
):
    configure(settings.BROADCAST_BYTES.key, limit)
    assert operator in get_physical_plan(lookup_join(facts, lookup, ["key"]), capsys)


def test_lookup_join_rejects_invalid_arguments(facts, lookup):
    with pytest.raises(ValueError, match="Unknown join strategy"):
        lookup_join(facts, lookup, ["key"], strategy="fastest")
    with pytest.raises(
        ValueError, match="not offered, because it compares every row with every other"
    ):
        lookup_join(facts, lookup, ["key"], strategy="shuffle_replicate_nl")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            facts, lookup.selectExpr("int(key) AS key"), ["key"], strategy="merge"
        )


def test_checkpoint_config_overrides_do_not_leak_into_session(spark, configure):
    configure(settings.HOT_KEY_ROWS.key, 7)

    def transform(df):
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        assert settings.HOT_KEY_ROWS.of(df.sparkSession) == 7
        return df.selectExpr("4 div id AS quotient", "current_timezone() AS zone")

    result = checkpoint_with_settings(
        {"spark.sql.ansi.enabled": "false"}, spark.range(3), transform
    )
    assert result.sparkSession is spark
    assert_rows_equal(
        result, [(quotient, "America/Anchorage") for quotient in (None, 4, 2)]
    )
