"""Test source mixing against hand-computed targets and check its sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm.mixing import (
    build_mix_plan,
    mix_sources,
    weights_by_source,
    cyclic_weights,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)


def create_documents_by_source(spark, **doc_counts):
    """Create the given number of ten-word documents per source; the key ``null`` maps to a null source."""
    sources = [
        None if source == "null" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return documents(
        spark,
        [(doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def test_redistributes_budget_from_capped_sources(spark, either_plans):
    # Z, a, b and null split 2,100 words 1:2:3:1. b is capped at 30, and its excess pushes a over its cap of 900.
    plan_df = build_mix_plan(
        create_documents_by_source(spark, a=30, b=1, Z=150, null=29),
        cyclic_weights(1, 2, 3),
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    capped_rows = [("a", 300, 900.0, 900, 3, 3), ("b", 10, 30.0, 30, 3, 3)]
    assert_rows_equal(
        totals_df,
        [*capped_rows, ("Z", 1500, 585.0, 590, 0, 1), (None, 290, 585.0, 590, 2, 3)],
    )


def test_sampling_is_priority_weighted_and_deterministic(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "'one' AS source", "array(1, 3, 100)[id % 3] AS merit"
    )

    def collect_plan(df):
        return build_mix_plan(
            df,
            weights_by_source({"one": 1}),
            budget=0.5,
            size=F.lit(1),
            priority=F.col("merit"),
        ).collect()

    rows = collect_plan(docs_df)
    sampled_counts = Counter(row.merit for row in rows if row.copies)
    assert {row.merit: row.inclusion for row in rows} == pytest.approx(
        {1: 0.125, 3: 0.375, 100: 1}
    )
    assert (
        sampled_counts.total() == 4_500
        and sampled_counts[100] == 3_000
        and sampled_counts[1] == pytest.approx(375, abs=50)
    )
    assert_rows_equal(collect_plan(docs_df.repartition(5)), rows)


def test_meets_targets_with_edge_case_and_duplicate_rows(spark):
    rows = [
        (n, text, None, "odd") for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [(None, "a copy " * 500, None, "copies")] * 300 + [(1, None, None, "empty")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "target", "copies", "weight", "number"
    )
    plan_rows = build_mix_plan(docs_df, cyclic_weights(1, 2, 3)).collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source in ("odd", "copies", "empty"):
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 * bool(row.size)
            for row in source_rows
        )


def test_mix_resamples_rows_without_modifying_them(spark):
    docs_df = with_conflicting_columns(
        create_documents_by_source(spark, small=2, large=10, unwanted=4),
        "words",
        "copies",
    )
    mixed_df = mix_sources(
        docs_df, weights_by_source({"small": 1, "large": 1}), budget=0.5
    )
    assert mixed_df.columns == docs_df.columns
    counts = Counter((row.source, row.doc_id, row.copies) for row in mixed_df.collect())
    expected = [("large", "mine", 1)] * 4 + [("small", "mine", 2)] * 2
    assert sorted((key[0], key[2], count) for key, count in counts.items()) == expected


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), cyclic_weights(1, 2, 3)).collect() == []
