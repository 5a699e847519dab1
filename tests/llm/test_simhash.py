"""Test SimHash fingerprints against a bit-by-bit reference and near-duplicate search against brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm.simhash import (
    BlockTables,
    find_near_duplicate_pairs,
    simhash,
    with_near_duplicate_clusters,
)
from blotter.llm.words import Texts
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text):
    bit_weights = Counter()
    for word, count in Counter(split_words(text, lower=True)).items():
        word_hash = int(Texts.of(pa.array([word])).words().hashes()[0])
        for bit in range(64):
            bit_weights[bit] += (
                count.bit_length()
                * min(len(word.encode()), 12)
                * (1 if word_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in bit_weights.items() if weight > 0)
    )


def compute_fingerprints(spark, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(simhash(F.col("text")))
        .collect()
    ]


def make_clustered_fingerprints():
    """Generate fingerprints tightly clustered around a few centres, including exact duplicates."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        for _ in range(300)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "tied vote",
        generate_prose(200, 1),
        generate_prose(200, 1),
    ]
    assert compute_fingerprints(spark, texts) == [
        compute_reference_simhash(text) for text in texts
    ]


def test_small_edit_yields_small_hamming_distance(spark):
    original, edited, unrelated = compute_fingerprints(
        spark,
        [
            generate_prose(600, 1),
            generate_prose(600, 1) + " postscript",
            generate_prose(600, 2),
        ],
    )
    assert (
        hamming_distance(original, edited)
        <= BlockTables().radius
        < hamming_distance(original, unrelated) / 3
    )


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(5, 7, tile_side=7), BlockTables(0, 1)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, tables):
    pairs = (
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(make_clustered_fingerprints())), 2)
    )
    result_df = find_near_duplicate_pairs(
        create_literal_table(
            spark,
            [*enumerate(make_clustered_fingerprints()), (0, None)],
            FINGERPRINT_SCHEMA,
        ),
        tables,
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= tables.radius])


def test_clusters_and_near_duplicate_counts_match_brute_force(spark, either_plans):
    rows = list(enumerate(make_clustered_fingerprints()))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(rows, 2)
        if hamming_distance(left, right) <= 3
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = find_connected_components(range(len(rows)), edges)
    docs_df = create_literal_table(
        spark, [*rows, (900, None), (None, 5), (901, 5), (901, 5)], FINGERPRINT_SCHEMA
    )
    result_df = with_near_duplicate_clusters(
        with_conflicting_columns(docs_df, "n_near", "class_id", "copies"),
        BlockTables(tile_side=9),
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_near", "class_id"),
        [
            *((n, degrees[n], cluster_ids[n]) for n, _ in rows),
            (900, 0, 900),
            (None, 2, 901),
            (901, 2, 901),
            (901, 2, 901),
        ],
    )


def test_handles_empty_input(spark):
    assert (
        with_near_duplicate_clusters(
            documents(spark, []).withColumn("fingerprint", simhash(F.col("text")))
        ).collect()
        == []
    )
