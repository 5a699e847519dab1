"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from blotter.llm.minhash import (
    NODES_PER_BLOCK,
    drop_near_duplicates,
    find_near_duplicates,
)
from blotter.llm.sketches import SimilarityConfig
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def cluster_by_brute_force(texts, shingle_size):
    shingle_sets = []
    for words in (split_words(text, lower=True) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    return [
        (n, len(shingle_sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_near_duplicate_corpus():
    """Generate variants near the similarity threshold, a chain of overlapping texts, and texts sharing a passage."""
    rng, texts = random.Random(2), []
    for seed, length in enumerate((30, 120, 400)):
        for _ in range(45):
            words = generate_words(length, seed)
            for index in rng.sample(range(length), rng.randrange(length // 22 + 2)):
                words[index] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [numbered_words(start, start + 200) for start in range(0, 600, 15)]
    texts += [
        " ".join(generate_words(200, 7) + generate_words(rng.randrange(10, 90), seed))
        for seed in range(10, 60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_nodes", [4, 1_000])
def test_clusters_match_brute_force(spark, configure, block_nodes):
    configure(NODES_PER_BLOCK.key, block_nodes)
    assert_rows_equal(
        find_near_duplicates(documents(spark, enumerate(make_near_duplicate_corpus()))),
        cluster_by_brute_force(make_near_duplicate_corpus(), 5),
    )


def test_large_data_plans_handle_edge_cases_and_threshold_boundary(spark, large_plans):
    boundary_texts = [
        numbered_words(0, 503),
        numbered_words(0, 403),
        numbered_words(1000, 1503),
        numbered_words(1000, 1402),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        "a a a a",
        LONG_TEXT,
        LONG_TEXT[9_000:],
    ]
    expected = cluster_by_brute_force(texts, 4)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_rows_equal(
        find_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (
        numbered_words(start, start + 100) for start in (0, 200, 400)
    )
    retained_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, None),
        (4, None),
        (5, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_a),
        (None, text_c),
        (3, text_b),
        (3, text_b),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, duplicate_rows + retained_rows), "origin", "node", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), retained_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_min_sketch_overlap_allows_for_sampling_error():
    assert (
        SimilarityConfig(sketch_size=4, threshold=0.5, miss_chance=0.07).least_shared()
        == 1
    )
    assert SimilarityConfig(threshold=1).least_shared() == 128
    with pytest.raises(ValueError):
        SimilarityConfig(sketch_size=4, threshold=0.5)
