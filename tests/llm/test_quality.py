"""Test text signals against a Python reference and the label model on synthetic votes with known accuracies."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from blotter.llm.label_model import fit_label_model
from blotter.llm.quality import drop_low_quality, fit_rules, with_quality_verdict
from blotter.llm.text_signals import with_signals
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_words,
    with_conflicting_columns,
    split_words,
)

HIGH_QUALITY_TEXTS = [generate_prose(120, seed) for seed in range(80)]
# Synthetic texts, deliberately corrupted.
LOW_QUALITY_TEXTS = [
    corrupt(generate_words(120, seed))
    for seed in range(6)
    for corrupt in (" | ".join, "### ".join, lambda words: "!! ".join(words).upper())
]


def compute_expected_counts(text):
    words = split_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(word == next_word for word, next_word in pairwise(words)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_dup_line_words": len(words)
        - sum(len(split_words(line)) for line in set(lines)),
        "n_ended_lines": sum(split_words(line)[-1][-1] in ".?!\"'" for line in lines),
    }


def test_signals_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS[:3],
        "a b",
        "c a b c",
        "a b c x a b c",
        "a b c",
        "a b c",
        "A b c a b c",
        LONG_TEXT,
    ]
    signals_df = with_signals(
        with_conflicting_columns(
            documents(spark, enumerate(texts)).coalesce(1), "n_words"
        )
    )
    expected = [
        (doc_id, *compute_expected_counts(text).values())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        signals_df.select("doc_id", *compute_expected_counts("")), expected
    )
    assert with_signals(documents(spark, [(1, None)])).first().n_words == 0


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), np.ones(5, bool)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    assert ((model.posterior(votes) > 0.5) == is_positive).mean() > (
        (votes.sum(axis=1) >= 0) == is_positive
    ).mean()


def test_label_model_classifies_large_clean_corpus_as_high_quality():
    vote_patterns = np.array([[0, 1, 1], [0, 1, 0], [0, 0, 1], [-1, 1, 1]])
    model = fit_label_model(
        vote_patterns, np.array([900, 60, 39, 1]) * 10**7, np.array([False, True, True])
    )
    assert model.posterior(vote_patterns).min() > 0.5


def test_rejects_low_quality_texts_but_tolerates_single_negative_vote(spark):
    unterminated_texts = [
        text.replace(".\n", "\n").rstrip(".") for text in HIGH_QUALITY_TEXTS[:20]
    ]
    signals_df = with_signals(
        documents(
            spark,
            enumerate([*unterminated_texts, *HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS]),
        )
    )
    rows = (
        with_quality_verdict(signals_df, fit_rules(signals_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 100 + [False] * len(LOW_QUALITY_TEXTS)
    assert {row.objections for row in rows[:20]} == {"sentence_ends"}
    assert all(row.quality < 0.5 for row in rows[100:])


def test_base_rule_boundary_values(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [
                *(f"u{n}" for n in range(num_unique)),
                *[f"t{n}" for n in range(num_repeated)] * 2,
            ]
        )

    signals_df = with_signals(
        documents(
            spark,
            enumerate(
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(50, 25),
                    make_text(49, 25),
                ]
            ),
        )
    )
    failed = [
        row.base_failed
        for row in with_quality_verdict(signals_df, fit_rules(signals_df))
        .orderBy("doc_id")
        .collect()
    ]
    assert failed == [True, False, False, True]


def test_filters_edge_cases_without_modifying_retained_rows(spark):
    retained_rows = [
        *enumerate([*HIGH_QUALITY_TEXTS, LONG_TEXT]),
        (None, HIGH_QUALITY_TEXTS[0]),
        (0, HIGH_QUALITY_TEXTS[0]),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*retained_rows, *enumerate(EDGE_CASE_TEXTS + LOW_QUALITY_TEXTS)]
        ),
        "kept",
        "quality",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in retained_rows],
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
