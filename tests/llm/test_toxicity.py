"""Test the toxicity classifier and threshold calibration. The toxic words are synthetic placeholders."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import toxicity
from blotter.llm.text_cnn import (
    TrainingConfig,
    Words,
    fit_network,
    compute_loss_gradients,
)
from blotter.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_phrase(seed, phrase, length=80):
    words = generate_words(length, seed)
    words.insert(random.Random(seed).randrange(length), phrase)
    return " ".join(words)


def create_labeled_corpus(spark, num_docs):
    toxic_words = ("Zorx,", "quux!", "«WYVV»")
    rows = [
        (
            n,
            make_text_with_phrase(n, "" if n % 4 else toxic_words[n % 3]),
            "en" if n < 590 else "fr",
        )
        for n in range(num_docs)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 0)]
    labels_df = create_literal_table(
        spark,
        [*((n, int(n % 4 == 0)) for n in range(num_docs)), *edge_case_labels],
        LABEL_SCHEMA,
    )
    docs_df = documents(spark, [*rows, (None, None), (1, None)])
    return with_conflicting_columns(
        docs_df, "toxic", "score"
    ), with_conflicting_columns(labels_df, "text")


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*create_labeled_corpus(spark, 600))


def test_gradients_match_finite_differences():
    words = Words.of(pa.array([generate_prose(30, seed) for seed in range(6)]))
    labels = np.arange(6) % 2
    fitted = fit_network(words, labels, TrainingConfig(epochs=3, min_steps=0))
    network = replace(
        fitted,
        table=fitted.table.astype(float),
        filters=[bank.astype(float) for bank in fitted.filters],
    )
    dense_grads, row_indices, row_grads = compute_loss_gradients(network, words, labels)
    embedding_grads = np.zeros_like(network.table)
    embedding_grads[row_indices] = row_grads

    for parameter, gradient in zip(
        [*network.dense_parameters(), network.table],
        [*dense_grads, embedding_grads],
        strict=True,
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-4, -2e-4, 1e-4):
            parameter[index] += step
            losses.append(-np.log(np.abs(1 - labels - network.scores(words))).mean())
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient[index], rel=0.01
        )


def test_wide_filters_learn_word_order():
    labels = np.arange(900) % 2
    words = Words.of(
        pa.array(
            [
                make_text_with_phrase(n, "zorx quux" if n % 2 else "quux zorx", 12)
                for n in range(900)
            ]
        )
    )
    network = fit_network(
        words.take(np.arange(700)), labels[:700], TrainingConfig(epochs=30)
    )
    assert ((network.scores(words) > 0.5) == labels)[700:].mean() > 0.9


def test_classifies_unseen_texts_without_truncation(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(generate_prose(200, seed) for seed in range(1_000, 1_030)),
    ]
    toxic_texts = [
        f"{LONG_TEXT} zorx",
        "Quux",
        *(make_text_with_phrase(seed, "wyvv.") for seed in range(2_000, 2_030)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(clean_texts + toxic_texts), (None, "one"), (None, "one")]
        ),
        "toxic",
        "score",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*enumerate(clean_texts), (None, "one"), (None, "one")],
    )


def test_score_depends_only_on_text(spark, model):
    rows = [
        (1, "a zorx", "en", "x"),
        (2, "a zorx", "fr", "y"),
        (3, None, None),
        (4, "", "en"),
    ]
    scores = [
        row.score
        for row in with_toxicity(documents(spark, rows).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        scores[0::2] == pytest.approx(scores[1::2])
        and 0 <= scores[2] < 0.1
        and 0.7 < scores[0] <= 1
    )
    assert [row.lang for row in model.thresholds.frame.collect()] == ["en"]


def test_detects_toxic_word_in_text_with_invalid_utf8(spark, model):
    docs_df = spark.range(1).selectExpr(
        "string(id) AS lang", "string(unhex('FF' || id || id)) || ' zorx' AS text"
    )
    assert with_toxicity(docs_df, model).select("toxic").first().toxic


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"low": (0.105, 0.305), "high": (0.855, 0.955), "wide": (0.0, 1.0)}
    rows = [
        (lang, bool(label), scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1, 0, 1)
    ]
    rows += [("rare", True, 0.2), ("rare", False, 0.1)]
    scored_df = create_literal_table(
        spark, rows, "lang string, toxic boolean, score double"
    )
    assert_rows_equal(
        calibrate_thresholds(scored_df, min_examples=2),
        [("low", 0.3), ("high", 0.86), ("wide", 0.7)],
    )


@pytest.mark.parametrize(
    ("bounds", "most"), [({"sample_rows": 10}, 10), ({"sample_bytes": 2_000}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, most):
    captured_labels = []
    monkeypatch.setattr(
        toxicity,
        "fit_network",
        lambda *args: captured_labels.append(args[1]) or fit_network(*args),
    )
    train_toxicity_model(*create_labeled_corpus(spark, 200), **bounds)
    assert sorted(captured_labels[0]) == [0] * (most // 2) + [1] * (most // 2)


def test_model_trained_without_labels_drops_no_rows(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert drop_toxic(documents(spark, [(1, "zorx")]), untrained_model).count() == 1
    assert drop_toxic(documents(spark, []), untrained_model).collect() == []
