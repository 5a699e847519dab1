"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of the labelled documents, and the rest are used to calibrate the
thresholds. Every document is scored in full, without a shuffle. A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import (
    iter_slices_by_bytes,
    compute_text_metrics,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from blotter.llm.text_cnn import TextCNN, TrainingConfig, Words, fit_network
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import Stored, store

DEFAULT_THRESHOLD = 0.7

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# Hold out one in this many labelled documents for calibration, even if the training sample is not full.
_CALIBRATION_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a (``lang``, ``threshold``) table for the languages with enough labels."""

    network: TextCNN
    thresholds: Stored


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    min_examples: int = 20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``, ``lang``) that have a row in ``labels`` (``doc_id``, ``toxic``).

    The network is trained in the calling process on at most ``sample_rows`` full texts totalling at most
    ``sample_bytes``, with half of each budget per class. Sampling uses a hash of the id, so it is deterministic.
    A language gets its own threshold if it has at least ``min_examples`` held-out documents of each class.

    Null labels and null ids are ignored, and a document with conflicting labels counts as toxic. If either class
    is missing from the sample, nothing is classified as toxic.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    doc_labels = store(
        valid_labels.groupBy(_doc_id_column()).agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(
        _doc_id_column(), _text_column().alias("text"), _language_column()
    )

    sizes = lookup_join(
        texts.select("doc_id", F.octet_length("text").alias("size")),
        doc_labels,
        ["doc_id"],
    )
    train_labels = store(_sample_per_label(sizes, sample_rows // 2, sample_bytes // 2))
    network = fit_network(
        *_collect_training_examples(lookup_join(texts, train_labels, ["doc_id"])),
        config,
    )
    holdout = lookup_join(
        texts,
        lookup_join(doc_labels.frame, train_labels, ["doc_id"], "left_anti"),
        ["doc_id"],
    )
    scored = holdout.select("lang", "toxic", toxicity_score(network).alias("score"))
    return ToxicityModel(network, store(calibrate_thresholds(scored, min_examples)))


def calibrate_thresholds(scored: DataFrame, min_examples: int) -> DataFrame:
    """For each ``lang``, select the ``threshold`` on ``score`` that maximizes F1 against the ``toxic`` label.

    Ties go to the threshold closest to `DEFAULT_THRESHOLD`. Scores are pre-aggregated into a histogram per
    language before the shuffle.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    metrics = candidates.groupBy("lang", "cut").agg(
        F.expr(
            "2 * sum(if(step >= cut, toxic, 0)) / nullif(sum(if(step >= cut, rows, 0) + toxic), 0) AS f1"
        ),
        F.expr("least(sum(toxic), sum(rows - toxic)) AS examples"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("cut") / _THRESHOLD_STEPS - DEFAULT_THRESHOLD), "cut"
    )
    by_language = metrics.filter(F.col("examples") >= min_examples).groupBy("lang")
    return by_language.agg(
        (F.max_by("cut", ranking_key) / _THRESHOLD_STEPS).alias("threshold")
    )


def toxicity_score(network: TextCNN) -> Column:
    """Return the probability that the ``text`` column is toxic. Null text is scored as an empty string."""
    return compute_text_metrics(
        lambda texts: {"score": network.scores(Words.of(texts))},
        "score double",
        _text_column(),
    ).score


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` for ``text``, the ``threshold`` for ``lang``, and a ``toxic`` flag (score >= threshold).

    Null is treated as a separate language. Languages without a threshold fall back to `DEFAULT_THRESHOLD`.
    """
    scored = pack_input_columns(
        docs, lang=_language_column(), score=toxicity_score(model.network)
    )
    joined = lookup_join(scored, model.thresholds, ["lang"], "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return unpack_input_columns(
        joined.withColumn("toxic", F.col("score") >= F.col("threshold")),
        "score",
        "threshold",
        "toxic",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `with_toxicity` flags as toxic and return the rest unchanged."""
    return unpack_input_columns(
        with_toxicity(
            pack_input_columns(docs, text=F.col("text"), lang=F.col("lang")), model
        ).filter("NOT toxic")
    )


def _sample_per_label(labelled: DataFrame, rows: int, size: int) -> DataFrame:
    """For each label, sample ids in ascending hash order, up to ``rows`` rows and ``size`` bytes."""
    hashed = labelled.withColumn("draw", F.xxhash64("doc_id"))
    eligible = hashed.filter(
        F.pmod("draw", F.lit(_CALIBRATION_SPLIT_MODULUS)) > 0
    ).groupBy("doc_id", "toxic", "draw")
    doc_sizes = eligible.agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    within_budget = (F.col("rows") <= rows) & (F.col("size") <= size)
    candidates = store(doc_sizes.filter(within_budget)).frame
    toxic, non_toxic = (
        candidates.filter(condition).orderBy("draw").limit(rows)
        for condition in ("toxic", "NOT toxic")
    )
    window = Window.partitionBy("toxic").orderBy("draw")
    running_totals = toxic.union(non_toxic).withColumns(
        {name: F.sum(name).over(window) for name in ("rows", "size")}
    )
    return running_totals.filter(within_budget).select("doc_id", "toxic")


def _collect_training_examples(sample: DataFrame) -> tuple[Words, np.ndarray]:
    """Collect tokenized texts and labels, deduplicated to avoid overfitting to the rare words of repeated texts."""
    deduplicated = (
        sample.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("text"))
        .toArrow()
    )
    labels = deduplicated["toxic"].to_numpy().astype(np.int64)
    batches = [
        Words.of(texts[part])
        for texts in deduplicated["text"].chunks
        for part in iter_slices_by_bytes(texts)
    ]
    del deduplicated
    pa.default_memory_pool().release_unused()
    return Words.joined(batches or [Words.of(pa.array([], pa.string()))]), labels


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _text_column() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _language_column() -> Column:
    return text_or_empty("lang").alias("lang")
