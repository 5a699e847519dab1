"""Perplexity under an interpolated, modified Kneser-Ney model (Chen and Goodman, 1998).

Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending one end-of-text token.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.llm.columns import text_or_empty
from blotter.llm.ngrams.blocks import TokenBlock, Blocks
from blotter.llm.ngrams.counting import (
    COUNT,
    FOLLOWER_KINDS,
    FOLLOWER_TOTAL,
    HIGHEST_WIDTH,
    LOWER_WIDTH,
    WORD_WIDTH,
    count_ngrams,
    count_words,
    map_to_word_ids,
    totals,
)
from blotter.llm.ngrams.hash_arrays import ShardedHashTable
from blotter.llm.storage import full_uri, new_file, open_file, require_empty_folder
from blotter.llm.words import hash_rows
from blotter.plans.scratch import make_scratch_path

SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"

# Discounts for counts of 1, 2 and 3+, used when the corpus gives no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the storage location and the parameters that are not in the count tables.

    ``unigram_total`` is the sum of the Kneser-Ney unigram counts, and ``unigram_reserve`` is the fraction of it
    freed by discounting. That probability mass is spread uniformly over the vocabulary and one unknown token.
    """

    folder: str
    shards: int
    block_bytes: int
    train_tokens: int
    vocabulary_size: int
    discounts: Sequence[Sequence[float]]
    unigram_total: int
    unigram_reserve: float
    vocabulary_bytes: int
    ngram_bytes: int


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    block_bytes: int = 8 << 20,
) -> LanguageModel:
    """Count all n-grams in the ``text`` column and save the model to an empty ``folder`` shared by all executors.

    A task holds the n-grams of about ``block_bytes`` of text at a time, using roughly 20 times that much memory.
    Each table gets one shard per ``block_bytes`` of text. Increase it for larger corpora as executor memory allows.

    Null text is treated as empty: a single end-of-text token. Duplicate rows are all counted. Empty input gives
    an empty vocabulary, and the unknown token has probability 1.
    """
    if order < 1:
        raise ValueError("The order of a language model is at least 1.")
    spark = docs.sparkSession
    folder = full_uri(spark, folder or make_scratch_path(spark, "language-model"))
    require_empty_folder(folder)
    text_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0
    n_shards = max(
        2, spark.sparkContext.defaultParallelism, math.ceil(text_bytes / block_bytes)
    )
    vocabulary, ngram_tables = _get_model_tables(folder, n_shards, order)

    blocks = Blocks.of(docs, block_bytes)
    count_words(blocks, vocabulary)
    word_stats = totals(spark, vocabulary)
    count_ngrams(
        blocks.searched([vocabulary], word_stats.bytes, _word_hashes), ngram_tables
    )
    ngram_stats = [totals(spark, table) for table in ngram_tables]

    discounts = [
        estimate_discounts(stats.n1, stats.n2, stats.n3, stats.n4)
        for stats in ngram_stats
    ]
    total_discount = float(
        np.dot(discounts[0], _discount_bucket_counts(ngram_stats[0]))
    )
    model = LanguageModel(
        folder=folder,
        shards=n_shards,
        block_bytes=block_bytes,
        train_tokens=word_stats.sum,
        vocabulary_size=sum(_discount_bucket_counts(word_stats)),
        discounts=discounts,
        unigram_total=ngram_stats[0].sum,
        unigram_reserve=(
            total_discount / ngram_stats[0].sum if ngram_stats[0].sum else 1.0
        ),
        vocabulary_bytes=word_stats.bytes,
        ngram_bytes=sum(stats.bytes for stats in ngram_stats),
    )
    with new_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `train_language_model`, even if its folder has since been moved."""
    folder = full_uri(spark, folder)
    with open_file(f"{folder}/model.json") as stream:
        return LanguageModel(**{**json.loads(stream.read()), "folder": folder})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one `SCORE_SCHEMA` row per input row (``doc_id``, ``text``); other columns are ignored.

    ``score`` is the log10 probability of the whole text and ``perplexity`` is ``10 ** (-score / n_tokens)``.
    ``base_score`` is a baseline from an add-one smoothed unigram model, and ``n_known`` counts in-vocabulary tokens.
    Null or empty text is scored as a single end-of-text token. Null and duplicate IDs are passed through.
    """
    order = len(model.discounts)
    vocabulary, ngram_tables = _get_model_tables(model.folder, model.shards, order)

    def compute_ngram_hashes(
        block: TokenBlock, words: np.ndarray
    ) -> Iterator[np.ndarray]:
        history = map_to_word_ids(block, words).history(order)
        return (hash_rows(*history[-length:]) for length in range(1, order + 1))

    def score_block(
        block: TokenBlock, words: np.ndarray, *ngrams: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            values[block.starts()] = 0
            return np.add.reduceat(values, block.starts())

        word_counts = words[:, COUNT]
        n_tokens = block.counts - 1
        base_score = sum_per_doc(
            np.log10(
                (word_counts + 1.0) / (model.train_tokens + model.vocabulary_size + 1)
            )
        )
        score = sum_per_doc(np.log10(_compute_token_probabilities(model, ngrams)))
        columns = [
            block.doc_ids,
            n_tokens,
            sum_per_doc(word_counts > 0),
            base_score,
            score,
            10 ** (-score / n_tokens),
        ]
        yield pa.record_batch(
            columns,
            ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
        )

    blocks = Blocks.of(docs, model.block_bytes).searched(
        [vocabulary], model.vocabulary_bytes, _word_hashes
    )
    return blocks.searched(ngram_tables, model.ngram_bytes, compute_ngram_hashes).rows(
        score_block, SCORE_SCHEMA
    )


def estimate_discounts(*count_freqs: int) -> list[float]:
    """Estimate the three discounts for one order from the number of its n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return list(FALLBACK_DISCOUNTS)
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else list(FALLBACK_DISCOUNTS)


def _compute_token_probabilities(
    model: LanguageModel, ngrams: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each token's probability from the counts of the n-grams of every order that end in it."""

    def discount_counts(level: int) -> np.ndarray:
        counts = ngrams[level][:, COUNT]
        return counts - np.array([0.0, *model.discounts[level]])[np.minimum(counts, 3)]

    probs = discount_counts(0) / max(model.unigram_total, 1) + model.unigram_reserve / (
        model.vocabulary_size + 1
    )
    for level in range(1, len(ngrams)):
        # A token's context is the preceding (n-1)-gram. Unseen contexts back off to the lower-order probability.
        contexts = ngrams[level - 1][:-1]
        buckets = zip(
            model.discounts[level], contexts[:, FOLLOWER_KINDS].T, strict=True
        )
        mass = (
            discount_counts(level)[1:]
            + sum(discount * n_types for discount, n_types in buckets) * probs[1:]
        )
        np.divide(
            mass,
            contexts[:, FOLLOWER_TOTAL],
            out=probs[1:],
            where=contexts[:, FOLLOWER_TOTAL] > 0,
        )
    return probs


def _get_model_tables(
    folder: str, n_shards: int, order: int
) -> tuple[ShardedHashTable, list[ShardedHashTable]]:
    widths = [*[LOWER_WIDTH] * (order - 1), HIGHEST_WIDTH]
    ngram_tables = [
        ShardedHashTable(f"{folder}/{n}-grams", n_shards, width)
        for n, width in enumerate(widths, 1)
    ]
    return (
        ShardedHashTable(f"{folder}/vocabulary", n_shards, WORD_WIDTH, exact=True),
        ngram_tables,
    )


def _discount_bucket_counts(stats: Row) -> list[int]:
    return [stats.n1, stats.n2, stats.n3 + stats.n4 + stats.more]


def _word_hashes(block: TokenBlock) -> list[np.ndarray]:
    return [block.tokens]
