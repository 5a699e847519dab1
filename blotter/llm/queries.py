"""Queries that apply each operator to a full corpus table and return one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables
from blotter.llm.bpe import encode_and_decode
from blotter.llm.columns import text_or_empty
from blotter.llm.minhash import find_near_duplicates
from blotter.llm.mixing import PLAN_COLUMNS, build_mix_plan, cyclic_weights, word_count
from blotter.llm.ngrams.kneser_ney import score_texts, train_language_model
from blotter.llm.quality import fit_rules, with_quality_verdict
from blotter.llm.sharding import build_uniform_tree, shard_of, with_shards
from blotter.llm.sketches import SimilarityConfig
from blotter.llm.text_signals import with_signals
from blotter.llm.toxicity import DEFAULT_THRESHOLD, train_toxicity_model, with_toxicity
from blotter.llm.vocabulary import load_vocabulary
from blotter.llm.warc import (
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from blotter.plans.scratch import checkpoint, make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus; the rest is flagged ``held_out``."""
    docs = tables.documents(spark, folder)
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return tokenize_documents(tables.documents(spark, folder)).drop("token_ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the IDs and the decoded text."""
    encoded = docs.select(
        "doc_id",
        encode_and_decode(text_or_empty(), load_vocabulary(TOKENIZER_FILE)).alias(
            "coded"
        ),
    )
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among eight shards, and ``grown_shard`` with a ninth in a new region."""
    text_bytes = text_or_empty().cast("binary")
    docs = tables.documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = with_shards(docs, build_uniform_tree(N_SHARDS))
    new_shard = shard_of(F.col("doc_id"), build_uniform_tree(N_SHARDS + 1))
    return sharded.select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back and list the records."""
    files = write_archives(
        build_page_chunks(tables.pages(spark, folder)),
        make_scratch_path(spark, "archives"),
    )
    records = build_record_index(read_archives(files))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicates(
        tables.documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the ``held_out`` third.

    ``predicted`` uses the default threshold, and ``toxic`` uses the calibrated per-language ``threshold``.
    """
    docs = tables.documents(spark, folder).select("doc_id", "text", "lang")
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, tables.labels(spark, folder).filter(~is_held_out)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "toxic",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main text signals, quality probability, failed rules and whether it is kept."""
    signals = checkpoint(
        with_signals(tables.documents(spark, folder).select("doc_id", "text")).drop(
            "text"
        )
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = with_quality_verdict(signals, fit_rules(signals))
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality", "objections"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    doc_sizes = tables.documents(spark, folder).select(
        "doc_id", "source", word_count().alias("words")
    )
    plan = build_mix_plan(
        doc_sizes, cyclic_weights(*SOURCE_WEIGHTS), size=F.col("words")
    )
    return plan.select("doc_id", *PLAN_COLUMNS)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in the given fold, based on the CRC32 of ``doc_id``. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
