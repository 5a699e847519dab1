"""Test the queries on the sample corpus and the pipeline end to end."""

import hashlib
import os
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import queries, tables
from blotter.plain_sql import plain_sql
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def texts(spark, sample_folder):
    return {
        row.doc_id: row.text for row in tables.documents(spark, sample_folder).collect()
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.archive_round_trip]
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with connect_duckdb(sample_folder) as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(plain_sql(query))
        result_df = query(spark, sample_folder)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_folder, texts
):
    rows = queries.language_model_scores(spark, sample_folder).collect()
    assert_rows_equal(
        (row[:3] for row in rows),
        [
            (doc_id, assign_fold(doc_id, 7) == 2, len(split_words(text)) + 1)
            for doc_id, text in texts.items()
        ],
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_digests_match_tokenizers_library(spark, sample_folder, texts):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )

    def build_expected_row(doc_id, text):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    assert_rows_equal(
        queries.token_round_trip(spark, sample_folder),
        (build_expected_row(*item) for item in texts.items()),
    )


def test_document_shards_reports_sizes_checksums_and_assignments(
    spark, sample_folder, texts
):
    rows = queries.document_shards(spark, sample_folder).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert_rows_equal(
        (row[:3] for row in rows),
        [
            (doc_id, len(text) + 1, zlib.crc32(text))
            for doc_id, text in encoded_texts.items()
        ],
    )
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )


def test_detects_toxicity_in_held_out_texts(spark, sample_folder):
    scored_df = (
        queries.toxicity_scores(spark, sample_folder).filter("held_out").drop("toxic")
    )
    rows = scored_df.join(tables.labels(spark, sample_folder), "doc_id").collect()
    assert {assign_fold(row.doc_id, 3) for row in rows} == {1}
    assert 2 * sum(row.predicted * row.toxic for row in rows) > 0.75 * sum(
        row.predicted + row.toxic for row in rows
    )


def test_quality_verdicts_match_unseen_labels(spark, sample_folder):
    verdicts_df = (
        queries.quality_verdicts(spark, sample_folder)
        .filter("NOT base_failed")
        .drop("quality")
    )
    rows = verdicts_df.join(tables.labels(spark, sample_folder), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.98 * len(rows)


def test_source_mix_targets_sum_to_total_word_count(spark, sample_folder, texts):
    plan_df = queries.source_mix(spark, sample_folder).join(
        tables.documents(spark, sample_folder), "doc_id"
    )
    targets = dict(plan_df.select("source", "target").collect())
    assert sum(targets.values()) == pytest.approx(
        sum(len(split_words(text)) for text in texts.values())
    )


def write_corpus(spark, folder, rows, labels):
    with_conflicting_columns(
        documents(spark, rows), "kept", "score", "size"
    ).write.parquet(f"{folder}/documents.parquet")
    create_literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    # The low-quality texts and the toxic word are synthetic.
    clean = [
        *((n, generate_prose(100, n), "en", "ab"[n % 2]) for n in range(90)),
        (None, generate_prose(100, 90)),
        (91, LONG_TEXT),
    ]
    toxic = [(n, f"{generate_prose(100, n)} Zorx.") for n in range(100, 130)]
    duplicates = [clean[0], (200, clean[1][1]), (201, f"{clean[2][1]} More.")]
    low_quality = [
        (300, " | ".join(split_words(generate_prose(100, 300)))),
        *enumerate(EDGE_CASE_TEXTS, 301),
    ]
    labels = [(n, int(n >= 100)) for n in (*range(80), *range(100, 125))]
    folder = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + low_quality, labels
    )

    stage_dfs = [tables.documents(spark, folder)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    for df, expected in zip(
        stage_dfs[1:],
        [clean + toxic + duplicates, clean + duplicates, clean],
        strict=False,
    ):
        assert_rows_equal(df.select("doc_id"), [row[:1] for row in expected])
    assert stage_dfs[4].filter("source IS NOT NULL").count() == 3 * 90
    assert_rows_equal(
        stage_dfs[5].filter("n_tokens > 100").select("doc_id"),
        stage_dfs[4].select("doc_id").collect(),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
