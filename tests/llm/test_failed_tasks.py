"""Test that every query returns the same rows when each input task fails once and is retried."""

import pytest
from pyspark import TaskContext

from blotter.llm import queries, tables
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

QUERIES = [
    queries.language_model_scores,
    queries.token_round_trip,
    queries.document_shards,
    queries.archive_round_trip,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    # "Zorx" is a synthetic toxic word. Each text has one exact duplicate or near-duplicate.
    texts = [
        *(generate_prose(120, n % 30) + " Zorx." * (n % 4 == 0) for n in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [(n, text, "en", "abc"[n % 3]) for n, text in enumerate(texts)]
    )
    input_tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id AS page_id",
            "'http://example.com/' || doc_id AS url",
            "text AS html",
        ),
        "labels": create_literal_table(
            spark, [(n, int(n % 4 == 0)) for n in range(60)], "doc_id bigint, toxic int"
        ),
    }
    for name, df in input_tables.items():
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def make_flaky_reader(reader, failure_marker):
    """Wrap ``reader`` so that each task's first attempt fails after yielding one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("This failure is made up for the test.")

    def read_with_failures(spark, folder):
        df = reader(spark, folder)
        return df.mapInArrow(fail_first_attempt, df.schema)

    return read_with_failures


@pytest.mark.parametrize("query", QUERIES)
def test_task_retry_returns_same_rows(spark, corpus, monkeypatch, tmp_path, query):
    expected = query(spark, corpus).collect()
    for name in ("documents", "pages", "labels"):
        monkeypatch.setattr(
            tables, name, make_flaky_reader(getattr(tables, name), tmp_path / "failed")
        )
    assert_rows_equal(query(spark, corpus), expected)
    assert (tmp_path / "failed").exists()
