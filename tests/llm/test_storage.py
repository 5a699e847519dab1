"""Test vectored read settings for tables in shared storage."""

import pytest

from blotter.llm import storage


@pytest.mark.parametrize(
    ("folder", "chosen", "expected"),
    [
        ("file:/shared", None, "false"),
        ("file:/shared", "true", "true"),
        ("hdfs://cluster/shared", None, None),
    ],
)
def test_disables_vectored_reads_by_default_only_on_mounted_storage(
    spark, configure, monkeypatch, folder, chosen, expected
):
    configure(storage.VECTORED_READS_KEY, "true")
    if chosen is None:
        spark.conf.unset(storage.VECTORED_READS_KEY)
    monkeypatch.setattr(storage, "full_uri", lambda *_: folder)
    storage.prefer_plain_reads(spark)
    assert spark.conf.get(storage.VECTORED_READS_KEY, None) == expected


def test_materialized_table_disables_vectored_reads_without_changing_session_config(
    spark, configure
):
    configure(storage.VECTORED_READS_KEY, "true")
    spark.conf.unset(storage.VECTORED_READS_KEY)
    df = storage.materialize_as_parquet(spark.range(3), "numbers")
    assert (
        df._jdf.queryExecution()
        .analyzed()
        .relation()
        .options()
        .apply(storage.VECTORED_READS_KEY)
        == "false"
    )
    assert df.count() == 3 and spark.conf.get(storage.VECTORED_READS_KEY, None) is None
