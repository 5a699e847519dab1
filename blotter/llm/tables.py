"""Readers for the corpus tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.storage import table_reader


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return table_reader(spark).parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``."""
    return table_reader(spark).parquet(f"{folder}/labels.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return table_reader(spark).parquet(f"{folder}/pages.parquet")
