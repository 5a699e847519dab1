"""From raw documents to token ids: quality rules, toxicity, near duplicates, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last preserve the document schema.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.session import start_session
from blotter.llm import tables
from blotter.llm.columns import limit_arrow_batch_size
from blotter.llm.minhash import drop_near_duplicates
from blotter.llm.mixing import mix_sources, cyclic_weights
from blotter.llm.quality import drop_low_quality
from blotter.llm.queries import SOURCE_WEIGHTS, tokenize_documents
from blotter.llm.storage import prefer_plain_reads, materialize_as_parquet
from blotter.llm.toxicity import drop_toxic, train_toxicity_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including texts that are null, shorter than 50 words or highly repetitive."""
    return drop_low_quality(_limit_off_heap_memory(docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels. Keep all if there are no labels."""
    docs = _limit_off_heap_memory(docs)
    return drop_toxic(
        docs,
        train_toxicity_model(
            tables.documents(spark, sf_dir), tables.labels(spark, sf_dir)
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Texts without words are always kept."""
    return drop_near_duplicates(_limit_off_heap_memory(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2 and 3. Documents appear up to three times; empty ones are dropped."""
    return mix_sources(_limit_off_heap_memory(docs), cyclic_weights(*SOURCE_WEIGHTS))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. A null text has no ids."""
    return tokenize_documents(_limit_off_heap_memory(docs))


def _limit_off_heap_memory(docs: DataFrame) -> DataFrame:
    """Limit the off-heap memory that executors use to read texts and send them to Python workers."""
    prefer_plain_reads(docs.sparkSession)
    return limit_arrow_batch_size(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with start_session("corpus pipeline") as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
