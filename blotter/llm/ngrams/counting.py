"""Compute the counts for a Kneser-Ney model, from the highest-order n-grams down to unigrams.

Each order takes one shuffle. Tasks pre-aggregate their n-grams and partition them by hash, so frequent words
and contexts cause no skew. The task that finalizes a shard writes it and emits each n-gram's contributions to the
next lower order: a continuation count for its suffix (one more distinct preceding word) and follower counts for
its prefix (one more distinct following word). No n-grams are pruned.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.llm.ngrams.blocks import START, TokenBlock, Blocks
from blotter.llm.ngrams.hash_arrays import ShardedHashTable
from blotter.llm.ngrams.parcels import narrowed, pack, unpack
from blotter.llm.words import hash_rows, find_run_starts

# Vocabulary rows hold a word's frequency and id. N-gram rows hold the Kneser-Ney count. Below the highest order they
# also hold the total count of the n-grams that extend them, and how many of those have a count of 1, 2, and 3 or more.
COUNT, NUMBER = 0, 1
FOLLOWER_TOTAL, FOLLOWER_KINDS = 1, slice(2, 5)
WORD_WIDTH, HIGHEST_WIDTH, LOWER_WIDTH = 2, 1, 5

_PAYLOAD_SCHEMA = "shard int, parcel binary"
_PAYLOAD_ARROW_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})


def count_words(blocks: Blocks, vocabulary: ShardedHashTable) -> None:
    """Write the count and word id for each word hash. Frequent words get small ids, which pack more compactly."""

    def count_block(block: TokenBlock) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(block.tokens[block.tokens != START])
        starts = find_run_starts(hashes)
        counts = narrowed(np.diff(starts, append=len(hashes)))
        yield _pack_by_shard(vocabulary, hashes[starts], [hashes[starts], counts])

    def finalize_shard(shard: int, payloads: list[bytes]) -> list[pa.RecordBatch]:
        word_hashes, counts = unpack(payloads, 2)
        hashes, _, (counts,) = _sum_counts_by_hash(
            word_hashes.astype(np.uint64), [], [counts]
        )
        ranks = np.empty(len(counts), np.int64)
        ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(counts))
        vocabulary.write(
            shard, hashes, [counts, START + 1 + ranks * vocabulary.shards + shard]
        )
        return []

    _force_evaluation(
        _apply_per_shard(
            blocks.rows(count_block, _PAYLOAD_SCHEMA), vocabulary, finalize_shard
        )
    )


def map_to_word_ids(block: TokenBlock, vocab_rows: np.ndarray) -> TokenBlock:
    """Return a copy of the block with word ids in place of hashes, given each token's vocabulary row."""
    word_ids = narrowed(vocab_rows[:, NUMBER].copy())
    word_ids[block.starts()] = START
    return replace(block, tokens=word_ids)


def count_ngrams(blocks: Blocks, tables: Sequence[ShardedHashTable]) -> None:
    """Write the n-gram counts to ``tables[n - 1]``. The blocks must already include their vocabulary lookup results."""

    def count_block(
        block: TokenBlock, vocab_rows: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_target = block.tokens != START
        ngrams = [
            column[is_target]
            for column in map_to_word_ids(block, vocab_rows).history(len(tables))
        ]
        yield _aggregate_and_pack(
            tables[-1], ngrams, [np.ones(len(ngrams[0]), np.uint8)]
        )

    payloads = blocks.rows(count_block, _PAYLOAD_SCHEMA)
    for order in range(len(tables), 0, -1):
        payloads = _apply_per_shard(
            payloads, tables[order - 1], _make_shard_finalizer(tables, order)
        )
    _force_evaluation(payloads)


def totals(spark: SparkSession, table: ShardedHashTable) -> Row:
    """Return a table's size in ``bytes``, the ``sum`` of its counts, and its counts of counts (1, 2, 3, 4 and more)."""
    names = ["bytes", "sum", "n1", "n2", "n3", "n4", "more"]

    def compute_shard_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            arrays = table.open(shard)
            counts = arrays["rows"][COUNT :: table.width].astype(np.int64)[
                arrays["codes"]
            ]
            size_bytes = sum(array.nbytes for array in arrays.values())
            values = [
                size_bytes,
                counts.sum(),
                *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
            ]
            yield pa.record_batch([[int(value)] for value in values], names)

    shard_totals = spark.range(table.shards).mapInArrow(
        compute_shard_totals, ", ".join(f"{name} bigint" for name in names)
    )
    return shard_totals.agg(*(F.sum(name).alias(name) for name in names)).first()


def _make_shard_finalizer(
    tables: Sequence[ShardedHashTable], order: int
) -> Callable[[int, list[bytes]], list[pa.RecordBatch]]:
    table = tables[order - 1]

    def finalize_shard(shard: int, payloads: list[bytes]) -> list[pa.RecordBatch]:
        columns = unpack(payloads, order + table.width)
        hashes, ngrams, counts = _sum_counts_by_hash(
            hash_rows(*columns[:order]), columns[:order], columns[order:]
        )
        del columns
        if order == 1:
            table.write(shard, hashes, counts)
            return []
        # Two start markers indicate a padded lower-order n-gram. No word can precede it, so it keeps its raw count.
        is_unpadded = ngrams[1] != START
        ngram_counts = counts[COUNT]
        table.write(
            shard, hashes[is_unpadded], [column[is_unpadded] for column in counts]
        )
        zeros = np.zeros(len(ngram_counts), np.uint8)
        suffix_counts = [
            np.where(is_unpadded, 1, ngram_counts),
            *[zeros] * (LOWER_WIDTH - 1),
        ]
        prefix_counts = [
            column[is_unpadded]
            for column in (
                zeros,
                ngram_counts,
                ngram_counts == 1,
                ngram_counts == 2,
                ngram_counts >= 3,
            )
        ]
        return [
            _aggregate_and_pack(tables[order - 2], ngrams[1:], suffix_counts),
            _aggregate_and_pack(
                tables[order - 2],
                [column[is_unpadded] for column in ngrams[:-1]],
                prefix_counts,
            ),
        ]

    return finalize_shard


def _apply_per_shard(
    payloads: DataFrame, table: ShardedHashTable, finalize_fn: Callable
) -> DataFrame:
    """Call ``finalize_fn`` with each shard's payloads, including empty shards, and return the payloads it emits."""

    def process_shard(rows: pa.Table) -> pa.Table:
        output_batches = finalize_fn(
            rows["shard"][0].as_py(), sorted(rows["parcel"].drop_null().to_pylist())
        )
        return pa.Table.from_batches(output_batches, _PAYLOAD_ARROW_SCHEMA)

    all_shards = payloads.sparkSession.range(table.shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    repartitioned = payloads.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(table.shards, "shard")
    return repartitioned.groupBy("shard").applyInArrow(process_shard, _PAYLOAD_SCHEMA)


def _sum_counts_by_hash(
    hashes: np.ndarray, ngrams: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Group by hash and return the sorted distinct hashes, their n-gram columns and their summed counts."""
    sort_indices = np.argsort(hashes)
    starts = find_run_starts(hashes[sort_indices])
    first_indices = sort_indices[starts]
    run_ends = np.append(starts, len(sort_indices))[1:] - 1

    def sum_by_group(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(starts), np.uint8)
        return narrowed(
            np.diff(
                np.cumsum(column[sort_indices], dtype=np.int64)[run_ends], prepend=0
            )
        )

    return (
        hashes[first_indices],
        [column[first_indices] for column in ngrams],
        [sum_by_group(column) for column in counts],
    )


def _aggregate_and_pack(
    table: ShardedHashTable, ngrams: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> pa.RecordBatch:
    hashes, ngrams, counts = _sum_counts_by_hash(hash_rows(*ngrams), ngrams, counts)
    return _pack_by_shard(table, hashes, [*ngrams, *counts])


def _pack_by_shard(
    table: ShardedHashTable, hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition the rows by hash and pack them into one payload per non-empty shard."""
    sort_indices = np.argsort(columns[0])
    shards = table.shard_of(hashes)
    sort_indices = sort_indices[np.argsort(shards[sort_indices], kind="stable")]
    starts = find_run_starts(shards[sort_indices])
    payloads = pack([column[sort_indices] for column in columns], starts)
    return pa.record_batch(
        [shards[sort_indices[starts]].tolist(), payloads], schema=_PAYLOAD_ARROW_SCHEMA
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()
