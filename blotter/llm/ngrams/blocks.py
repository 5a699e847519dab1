"""Tokenize texts into blocks and look up their words and n-grams in a `ShardedHashTable`.

Tables that fit in a machine's page cache are memory-mapped by every worker, so blocks need no shuffle. For larger
tables, each block's distinct hashes are shuffled by shard instead, so that a task maps one shard at a time
and each shard is read once. Both strategies return the same counts.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import iter_slices_by_bytes, text_or_empty
from blotter.llm.ngrams.hash_arrays import ShardedHashTable
from blotter.llm.ngrams.parcels import pack, unpack
from blotter.llm.storage import is_mounted
from blotter.llm.words import (
    Texts,
    hash_rows,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)
from blotter.plans.scratch import checkpoint
from blotter.plans.settings import Setting

# Maximum measured size of the tables for every worker to memory-map them in full.
MAPPED_BYTES = Setting("spark.blotter.llm.mappedBytes", 8 << 30)

# Word hashes reserved for the start and end markers. START is also a word id, and id 0 means out of vocabulary.
START, END = 1, 2

_BLOCK_SCHEMA = "doc_ids array<bigint>, counts array<bigint>, widths array<bigint>, entries binary, codes binary"
_PAYLOAD_SCHEMA = "block bigint, table_no bigint, shard bigint, parcel binary"


@dataclass(frozen=True)
class TokenBlock:
    """The tokens of a batch of complete documents, including each document's start and end markers."""

    doc_ids: pa.Array
    counts: np.ndarray
    tokens: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the offset of each document's start marker."""
        return counts_to_offsets(self.counts)[:-1]

    def history(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each position, as columns. Documents are left-padded with start markers."""
        columns = [self.tokens]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.starts()] = START
        return columns


@dataclass(frozen=True)
class Blocks:
    """A DataFrame and a reader that decodes its batches into token blocks, each with the counts looked up so far."""

    frame: DataFrame
    read: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[TokenBlock, list[np.ndarray]]]
    ]

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        """Tokenize documents into blocks of word hashes, with A-Z lowercased."""

        def read_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[TokenBlock, list[np.ndarray]]]:
            for batch in batches:
                for row_slice in iter_slices_by_bytes(batch["text"], block_bytes):
                    yield _tokenize_docs(batch[row_slice]), []

        return cls(
            docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")),
            read_blocks,
        )

    def rows(
        self, map_fn: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``map_fn(block, *counts)`` to each block and return the resulting rows as a DataFrame."""
        read_blocks = self.read
        return self.frame.mapInArrow(
            lambda batches: (
                batch
                for block, counts in read_blocks(batches)
                for batch in map_fn(block, *counts)
            ),
            schema,
        )

    def searched(
        self,
        tables: Sequence[ShardedHashTable],
        stored_bytes: int,
        keys_fn: Callable[..., Iterable[np.ndarray]],
    ) -> "Blocks":
        """Add a row of counts per token from each table. ``keys_fn(block, *counts)`` yields the hashes for each."""
        if is_mounted(tables[0].folder) and stored_bytes <= MAPPED_BYTES.of(
            self.frame.sparkSession
        ):
            return self._searched_in_place(tables, keys_fn)
        return self._searched_at_shards(tables, keys_fn)

    def _searched_in_place(
        self, tables: Sequence[ShardedHashTable], keys_fn: Callable
    ) -> "Blocks":
        read_upstream = self.read

        def read_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[TokenBlock, list[np.ndarray]]]:
            open_shard = cache(ShardedHashTable.open)

            def lookup_counts(
                table: ShardedHashTable, hashes: np.ndarray
            ) -> np.ndarray:
                unique_hashes, inverse = np.unique(hashes, return_inverse=True)
                shards, starts = _find_shard_offsets(table, unique_hashes)
                keys_by_shard = zip(
                    shards, np.split(unique_hashes, starts[1:]), strict=True
                )
                results = [
                    table.search(shard, open_shard(table, shard), keys)
                    for shard, keys in keys_by_shard
                ]
                return np.concatenate(results).take(inverse, axis=0)

            for block, counts in read_upstream(batches):
                yield block, [
                    *counts,
                    *map(lookup_counts, tables, keys_fn(block, *counts)),
                ]

        return Blocks(self.frame, read_blocks)

    def _searched_at_shards(
        self, tables: Sequence[ShardedHashTable], keys_fn: Callable
    ) -> "Blocks":
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                block, counts = _deserialize_block(row)
                for table_idx, hashes in enumerate(keys_fn(block, *counts)):
                    sorted_hashes = np.sort(hashes)
                    unique_hashes = sorted_hashes[find_run_starts(sorted_hashes)]
                    shards, starts = _find_shard_offsets(
                        tables[table_idx], unique_hashes
                    )
                    routing_columns = {
                        "block": [row["block"].as_py()] * len(shards),
                        "table_no": [table_idx] * len(shards),
                    }
                    yield pa.record_batch(
                        {
                            **routing_columns,
                            "shard": shards,
                            "parcel": pack([unique_hashes], starts),
                        }
                    )

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_shard = lru_cache(maxsize=1)(ShardedHashTable.open)

            def lookup_counts(table_idx: int, shard: int, payload: bytes) -> bytes:
                results = tables[table_idx].search(
                    shard, open_shard(tables[table_idx], shard), _unpack_hashes(payload)
                )
                return _pack_unsorted_columns(list(results.T))

            for batch in batches:
                payloads = map(
                    lookup_counts,
                    *(
                        batch[name].to_pylist()
                        for name in ("table_no", "shard", "parcel")
                    )
                )
                yield batch.drop_columns("parcel").append_column(
                    "parcel", pa.array(payloads, pa.binary())
                )

        def read_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[TokenBlock, list[np.ndarray]]]:
            for row in _iter_rows(batches):
                block, counts = _deserialize_block(row)
                responses, results = row["replies"].as_py(), []
                for table_idx, hashes in enumerate(keys_fn(block, *counts)):
                    payloads = (
                        response["parcel"]
                        for response in responses
                        if response["table_no"] == table_idx
                    )
                    inverse = np.unique(hashes, return_inverse=True)[1]
                    results.append(
                        np.column_stack(
                            _columns_in(payloads, tables[table_idx].width)
                        ).take(inverse, axis=0)
                    )
                yield block, [*counts, *results]

        serialized_blocks = checkpoint(
            self.rows(_serialize_block, _BLOCK_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        requests = serialized_blocks.mapInArrow(build_requests, _PAYLOAD_SCHEMA)
        requests_by_shard = requests.repartition(
            "table_no", "shard"
        ).sortWithinPartitions("table_no", "shard")
        sorted_responses = F.sort_array(
            F.collect_list(F.struct("table_no", "shard", "parcel"))
        ).alias("replies")
        responses_by_block = (
            requests_by_shard.mapInArrow(process_requests, _PAYLOAD_SCHEMA)
            .repartition("block")
            .groupBy("block")
            .agg(sorted_responses)
        )
        return Blocks(
            serialized_blocks.join(responses_by_block.hint("merge"), "block"),
            read_blocks,
        )


def _tokenize_docs(docs: pa.RecordBatch) -> TokenBlock:
    counts, tokens = [], []
    for row_slice in iter_slices_by_bytes(docs["text"]):
        words = Texts.of(docs["text"][row_slice]).lower().words()
        offsets = counts_to_offsets(words.counts + 2)
        padded_tokens = np.full(offsets[-1], END, np.uint64)
        padded_tokens[offsets[:-1]] = START
        padded_tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
        counts.append(words.counts + 2)
        tokens.append(padded_tokens)
    return TokenBlock(docs["doc_id"], np.concatenate(counts), np.concatenate(tokens))


def _find_shard_offsets(
    table: ShardedHashTable, sorted_hashes: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the shards that the sorted hashes map to, and the offset of each shard's first hash."""
    shards = table.shard_of(sorted_hashes)
    starts = find_run_starts(shards)
    return shards[starts].tolist(), starts


def _unpack_hashes(payload: bytes) -> np.ndarray:
    return unpack([payload], 1)[0].astype(np.uint64, copy=False)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _serialize_block(block: TokenBlock, *found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode tokens and their counts as ``entries`` and ``codes``. Frequent entries get smaller codes."""
    columns = [block.tokens, *(column for counts in found for column in counts.T)]
    unique_rows = np.unique_all(hash_rows(*columns))
    frequency_order = np.argsort(-unique_rows.counts, kind="stable")
    row = {
        "doc_ids": build_list_array(block.doc_ids, [len(block.counts)]),
        "counts": [block.counts],
        "widths": pa.array(
            [[counts.shape[1] for counts in found]], pa.list_(pa.int64())
        ),
        "entries": [
            _pack_unsorted_columns(
                [column[unique_rows.indices[frequency_order]] for column in columns]
            )
        ],
        "codes": [
            _pack_unsorted_columns(
                [np.argsort(frequency_order)[unique_rows.inverse_indices]]
            )
        ],
    }
    yield pa.record_batch(row)


def _deserialize_block(row: pa.StructScalar) -> tuple[TokenBlock, list[np.ndarray]]:
    column_offsets = counts_to_offsets(row["widths"].as_py())
    tokens, *columns = _columns_in([row["entries"].as_py()], 1 + column_offsets[-1])
    (codes,) = _columns_in([row["codes"].as_py()], 1)
    lookup_results = [
        np.column_stack(columns[start:end]).take(codes, axis=0)
        for start, end in pairwise(column_offsets)
    ]
    return (
        TokenBlock(
            row["doc_ids"].values,
            row["counts"].values.to_numpy(),
            tokens.astype(np.uint64)[codes],
        ),
        lookup_results,
    )


def _pack_unsorted_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Pack unsorted columns, prepending a column of zeros because `pack` delta-encodes the first column."""
    return pack([np.zeros(len(columns[0]), np.uint8), *columns], np.array([0]))[0]


def _columns_in(payloads: Iterable[bytes], n_columns: int) -> list[np.ndarray]:
    return unpack(payloads, 1 + n_columns)[1:]
