"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays and searched in place.

The hash space is range-partitioned into equal shards, one Arrow file each. Within a shard, the leading bits of the
sorted hashes are stored once per bucket of about 16 hashes, the next 32 bits are stored per hash as a fingerprint,
and the rows of counts are dictionary-encoded. The false positive rate is about 1 in 2**28 lookups, regardless of
table size. An ``exact`` table stores all 64 bits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.ngrams.parcels import narrowed
from blotter.llm.storage import mmap_or_read_file, new_file
from blotter.llm.words import hash_rows, counts_to_offsets

_HASHES_PER_BUCKET = 16


@dataclass(frozen=True)
class ShardedHashTable:
    """A handle to a stored table: its location, number of shards (at least two) and number of counts per hash."""

    folder: str
    shards: int
    width: int
    exact: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash. The mapping preserves sort order."""
        return narrowed(hashes // self._span())

    def write(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write one shard from its sorted, distinct hashes and their count columns."""
        encoded = pa.array(hash_rows(*counts)).dictionary_encode()
        codes = encoded.indices.to_numpy() + 1
        rows = np.zeros((len(encoded.dictionary) + 1, self.width), np.uint64)
        for column_idx, column in enumerate(counts):
            rows[codes, column_idx] = column
        n_buckets = len(hashes) // _HASHES_PER_BUCKET + 1
        buckets, fingerprints = self._split(shard, hashes, n_buckets)
        arrays = {
            "buckets": narrowed(
                counts_to_offsets(np.bincount(buckets, minlength=n_buckets))
            ),
            "hashes": fingerprints,
            "codes": narrowed(codes),
            "rows": narrowed(rows.ravel()),
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        with new_file(self._file(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def open(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's arrays as views of its memory-mapped file."""
        batch = pa.ipc.open_file(mmap_or_read_file(self._file(shard))).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}

    def search(
        self, shard: int, arrays: dict[str, np.ndarray], hashes: np.ndarray
    ) -> np.ndarray:
        """Return a row of counts for each hash, or zeros if it is missing. All hashes must map to the opened shard."""
        stored_fingerprints = arrays["hashes"]
        rows = arrays["rows"].reshape(-1, self.width)
        if not len(stored_fingerprints):
            return np.zeros((len(hashes), self.width), rows.dtype)
        buckets, fingerprints = self._split(shard, hashes, len(arrays["buckets"]) - 1)
        pos, end = (
            arrays["buckets"][buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        for bit in reversed(range(int((end - pos).max(initial=0)).bit_length())):
            probe = pos + (1 << bit)
            pos += (
                (probe < end)
                & (stored_fingerprints.take(probe, mode="clip") <= fingerprints)
            ) * (1 << bit)
        is_match = (pos < end) & (
            stored_fingerprints.take(pos, mode="clip") == fingerprints
        )
        return rows.take(arrays["codes"].take(pos, mode="clip") * is_match, axis=0)

    def _split(
        self, shard: int, hashes: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into a bucket index and a stored fingerprint, which together preserve sort order."""
        scaled = (hashes - shard * self._span()) // (
            self._span() // (n_buckets << 32) + 1
        )
        return (scaled >> 32).astype(np.int64), (
            hashes if self.exact else scaled.astype(np.uint32)
        )

    def _span(self) -> int:
        return (1 << 64) // self.shards + 1

    def _file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06}.arrow"
