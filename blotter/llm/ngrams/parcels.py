"""Serialize batches of small-integer rows as compressed binary blobs.

A corpus has nearly as many distinct trigrams as words. Shuffling them as Spark rows would move several times
the size of the text. Packed into one blob per task and shard, they take about five bytes each.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise

import numpy as np
import zstandard

from blotter.llm.words import counts_to_offsets

# 4 KiB blocks let the entropy coder adapt to each byte plane of a blob.
_BLOCK_BITS = 12


def pack(columns: Sequence[np.ndarray], starts: np.ndarray) -> list[bytes]:
    """Split the rows into batches at the ``starts`` offsets and compress each batch into a blob.

    Columns must hold unsigned integers. The first is delta-encoded, so it should be ascending within each batch.
    """
    deltas = np.diff(columns[0], prepend=np.uint64(0))
    deltas[starts] = columns[0][starts]
    columns = [deltas, *columns[1:]]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = np.empty((sum(widths), len(deltas)), np.uint8)
    for column, (first, end) in zip(
        columns, pairwise(counts_to_offsets(list(widths))), strict=True
    ):
        planes[first:end] = _as_byte_matrix(np.ascontiguousarray(column))[
            :, : end - first
        ].T
    params = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=_BLOCK_BITS, min_match=7
    )
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    return [
        widths + (end - start).to_bytes(4) + compress(planes[:, start:end].tobytes())
        for start, end in pairwise([*starts.tolist(), len(deltas)])
    ]


def unpack(blobs: Iterable[bytes], n_columns: int) -> list[np.ndarray]:
    """Decode blobs into columns, preserving row order and using the narrowest dtype that fits each column."""
    batches = [
        _unpack_same_widths(list(group), widths)
        for widths, group in groupby(blobs, lambda b: b[:n_columns])
    ]
    return [
        np.concatenate([np.empty(0, np.uint8), *(batch[i] for batch in batches)])
        for i in range(n_columns)
    ]


def _unpack_same_widths(blobs: list[bytes], widths: bytes) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    header_size = len(widths) + 4
    counts = [int.from_bytes(blob[len(widths) : header_size]) for blob in blobs]
    planes = np.hstack(
        [
            np.frombuffer(decompress(blob[header_size:]), np.uint8).reshape(
                sum(widths), count
            )
            for blob, count in zip(blobs, counts, strict=True)
        ]
    )
    columns = []
    for first, end in pairwise(counts_to_offsets(list(widths)).tolist()):
        columns.append(
            np.zeros(sum(counts), np.min_scalar_type(256 ** (end - first) - 1))
        )
        for byte_idx, plane in enumerate(planes[first:end]):
            _as_byte_matrix(columns[-1])[:, byte_idx] = plane
    prefix_sums = np.cumsum(columns[0], dtype=np.uint64)
    starts = counts_to_offsets(counts)[:-1]
    return [
        narrowed(
            prefix_sums - np.repeat(prefix_sums[starts] - columns[0][starts], counts)
        ),
        *columns[1:],
    ]


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _as_byte_matrix(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(len(column), column.itemsize)
