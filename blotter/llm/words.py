"""Vectorised tokenisation and 64-bit hashing of words, lines and n-grams for batches of texts.

Avoids allocating a Python object per word. Two distinct words or n-grams collide with probability 2**-64.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of the integer columns. The result depends on column order."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes *= _GOLDEN
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    values: np.ndarray | pa.Array, counts: Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a `Texts` buffer, ordered by offset; ``counts`` holds the number of spans per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each span's bytes. Short spans are hashed in 8-byte blocks, vectorised across spans."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def mix_block(
            hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            return mix64(
                hashes ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            )

        hashes = mix_block(
            self.lengths.astype(np.uint64) * _GOLDEN, self.starts, self.lengths
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            hashes[pending] = mix_block(
                hashes[pending],
                self.starts[pending] + offset,
                self.lengths[pending] - offset,
            )
            pending = pending[self.lengths[pending] > offset + 8]
        view = memoryview(self.data)
        long_spans = zip(
            self.starts[pending].tolist(), self.lengths[pending].tolist(), strict=True
        )
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(view[start : start + length])
            for start, length in long_spans
        ]
        return hashes


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts packed into one buffer, each terminated by a newline."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from non-null Arrow strings. The buffer is padded so that 8-byte reads stay in bounds."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return cls(
            b"\n".join([*encoded, b" " * 8]),
            counts_to_offsets(pc.binary_length(texts).to_numpy() + 1),
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def octets(self) -> np.ndarray:
        """Return the buffer as a uint8 array, excluding the padding."""
        return np.frombuffer(self.data, np.uint8, self.offsets[-1])

    def words(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Split the texts into non-empty word spans on ``separators``, which must include whitespace."""
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return self._spans(boundaries[0::2].copy(), boundaries[1::2])

    def lines(self) -> Spans:
        """Split the texts into line spans, including empty lines."""
        ends = np.flatnonzero(self.octets() == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            self.data,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of those not truncated by the end of a text."""
    padding = ngram_size - 1
    positions = np.arange(len(word_hashes)) + np.repeat(
        np.arange(len(word_counts)) * padding, word_counts
    )
    padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * padding, np.uint64)
    padded[positions] = word_hashes
    shifted = [
        padded[offset : len(padded) - padding + offset] for offset in range(ngram_size)
    ]
    return hash_rows(*shifted)[positions], shifted[-1][positions] != 0
