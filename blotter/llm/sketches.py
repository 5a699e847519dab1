"""Shingle sets, bottom-k sketches (Broder, 1997), and Jaccard comparison within bounded-size tiles."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from blotter.llm.words import (
    Texts,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    hash_ngrams,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    A sketch holds the ``sketch_size`` smallest hashes of a set. The smallest hashes across two sketches are a random
    sample of the union, and the fraction present in both sets estimates the Jaccard similarity. ``miss_chance`` bounds
    that estimate's false negative rate for a pair exactly at the threshold; the rate is lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.sketch_size > 0
            and self.least_shared()
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], with a sketch large enough to tell it from 0."
            )

    def least_shared(self) -> int:
        """Return how many of the ``sketch_size`` sampled hashes a pair must share to qualify for exact comparison."""
        n = self.sketch_size
        p = Fraction(str(self.threshold))
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int, max_hashes: int | None = None
) -> dict:
    """Compute each text's ``n_shingles``, 128-bit shingle set ``digest``, and ``max_hashes`` smallest ``hashes``."""
    words = Texts.of(texts).lower().words()
    hashes = hash_ngrams(words.hashes(), words.counts, shingle_words)[0].view(np.int64)
    n_windows = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    starts = counts_to_offsets(words.counts)[:-1]
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, n_windows, strict=True)
    )
    shingle_sets = [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]
    sketches = [shingles[:max_hashes] for shingles in shingle_sets]
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "hashes": build_list_array(
            np.concatenate(sketches), [len(sketch) for sketch in sketches]
        ),
    }


class Tile:
    """A batch of shingle sets compared in one task, with an inverted index on their ``index_keys``."""

    def __init__(
        self,
        sets: tuple[np.ndarray, np.ndarray],
        index_keys: tuple[np.ndarray, np.ndarray],
        config: SimilarityConfig,
    ) -> None:
        self.threshold = Fraction(str(config.threshold))
        self.size = config.sketch_size
        hashes, self.counts = sets
        self.offsets = counts_to_offsets(self.counts)
        # Replace hashes with dense ranks so that a membership test is a lookup in a small array.
        unique_hashes, self.ranks = np.unique(hashes, return_inverse=True)
        self.places = np.zeros(len(unique_hashes) + 1, np.int32)
        self.columns = np.arange(1, self.size + 1, dtype=np.int32)
        bottom_k = self.ranks.take(
            self.offsets[:-1, None] + self.columns - 1, mode="clip"
        )
        self.sketches = np.where(
            self.columns <= self.counts[:, None], bottom_k, len(unique_hashes)
        )

        keys, key_counts = index_keys
        _, list_ids, self.list_lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.lists_of = np.split(list_ids, counts_to_offsets(key_counts)[1:-1])
        self.list_starts = counts_to_offsets(self.list_lengths)
        self.postings = np.repeat(np.arange(len(key_counts)), key_counts)[
            np.argsort(list_ids)
        ]

    def links(
        self, sides: np.ndarray, clusters: np.ndarray, min_overlap: int
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect all similar sets, skipping pairs that share a cluster or a non-zero side."""
        clusters = np.unique(clusters, return_inverse=True)[1]
        unvisited = np.ones(len(sides), bool)
        smaller_side = min((-1, 1), key=lambda side: np.count_nonzero(sides == side))
        for idx in np.flatnonzero(sides != -smaller_side):
            unvisited[idx] = False
            candidates = np.flatnonzero(
                unvisited & (sides == -sides[idx]) & (clusters != clusters[idx])
            )
            if len(candidates):
                candidates = self._similar(
                    idx, candidates[self._overlapping(idx)[candidates]], min_overlap
                )
                matched_clusters, first_indices = np.unique(
                    clusters[candidates], return_index=True
                )
                yield from ((idx, neighbor) for neighbor in candidates[first_indices])
                clusters[np.isin(clusters, matched_clusters)] = clusters[idx]

    def _overlapping(self, idx: int) -> np.ndarray:
        list_ids = self.lists_of[idx]
        has_overlap = np.zeros(len(self.counts), bool)
        has_overlap[
            self.postings[
                concat_ranges(self.list_starts[list_ids], self.list_lengths[list_ids])
            ]
        ] = True
        return has_overlap

    def _similar(
        self, idx: int, candidates: np.ndarray, min_overlap: int
    ) -> np.ndarray:
        """Return the candidates that pass the size filter, the sketch estimate and then the exact Jaccard check."""
        query = self.ranks[self.offsets[idx] : self.offsets[idx + 1]]
        sizes = self.counts[candidates]
        candidates = candidates[
            self._reaches(np.minimum(sizes, len(query)), np.maximum(sizes, len(query)))
        ]
        self.places[query] = np.arange(1, len(query) + 1)

        # A shared hash's position in the union is the sum of its two positions minus the running shared count.
        pos = self.places[self.sketches[candidates]]
        shared = pos > 0
        overlap = (
            shared
            & (pos + self.columns - shared.cumsum(axis=1, dtype=np.int32) <= self.size)
        ).sum(axis=1)
        sample_size = np.minimum(
            self.size, len(query) + self.counts[candidates] - overlap
        )
        candidates = candidates[overlap * self.size >= min_overlap * sample_size]

        sizes = self.counts[candidates]
        in_query = (
            self.places[self.ranks[concat_ranges(self.offsets[candidates], sizes)]] > 0
        )
        intersection_sizes = np.add.reduceat(in_query, counts_to_offsets(sizes)[:-1])
        self.places[query] = 0
        return candidates[
            self._reaches(intersection_sizes, len(query) + sizes - intersection_sizes)
        ]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )
