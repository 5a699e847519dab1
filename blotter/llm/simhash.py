"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

The 64 bits are split into b blocks. Fingerprints within Hamming distance r differ in at most r blocks, so they match
on at least one combination of b - r blocks. Each combination defines a permuted table with those blocks as its
prefix, and only fingerprints with the same prefix are compared. Skewed buckets are split into bounded-size tiles
that are distributed across tasks, so no matching pair is missed and every comparison is local to a task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import (
    compute_text_metrics,
    pack_input_columns,
    unpack_input_columns,
)
from blotter.llm.words import Texts, hash_rows, counts_to_offsets, find_run_starts
from blotter.operators.components import connected_components
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint

FINGERPRINT_BITS = 64

_MAX_WEIGHTED_WORD_LENGTH = 12
# Lookup table from each byte value to its eight per-bit votes: +1 if the bit is set, -1 otherwise.
_BIT_VOTES_BY_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)
_BUCKET_KEYS = ["table_no", "leading"]


@dataclass(frozen=True)
class BlockTables:
    """Search settings: the Hamming ``radius``, the number of blocks, and the maximum fingerprints per tile side.

    There are ``blocks choose radius`` tables with keys of about ``64 * (1 - radius / blocks)`` bits. Increase
    ``blocks`` when the corpus has many more documents than there are possible keys.
    """

    radius: int = 3
    blocks: int = 6
    tile_side: int = 1024

    def masks(self) -> np.ndarray:
        """Return the bitmask that selects each table's prefix."""
        if not 0 <= self.radius < self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                "There must be more blocks than the radius, and at most 64."
            )
        block_masks = [
            sum(1 << bit for bit in bits.tolist())
            for bits in np.array_split(np.arange(FINGERPRINT_BITS), self.blocks)
        ]
        return np.array(
            [*map(sum, combinations(block_masks, self.blocks - self.radius))], np.uint64
        ).view(np.int64)


def simhash(text: Column) -> Column:
    """Compute the 64-bit fingerprint of a text, or 0 if it is null or has no words.

    Each distinct word, with A to Z lowercased, votes on every bit with its hash. Its weight grows with its log term
    frequency and its length. Length is a proxy for rarity that, unlike document frequency, keeps fingerprints
    independent of the corpus. A tied vote gives a 0 bit.
    """
    return compute_text_metrics(
        _compute_fingerprints, "fingerprint bigint", F.coalesce(text, F.lit(""))
    ).fingerprint


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    docs: DataFrame, config: BlockTables = BlockTables()
) -> DataFrame:
    """Return the unique pairs ``a < b`` of ``fingerprint`` values within the radius, with their ``distance``."""

    def extract_pairs(
        fingerprints: np.ndarray, adjacency: np.ndarray
    ) -> list[np.ndarray]:
        return [
            fingerprints[indices]
            for indices in np.nonzero(
                adjacency & (fingerprints[:, None] < fingerprints)
            )
        ]

    pairs = _compare_within_tiles(
        checkpoint(docs.select("fingerprint").dropna().distinct()),
        config,
        extract_pairs,
        ["a", "b"],
    )
    return pairs.withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))


def with_near_duplicate_clusters(
    docs: DataFrame, config: BlockTables = BlockTables()
) -> DataFrame:
    """Add a near-duplicate count and a cluster ID to each (``doc_id``, ``fingerprint``) row.

    ``n_near`` counts other rows within the radius, including identical fingerprints and duplicate rows.
    ``class_id`` is the smallest ID in the row's connected component. Null fingerprints never match.
    The input is scanned twice, so persist it first.
    """
    packed = pack_input_columns(
        docs, doc_id=F.col("doc_id"), fingerprint=F.col("fingerprint")
    )
    by_fingerprint = packed.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct_df = checkpoint(
        by_fingerprint.agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
    )

    def summarize_tile(
        fingerprints: np.ndarray, adjacency: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        matched = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(matched, matched)]
        return [
            fingerprints[matched],
            fingerprints[matched[_find_component_roots(adjacency)]],
            adjacency @ counts[matched],
        ]

    edges = checkpoint(
        _compare_within_tiles(
            distinct_df.drop("first_id"), config, summarize_tile, ["a", "b", "others"]
        )
    )
    neighbor_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("others").alias("others")
    )
    nodes = lookup_join(
        neighbor_counts, connected_components(edges), ["node"]
    ).withColumnRenamed("node", "fingerprint")
    duplicates = lookup_join(distinct_df, nodes, ["fingerprint"], "left").filter(
        "copies > 1 OR others > 0"
    )
    duplicates = checkpoint(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    clusters = lookup_join(
        duplicates,
        duplicates.groupBy("component").agg(F.min("first_id").alias("class_id")),
        ["component"],
    )
    cluster_lookup = clusters.selectExpr(
        "fingerprint", "class_id", "copies - 1 + coalesce(others, 0) AS n_near"
    )
    clustered = lookup_join(packed, cluster_lookup, ["fingerprint"], "left").fillna(
        {"n_near": 0}
    )
    return unpack_input_columns(
        clustered.withColumn("class_id", F.coalesce("class_id", "doc_id")),
        "n_near",
        "class_id",
    )


def _compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Texts.of(texts).lower().words()
    doc_indices = words.owners()
    hashes = words.hashes()
    keys = hash_rows(doc_indices, hashes)
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    term_indices = order[starts]
    log_tf = np.frexp(np.diff(starts, append=len(keys)))[1]
    weights = (
        log_tf * np.minimum(words.lengths[term_indices], _MAX_WEIGHTED_WORD_LENGTH)
    ).astype(float)
    # Pre-aggregate weights by document and byte value to compute the votes for eight bits at once.
    bin_offsets = doc_indices[term_indices] * 256
    octets = hashes[term_indices].view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + octet, weights, len(texts) * 256).reshape(-1, 256)
        for octet in octets.T
    )
    votes = np.hstack([histogram @ _BIT_VOTES_BY_BYTE for histogram in histograms])
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    }


def _compare_within_tiles(
    distinct_df: DataFrame,
    config: BlockTables,
    tile_fn: Callable,
    output_cols: list[str],
) -> DataFrame:
    """Apply ``tile_fn(fingerprints, adjacency, *extra_columns)`` to each tile that has a near-duplicate pair.

    ``adjacency`` is a symmetric matrix. Each pair is marked in one tile only, in the first table where it collides.
    """
    masks, radius = config.masks(), config.radius

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides, *columns = (
                column.to_numpy() for column in batch["members"].flatten().flatten()
            )
            offsets, results = (
                counts_to_offsets(batch["members"].value_lengths().to_numpy()),
                [],
            )
            for table_no, start, end in zip(
                batch["table_no"].to_pylist(), offsets, offsets[1:], strict=False
            ):
                side = sides[start:end]
                fingerprints = columns[0][start:end]
                diff_bits = fingerprints[:, None] ^ fingerprints
                adjacency = (np.bitwise_count(diff_bits.view(np.uint64)) <= radius) & (
                    side[:, None] == -side
                )
                np.fill_diagonal(adjacency, False)
                for earlier_mask in masks[:table_no] if adjacency.any() else ():
                    adjacency[adjacency] = diff_bits[adjacency] & earlier_mask != 0
                if adjacency.any():
                    results.append(
                        tile_fn(
                            fingerprints,
                            adjacency,
                            *(column[start:end] for column in columns[1:]),
                        )
                    )
            if results:
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in zip(*results, strict=True)],
                    output_cols,
                )

    return _build_tiles(distinct_df, config).mapInArrow(
        compare_tiles, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _build_tiles(distinct_df: DataFrame, config: BlockTables) -> DataFrame:
    """Collect each tile's ``members``. ``side`` is -1 or 1 if the tile pairs two sub-buckets, and 0 within one."""
    prefixes = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask in config.masks().tolist())
    )
    entries = distinct_df.select("*", F.posexplode(prefixes).alias(*_BUCKET_KEYS))
    candidate_buckets = entries.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
    n_parts = F.ceil(F.col("count") / config.tile_side).alias("parts")
    candidates = lookup_join(
        entries, candidate_buckets.select(*_BUCKET_KEYS, n_parts), _BUCKET_KEYS
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_salt = F.col("other")
    tiled = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiled = tiled.withColumns(
        {
            "tile": F.sort_array(F.array(salt, other_salt)),
            "side": F.signum(salt - other_salt).cast("int"),
        }
    )
    members = F.collect_list(F.struct("side", *distinct_df.columns)).alias("members")
    return (
        tiled.groupBy(*_BUCKET_KEYS, "tile").agg(members).select("table_no", "members")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
