"""Near-duplicate document detection with bottom-k MinHash.

1. Compute a sketch for each document, and collapse documents with identical shingle sets into one *node*.
2. Build an inverted index of the sketch values with prefix filtering. Two sketches that meet the estimated similarity
   threshold must share one of their rarest values, so only those are indexed. This filters out widely quoted passages.
3. Compute full shingle sets only for nodes that still share a posting list. Compare them in bounded-size *tiles*:
   posting lists generate candidate pairs, the union sketch filters them, and exact Jaccard similarity verifies them.
4. The first pass compares nodes within blocks of likely matches, which connects even a huge near-duplicate cluster at
   linear cost. The second pass covers every pair that shares a posting list and is not yet connected or compared.

Candidate pairs are only materialized inside a task, and no posting list or group is ever truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import (
    ROW_STRUCT_COLUMN,
    compute_text_metrics,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from blotter.llm.sketches import SimilarityConfig, Tile, compute_shingle_sets
from blotter.llm.storage import materialize_as_parquet
from blotter.llm.words import flatten_list_array
from blotter.operators.components import connected_components
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, store
from blotter.plans.settings import SHUFFLE_PARTITIONS, Setting

# Approximate maximum number of nodes per block. Each node is weighted by ceil(n_shingles / 1000).
NODES_PER_BLOCK = Setting("spark.blotter.llm.blockNodes", 1_000)

_SHINGLE_SET_SCHEMA = "n_shingles bigint, digest binary, hashes array<bigint>"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row (``doc_id``, ``text``).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle;
    a null text or one without words yields none and matches nothing. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if it equals the row's own id. Each row is treated as a separate document
    regardless of its id; a null id is chosen only if the component has no non-null id. Other columns are ignored.
    """
    return _find_duplicate_components(docs, similarity).select(
        "origin.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicates` component, choosing one with the smallest id."""
    clustered = checkpoint(
        _find_duplicate_components(docs, similarity)
        .filter("root IS NOT NULL")
        .select("origin", "root", "kept")
    )
    representatives = (
        clustered.filter("kept").groupBy("root").agg(F.min("origin").alias("keeper"))
    )
    key_counts = lookup_join(
        clustered.groupBy("root", "origin").count(), representatives, ["root"]
    )
    is_representative = F.col("origin") == F.col("keeper")
    duplicates = key_counts.filter(~is_representative | (F.col("count") > 1)).select(
        "origin", is_representative.alias("stays")
    )
    duplicates = store(duplicates, twice=F.max("stays"))

    rows = pack_input_columns(docs, origin=_row_key())
    result = lookup_join(rows, duplicates, ["origin"], "left_anti")
    if duplicates.totals["twice"]:
        repeated_rows = lookup_join(
            rows,
            duplicates.narrowed(duplicates.frame.filter("stays")),
            ["origin"],
            "left_semi",
        )
        result = result.unionByName(
            repeated_rows.groupBy("origin").agg(
                F.first(ROW_STRUCT_COLUMN).alias(ROW_STRUCT_COLUMN)
            )
        )
    return unpack_input_columns(result)


def _find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``origin`` key, result columns and component ``root`` node (null if it has no duplicates)."""
    texts = docs.select(_row_key().alias("origin"), text_or_empty().alias("text"))
    sketches = _with_shingle_sets(texts, similarity, similarity.sketch_size)
    sketches = materialize_as_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )

    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    digest_groups = by_digest.agg(F.min("node").alias("first"), F.count("*").alias("n"))
    rows = lookup_join(
        sketches, digest_groups.filter("n > 1").drop("n"), ["digest"], "left"
    )
    nodes = rows.filter("n_shingles > 0 AND node = coalesce(first, node)")

    candidates = store(_find_candidate_nodes(nodes, similarity))
    candidate_keys = lookup_join(
        nodes.select("node", "origin", "digest"),
        candidates.frame.select("node"),
        ["node"],
    )
    candidate_texts = lookup_join(
        texts, candidate_keys.withColumnRenamed("digest", "expected"), ["origin"]
    )
    shingle_sets = (
        _with_shingle_sets(candidate_texts, similarity)
        .filter("digest = expected")
        .dropDuplicates(["node"])
    )
    candidate_sets = materialize_as_parquet(
        shingle_sets.select("node", "n_shingles", "hashes").join(
            candidates.frame.hint("merge"), "node"
        ),
        "sets",
    )

    edges = checkpoint(
        _find_verified_edges(
            candidate_sets, _build_hub_tiles(candidate_sets), similarity
        )
    )
    edges = edges.union(
        _find_verified_edges(
            candidate_sets,
            _build_remaining_tiles(candidate_sets, connected_components(edges)),
            similarity,
        )
    )
    roots = connected_components(edges).toDF("node", "root")

    labeled = rows.select(
        "origin", "n_shingles", "first", F.coalesce("first", "node").alias("node")
    )
    labeled = checkpoint(
        lookup_join(labeled, roots, ["node"], "left").withColumn(
            "root", F.coalesce("root", "first")
        )
    )
    min_doc_ids = (
        labeled.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("origin.doc_id").alias("smallest"))
    )
    component_id = F.coalesce("smallest", "origin.doc_id")
    result_columns = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("origin.doc_id")),
    }
    return lookup_join(labeled, min_doc_ids, ["root"], "left").withColumns(
        result_columns
    )


def _row_key() -> Column:
    """Return a join key that identifies a row across scans, even if its id is null or not unique."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def _with_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, sketch_size: int | None = None
) -> DataFrame:
    width = similarity.shingle_words
    shingle_sets = compute_text_metrics(
        lambda strings: compute_shingle_sets(strings, width, sketch_size),
        _SHINGLE_SET_SCHEMA,
        F.col("text"),
    )
    return texts.withColumn("set", shingle_sets).select(
        *texts.drop("text").columns, "set.*"
    )


def _find_candidate_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share a posting list, with those lists' ``values`` and their smallest node as ``hub``.

    Uses prefix filtering: sketches with m values that meet the estimated similarity threshold share at least
    m * least_shared / k values. Under a global ordering, the first shared value falls within the first
    m - m * least_shared / k + 1 values of both sketches.
    """
    sketch_length = F.size("hashes")
    postings = nodes.select(
        "node", sketch_length.alias("retained"), F.explode("hashes").alias("value")
    )
    shared_postings = lookup_join(
        postings,
        postings.groupBy("value").count().filter("count > 1"),
        ["value"],
        strategy="merge",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))
    sorted_sketches = shared_postings.groupBy("node", "retained").agg(
        rarest_first.alias("all")
    )
    # Values unique to one sketch are the rarest. They occupy prefix positions but need no posting list.
    prefix_length = (
        F.size("all")
        - F.ceil(F.col("retained") * similarity.least_shared() / similarity.sketch_size)
        + 1
    )
    prefix_postings = sorted_sketches.filter(prefix_length > 0).select(
        "node", F.explode(F.slice("all.value", 1, prefix_length)).alias("value")
    )
    prefix_postings = checkpoint(prefix_postings)
    hubs = (
        prefix_postings.groupBy("value")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    by_node = lookup_join(prefix_postings, hubs, ["value"]).groupBy("node")
    return by_node.agg(
        F.min("hub").alias("hub"), F.collect_list("value").alias("values")
    )


def _with_blocks(nodes: DataFrame, group_col: str, **seeds: int) -> DataFrame:
    """Hash-partition each group into bounded-size blocks, adding one column per seed. Small groups are not split."""
    num_blocks = F.sum(F.ceil(F.col("n_shingles") / 1000)) / NODES_PER_BLOCK.of(
        nodes.sparkSession
    )
    large_groups = (
        nodes.groupBy(group_col)
        .agg(F.ceil(num_blocks).alias("ways"))
        .filter("ways > 1")
    )
    with_block_counts = lookup_join(nodes, large_groups, [group_col], "left").fillna(
        {"ways": 1}
    )

    def block_id(seed: int) -> Column:
        salt = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("ways"))
        return F.xxhash64(
            group_col, F.when(F.col("ways") > 1, F.struct(F.lit(seed), salt))
        )

    return with_block_counts.withColumns(
        {name: block_id(seed) for name, seed in seeds.items()}
    ).drop("ways")


def _build_hub_tiles(nodes: DataFrame) -> DataFrame:
    """Assign nodes to tiles by hub. Large hubs are split with two different seeds so that their blocks overlap."""
    blocked_nodes = _with_blocks(
        nodes.select("node", "hub", "n_shingles"), "hub", one=0, other=1
    )
    assignments = blocked_nodes.select(
        "node", F.explode(F.array_distinct(F.array("one", "other"))).alias("block")
    )
    return assignments.select(
        "node", F.col("node").alias("class"), "block", F.col("block").alias("partner")
    )


def _build_remaining_tiles(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Pair each node with every block that may hold a match it has not yet been compared with or connected to."""
    labeled = lookup_join(nodes.drop("hashes"), components, ["node"], "left")
    labeled = _with_blocks(
        labeled.withColumn("class", F.coalesce("component", "node")), "hub", met_in=0
    )
    labeled = checkpoint(labeled.drop("component"))
    # A large class (first-pass component) gets dedicated blocks, which need not be compared with each other.
    large_classes = (
        labeled.groupBy("class")
        .count()
        .filter(F.col("count") > NODES_PER_BLOCK.of(nodes.sparkSession))
    )
    group_key = F.when(F.col("count").isNull(), F.col("hub")).otherwise(
        -1 - F.col("class")
    )
    blocked_nodes = _with_blocks(
        lookup_join(labeled, large_classes, ["class"], "left").withColumn(
            "group", group_key
        ),
        "group",
        block=0,
    )
    postings = blocked_nodes.select(
        "node", "class", "met_in", "block", F.explode("values").alias("value")
    )

    def single_value_or_null(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    def blocks_differing_in(name: str) -> Column:
        return F.filter("parts", lambda block: ~block[name].eqNullSafe(F.col(name)))

    block_postings = postings.groupBy("value", "block").agg(
        single_value_or_null("class"), single_value_or_null("met_in")
    )
    posting_lists = block_postings.groupBy("value").agg(
        F.collect_list(F.struct("block", "class", "met_in")).alias("parts")
    )
    unresolved_lists = posting_lists.filter(
        "size(parts) > 1 OR coalesce(parts[0].class, parts[0].met_in) IS NULL"
    )
    # Filter a class's own blocks out of each posting list once per class rather than once per node.
    lists_by_class = lookup_join(
        postings.select("value", "class").distinct(), unresolved_lists, ["value"]
    )
    cross_class_lists = lists_by_class.withColumn(
        "parts", blocks_differing_in("class")
    ).filter("size(parts) > 0")
    partners = lookup_join(postings, cross_class_lists, ["value", "class"]).withColumn(
        "partners", blocks_differing_in("met_in").block
    )
    partners_by_node = partners.groupBy("node", "class", "block").agg(
        F.flatten(F.collect_set("partners")).alias("partners")
    )
    return partners_by_node.select(
        "node",
        "class",
        "block",
        F.explode(F.array_distinct("partners")).alias("partner"),
    )


def _find_verified_edges(
    nodes: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``a``, ``b``) from all tiles. Each assignment pairs a node with a partner block."""
    min_overlap = similarity.least_shared()

    def find_tile_edges(tile_rows: pa.Table) -> pa.Table:
        tile = Tile(
            flatten_list_array(tile_rows["hashes"]),
            flatten_list_array(tile_rows["values"]),
            similarity,
        )
        index_pairs = list(
            tile.links(
                tile_rows["side"].to_numpy(), tile_rows["class"].to_numpy(), min_overlap
            )
        )
        edges = tile_rows["node"].to_numpy()[
            np.array(index_pairs, np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    side = F.expr(
        "CASE WHEN block < partner THEN -1 WHEN block > partner THEN 1 ELSE 0 END"
    ).alias("side")
    tile_key = (
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    keyed_assignments = assignments.select("node", "class", side, *tile_key)
    tile_nodes = lookup_join(
        nodes.select("node", "hashes", "values"), keyed_assignments, ["node"]
    )
    # Tiles are compute-heavy for their size, so set the partition count to stop Spark from coalescing partitions.
    repartitioned = tile_nodes.repartition(
        SHUFFLE_PARTITIONS.of(nodes.sparkSession), "low", "high"
    )
    return repartitioned.groupBy("low", "high").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )
