"""Upsert census recounts into the block table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.census.geojson import block_property_columns, features
from blotter.domain.blocks import block_population
from blotter.operators.ranking import top_n_per_group
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import checkpoint, make_scratch_path
from blotter.sources import tables
from blotter.sources.sinks import write_table


def merge_recounts(blocks: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert the latest recount for each block code (``ctcb20``) into ``blocks``.

    An updated block keeps the smallest existing ``feature_id`` for its code, and that block's geometry if the
    recount has none. A new block gets a deterministic negative ID hashed from its code, which makes the
    merge idempotent.
    """
    recounts = features(documents, with_polygons=True).select(
        "file_id", "feature_no", *block_property_columns(), "polygons"
    )
    newest_first = [F.desc("file_id"), F.desc("feature_no")]
    latest_recounts = top_n_per_group(
        recounts.dropna(subset="ctcb20"), ["ctcb20"], newest_first, 1
    )
    latest_recounts = checkpoint(
        latest_recounts.drop("file_id", "feature_no", "ranking")
    )

    flagged_blocks = lookup_join(
        blocks,
        latest_recounts.select("ctcb20", F.lit(True).alias("recounted")),
        ["ctcb20"],
        "left",
    )
    matched_blocks = top_n_per_group(
        flagged_blocks.filter("recounted"), ["ctcb20"], ["feature_id"], 1
    )
    matched_blocks = matched_blocks.select(
        "ctcb20", "feature_id", F.col("polygons").alias("former_polygons")
    )
    new_id = F.xxhash64("ctcb20").bitwiseOR(F.lit(-(1 << 63)))
    upserts = latest_recounts.join(matched_blocks, "ctcb20", "left").withColumns(
        {
            "feature_id": F.coalesce("feature_id", new_id),
            "polygons": F.coalesce("polygons", "former_polygons"),
        }
    )
    unchanged_blocks = flagged_blocks.filter(F.col("recounted").isNull())
    return unchanged_blocks.select(*blocks.columns).union(
        upserts.select(*blocks.columns)
    )


def compute_population_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare block counts and population per zip code between two versions of the block table."""

    def tag_version(blocks: DataFrame, name: str) -> DataFrame:
        return blocks.select(
            F.col("zcta20").alias("zip_code"),
            block_population(),
            F.lit(name).alias("version"),
        )

    combined = (
        tag_version(before, "before")
        .union(tag_version(after, "after"))
        .dropna(subset="zip_code")
    )
    populations = {
        name: F.when(F.col("version") == name, F.col("population"))
        for name in ("before", "after")
    }
    return combined.groupBy("zip_code").agg(
        *(
            F.count(population).alias(f"blocks_{name}")
            for name, population in populations.items()
        ),
        *(
            F.sum(population.otherwise(0)).alias(f"population_{name}")
            for name, population in populations.items()
        ),
    )


def write_merged_blocks(
    blocks: DataFrame, documents: DataFrame, path: str
) -> DataFrame:
    """Write the merged blocks to ``path`` in the raw table's schema and return before/after totals per zip code."""
    merged_blocks = write_table(
        tables.nest_blocks(merge_recounts(blocks, documents)), path
    )
    return compute_population_change(blocks, tables.flatten_blocks(merged_blocks))


def census_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge recounted blocks into the census table and report the population change per zip code."""
    blocks = tables.blocks(spark, folder)
    documents = tables.read_census_documents(spark, folder)
    return write_merged_blocks(blocks, documents, make_scratch_path(spark, "blocks"))
