"""Splittable reader for the properties of arbitrarily large GeoJSON feature collections.

Spark reads a multi-line JSON file as one record in one task, and census data is usually published as one file.
This reader instead splits the text on ``"properties"``, so any number of tasks can read a file in parallel. The
delimiter always ends a string, so each fragment starts outside one and its brackets can be counted independently.
A running sum gives the nesting depth at each boundary, which distinguishes a feature's own properties from other
occurrences of the word and detects truncated files. The geometry is never parsed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import TRIM_CHARS
from blotter.operators.ordered import OrderedGroups
from blotter.plans.evaluation import with_computed
from blotter.plans.joins import lookup_join
from blotter.plans.scratch import make_scratch_path, store
from blotter.sources.schemas import BLOCK_PROPERTIES, text_schema

_RECORD_DELIMITER = '"properties"'
# Reduces a fragment to its structural tokens by stripping strings, non-bracket text and innermost arrays.
# Keeps an F token for "type": "Feature", and an s token for the key of the features array.
_NON_STRUCTURAL_PATTERN = "|".join(
    [
        r'"type"\s*:\s*"(F)eature"',
        r'"feature(s)"(?=\s*:\s*\[)',
        r'"(?:[^"\\]++|\\.?)*+"?',
        r'(?:[^"{}\[\]]++|\[[^"{}\[\]]*+\])++',
    ]
)
# Nesting depth is packed into one integer: open objects in the low bits and open arrays in the high bits.
_OBJECT, _ARRAY = 1, 1 << 20
_IN_COLLECTION = _OBJECT
_IN_FEATURE = 2 * _OBJECT + _ARRAY
_FRAGMENT_KEYS = ["split", "piece"]


class InvalidFeatureCollectionError(ValueError):
    """Raised when a file is truncated or is not a feature collection."""


def read_census_geojson(
    spark: SparkSession,
    path: str,
    properties: Mapping[str, str] | None = BLOCK_PROPERTIES,
) -> DataFrame:
    """Read one row per feature, with its properties as columns. Raise if a file is not a complete collection.

    ``properties`` maps the requested columns to their types; values that cannot be cast become null. If None,
    every property found becomes a column under its original name, with an inferred type.
    """
    properties_json = _extract_properties_json(
        spark.read.text(path, lineSep=_RECORD_DELIMITER)
    )
    if properties is None:
        staging_path = make_scratch_path(spark, "properties")
        properties_json.write.text(staging_path)
        return spark.read.json(staging_path)
    parsed = properties_json.select(
        F.from_json("json", text_schema(name.upper() for name in properties)).alias(
            "flat"
        )
    )
    return parsed.select(
        *(
            F.col("flat")[name.upper()].try_cast(dtype).alias(name)
            for name, dtype in properties.items()
        )
    )


def _extract_properties_json(raw_df: DataFrame) -> DataFrame:
    """Return each feature's properties as single-line ``json``, or an empty object if it has none."""
    # Repeated scans of the same files assign the same fragment IDs.
    with_metadata = raw_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS split", "value"
    )
    fragments = with_metadata.withColumn("piece", F.monotonically_increasing_id())
    starts_properties = (
        F.col("has_value")
        & (F.col("nesting") == _IN_FEATURE)
        & ~F.col("in_string").eqNullSafe(True)
    )
    with_depth = (
        OrderedGroups.of(
            _extract_fragment_structure(fragments), ["file"], _FRAGMENT_KEYS
        )
        .with_sum_before("nesting", F.col("change"))
        .with_previous("in_string", F.col("ends_in_string"))
        .with_previous("head", F.when(starts_properties, F.col("piece")))
    )
    flagged = with_depth.frame.withColumn("is_head", starts_properties)
    fragment_index = store(
        flagged, unread=F.count_if(F.col("is_head") & F.isnull("json"))
    )
    file_stats = _validate_files(fragment_index.frame, raw_df.inputFiles())
    placeholders = file_stats.select(
        F.explode(F.array_repeat(F.lit("{}"), F.col("lacking").cast("int")))
    )
    extracted = fragment_index.frame.filter("is_head AND json IS NOT NULL").select(
        "json"
    )
    if fragment_index.totals["unread"]:
        extracted = extracted.union(
            _reassemble_split_properties(fragments, fragment_index.frame)
        )
    return extracted.union(placeholders)


def _extract_fragment_structure(fragments: DataFrame) -> DataFrame:
    """Replace each fragment's text with its tokens (``outline``), depth delta (``change``) and leading JSON object."""
    text = F.col("value")
    tokenized = with_computed(
        fragments, outline=F.regexp_replace(text, _NON_STRUCTURAL_PATTERN, "$1$2")
    )
    return tokenized.withColumns(
        {
            "change": F.aggregate(
                F.split("outline", ""),
                F.expr("0L"),
                lambda acc, token: acc + _get_depth_delta(token),
            ),
            "has_value": text.rlike(r"\A\s*:"),
            "ends_in_string": text.endswith("\\"),
            "json": _extract_first_object(text),
        }
    ).drop("value")


def _validate_files(fragment_index: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Validate that every file is complete and return its count of features without properties as ``lacking``."""
    file_stats = fragment_index.groupBy("file").agg(
        (
            (F.sum("change") == 0)
            & (F.sum(_count_tokens_at_depth("s", _IN_COLLECTION)) == 1)
        ).alias("is_whole"),
        (F.sum(_count_tokens_at_depth("F", _IN_FEATURE)) - F.count_if("is_head")).alias(
            "lacking"
        ),
    )
    validation = store(
        file_stats, broken=F.min(F.when(~F.col("is_whole"), F.col("file")))
    )
    if validation.totals["broken"]:
        raise InvalidFeatureCollectionError(
            f"Not a GeoJSON feature collection: {validation.totals['broken']}"
        )
    if validation.rows < len(paths):
        raise InvalidFeatureCollectionError(
            f"{len(paths) - validation.rows} of the GeoJSON files are empty."
        )
    return validation.frame


def _reassemble_split_properties(
    fragments: DataFrame, fragment_index: DataFrame
) -> DataFrame:
    """Rescan the fragments to reassemble properties objects that were split because they contain the delimiter."""
    incomplete_heads = fragment_index.filter("is_head AND json IS NULL").selectExpr(
        "piece AS head"
    )
    fragment_to_head = fragment_index.selectExpr(
        "piece", "if(is_head, piece, head) AS head"
    )
    matched_fragments = lookup_join(
        fragments, lookup_join(fragment_to_head, incomplete_heads, ["head"]), ["piece"]
    )
    full_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*_FRAGMENT_KEYS, "value")))["value"],
        _RECORD_DELIMITER,
    )
    error_message = F.concat(F.lit("Not a GeoJSON feature collection: "), "file")
    reassembled = matched_fragments.groupBy("file", "head").agg(
        full_text.alias("value")
    )
    return reassembled.select(
        F.coalesce(_extract_first_object(F.col("value")), F.raise_error(error_message))
    )


def _extract_first_object(text: Column) -> Column:
    """Return the JSON object after a fragment's leading colon: ``{}`` for a non-object value, or null if truncated."""
    value = F.ltrim(text, F.lit(f":{TRIM_CHARS}"))
    return F.when(value.startswith("{"), F.get_json_object(value, "$")).otherwise("{}")


def _count_tokens_at_depth(target_token: str, depth: int) -> Column:
    """Count occurrences of ``target_token`` at the given nesting depth in a fragment's ``outline``."""

    def update_state(state: Column, token: Column) -> Column:
        match_count = state.found + (
            (token == target_token) & (state.nesting == depth)
        ).cast("int")
        return F.struct(
            (state.nesting + _get_depth_delta(token)).alias("nesting"),
            match_count.alias("found"),
        )

    return F.aggregate(
        F.split("outline", ""),
        F.struct("nesting", F.lit(0).alias("found")),
        update_state,
    ).found


def _get_depth_delta(token: Column) -> Column:
    deltas = {"{": _OBJECT, "}": -_OBJECT, "[": _ARRAY, "]": -_ARRAY}
    return F.coalesce(
        *(F.when(token == bracket, delta) for bracket, delta in deltas.items()),
        F.lit(0),
    )
