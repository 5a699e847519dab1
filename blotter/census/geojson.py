"""Parse GeoJSON documents of unknown schema from DataFrames with ``file_id`` and raw ``geojson`` columns.

Features are parsed into Spark's VARIANT type, which preserves the JSON type of every value. An explicit
schema would coerce the number 7 and the string "7" to the same value.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.evaluation import checkpoint_with_settings, with_computed
from blotter.plans.scratch import make_scratch_path
from blotter.sources import tables
from blotter.sources.schemas import BLOCK_PROPERTIES, POLYGON_TYPE
from blotter.sources.sinks import write_table

_KEY_COLUMNS = ("file_id", "feature_no")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# JSON allows duplicate keys, but Spark only accepts them with this setting enabled.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def features(documents: DataFrame, with_polygons: bool = False) -> DataFrame:
    """Return ``file_id``, 1-based ``feature_no``, VARIANT ``properties`` and ``geometry_type`` for each feature.

    Documents that are not exactly one JSON object with a ``features`` array are skipped. Parsing happens
    once, eagerly, and features are rebalanced across partitions so that large documents do not cause skew.
    Coordinates make up most of the data, so ``polygons`` is only included if ``with_polygons`` is set.
    Documents can be any size, but a single feature that exceeds Spark's VARIANT size limit fails the job.
    """
    feature_columns = [
        _get_variant_field("feature", "$.properties").alias("properties"),
        _geometry_type().alias("geometry_type"),
    ]
    if with_polygons:
        feature_columns.append(_extract_polygons().alias("polygons"))

    def explode_features(parsed: DataFrame) -> DataFrame:
        exploded = parsed.select(
            "file_id", F.posexplode("features").alias("index", "feature")
        )
        return exploded.select(
            "file_id", (F.col("index") + 1).alias("feature_no"), *feature_columns
        )

    return _parse_and_materialize(documents, explode_features)


def block_property_columns() -> list[Column]:
    """Return typed columns for the known ``properties``. Text must be a JSON string; counts may be quoted or not."""
    converters = {"string": _variant_to_string, "bigint": _variant_to_bigint}
    return [
        converters[data_type](
            _get_variant_field("properties", f"$.{name.upper()}")
        ).alias(name)
        for name, data_type in BLOCK_PROPERTIES.items()
    ]


def extract_known_properties(features_df: DataFrame) -> DataFrame:
    """Extract the known properties from the output of `features` as typed columns."""
    return features_df.select(
        "file_id", "feature_no", *block_property_columns(), "geometry_type"
    )


def extract_all_properties(features_df: DataFrame) -> DataFrame:
    """Extract every property from the output of `features` as a string column. Nested values remain JSON.

    Names that differ only in case, or that collide with the two key columns, get a numeric suffix.
    """
    properties_df = _with_properties_map(features_df)
    return properties_df.select(*_KEY_COLUMNS, *_property_columns(properties_df))


def flatten_documents(
    documents: DataFrame, path: str, columns_per_table: int = 1_000
) -> DataFrame:
    """Write all properties (see `extract_all_properties`) and return the known ones, parsing the JSON once.

    The columns are split across as many tables as needed: ``<path>/columns-0``, ``<path>/columns-1`` and so on.
    Each table has one row per feature, keyed by ``file_id`` and ``feature_no``.
    """
    features_df = features(documents)
    properties_df = _with_properties_map(features_df)
    columns = _property_columns(properties_df)
    for table_index in count():
        if (
            not (column_batch := list(islice(columns, columns_per_table)))
            and table_index
        ):
            break
        write_table(
            properties_df.select(*_KEY_COLUMNS, *column_batch),
            f"{path}/columns-{table_index}",
        )
    return extract_known_properties(features_df)


def discover_properties(documents: DataFrame) -> DataFrame:
    """Count the features and files for each observed combination of ``property`` and ``json_type``."""
    # VARIANT loses the original notation of numbers beyond 64 bits, so keep the raw JSON of documents that may have one.
    feature_strings = F.from_json("geojson", "features array<string>")["features"]
    raw_features = F.coalesce(
        F.when(F.col("geojson").rlike("[0-9]{19}"), feature_strings), F.array()
    )

    def extract_raw_and_parsed_properties(parsed: DataFrame) -> DataFrame:
        return parsed.select(
            "file_id",
            F.inline(F.arrays_zip("features", raw_features)).alias("feature", "text"),
        ).select(
            "file_id",
            F.from_json("text", "properties map<string, string>")["properties"].alias(
                "written"
            ),
            _get_variant_field("feature", "$.properties").alias("properties"),
        )

    properties_df = _parse_and_materialize(documents, extract_raw_and_parsed_properties)
    return (
        properties_df.select(
            "file_id",
            "written",
            F.explode(_get_variant_map("properties", "$")).alias("property", "value"),
        )
        .withColumn("kind", F.substring_index(F.schema_of_variant("value"), "<", 1))
        .groupBy(
            "property",
            _to_json_type(F.col("kind"), F.col("written")[F.col("property")]).alias(
                "json_type"
            ),
        )
        .agg(
            F.count("*").alias("feature_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def census_geojson_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten GeoJSON feature collections to one row per census block feature."""
    return flatten_documents(
        tables.read_census_documents(spark, folder),
        make_scratch_path(spark, "census-properties"),
    )


def census_all_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per census feature, with a column for every property name found in the documents."""
    return extract_all_properties(features(tables.read_census_documents(spark, folder)))


def census_property_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the property names and value types in the GeoJSON documents."""
    return discover_properties(tables.read_census_documents(spark, folder))


def _parse_and_materialize(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Eagerly parse the documents, apply ``transform``, then rebalance and checkpoint the result.

    ``transform`` receives the documents with a ``features`` column, which is null unless the document is a single
    valid JSON object with a ``features`` array.
    """
    size_error = F.raise_error(
        F.format_string(
            "A feature of document %d is too large to be parsed.", "file_id"
        )
    )
    parsed_features = F.coalesce(
        _parse_features_as("variant"),
        F.when(_parse_features_as("string").isNotNull(), size_error),
    )

    def parse(raw_documents: DataFrame) -> DataFrame:
        return transform(with_computed(raw_documents, features=parsed_features)).hint(
            "rebalance"
        )

    return checkpoint_with_settings(_ALLOW_DUPLICATE_KEYS_CONF, documents, parse)


def _parse_features_as(element_type: str) -> Column:
    """Parse the features as an array of ``element_type``, so size limits apply per feature, not per document."""
    # The parser stops after the first value and ignores trailing text. To detect that, wrap each document as
    # the first element of an array and accept it only if the second element holds its hash as a sentinel.
    sentinel = F.xxhash64("geojson")
    wrapped_json = F.concat(
        F.lit('{"pair": ['), "geojson", F.format_string(', {"seal": "%d"}]}', sentinel)
    )
    parsed = F.from_json(
        wrapped_json,
        f"pair array<struct<features array<{element_type}>, seal string>>, flaw string",
        _STRICT_JSON_OPTIONS,
    )

    def get_features_if_valid(value: Column) -> Column:
        is_valid = value["flaw"].isNull() & (
            F.get(value["pair"], 1)["seal"] == sentinel.cast("string")
        )
        return F.when(is_valid, F.get(value["pair"], 0)["features"])

    # Binding the result to a lambda variable prevents Spark from reparsing the JSON for each reference.
    return F.transform(F.array(parsed), get_features_if_valid)[0]


def _with_properties_map(features_df: DataFrame) -> DataFrame:
    return with_computed(features_df, properties=_get_variant_map("properties", "$"))


def _property_columns(properties_df: DataFrame) -> Iterator[Column]:
    names = (
        properties_df.select(F.explode(F.map_keys("properties")).alias("name"))
        .distinct()
        .orderBy("name")
    )
    alias_counts = Counter(_KEY_COLUMNS)
    for (name,) in names.toLocalIterator():
        alias = name or "_"
        while alias_counts[alias.lower()]:
            alias_counts[alias.lower()] += 1
            alias = f"{alias}_{alias_counts[alias.lower()]}"
        alias_counts[alias.lower()] += 1
        yield F.col("properties")[name].cast("string").alias(alias)


def _to_json_type(variant_type: Column, raw_text: Column) -> Column:
    """Map a VARIANT type to its JSON type name. ``raw_text`` is the value's original text, if available."""
    return (
        F.when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "OBJECT", "object")
        .when((variant_type == "BIGINT") | _is_integer_string(raw_text), "integer")
        .otherwise("decimal")
    )


def _get_variant_field(value: str, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def _get_variant_map(value: str, path: str) -> Column:
    return F.try_variant_get(value, path, "map<string, variant>")


def _geometry_type() -> Column:
    return _variant_to_string(_get_variant_field("feature", "$.geometry.type"))


def _extract_polygons() -> Column:
    """Return the geometry of ``feature`` as an array of polygons, for both Polygon and MultiPolygon types."""
    geometry_type = _geometry_type()
    path = "$.geometry.coordinates"
    polygon = F.try_variant_get("feature", path, POLYGON_TYPE)
    multipolygon = F.try_variant_get("feature", path, f"array<{POLYGON_TYPE}>")
    return F.when(geometry_type == "MultiPolygon", multipolygon).when(
        geometry_type == "Polygon", F.array(polygon)
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_bigint(value: Column) -> Column:
    text = value.cast("string")
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "STRING") & _is_integer_string(text),
        text.try_cast("bigint"),
    )


def _is_integer_string(text: Column) -> Column:
    return text.rlike(r"\A-?[0-9]+\z")
