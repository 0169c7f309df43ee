"""Convert between DataFrames and GeoJSON FeatureCollections.

A JSON document is read and written as a whole, so large tables are split into multiple documents
of bounded size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.binding import let
from reelkin.functions.geometry import to_geojson, parse_geometry, position_count
from reelkin.functions.json_text import (
    are_objects,
    parse_object,
    protect_numbers,
    restore_numbers,
)
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import (
    get_core_count,
    with_columns_no_pushdown,
    repartition_across_cores,
)
from reelkin.operators.ranking import with_global_rank
from reelkin.storage import files
from reelkin.storage.scratch import materialize

# By default an export targets one file per core, with the size in bytes clamped to these bounds.
SMALLEST_FILE, LARGEST_FILE = 1 << 20, 32 << 20
# Sidecar file with an export's property schema, which cannot be recovered from the JSON alone.
PROPERTY_TYPES_FILE = "_PROPERTIES"
_EXPORT_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_geometry(df: DataFrame, geometry_col: str = "geo_json") -> DataFrame:
    """Add ``geometry_type`` and ``coordinates``, both null if the geometry cannot be parsed."""
    parsed = with_columns_no_pushdown(
        repartition_across_cores(df), _geometry=parse_geometry(F.col(geometry_col))
    )
    return parsed.select(*df.columns, "_geometry.*")


def to_features(
    df: DataFrame, key_col: str = "id", geometry_col: str = "geo_json"
) -> DataFrame:
    """Return each row's key, geometry, ``geometry_type`` and serialized GeoJSON ``feature``.

    All other columns become properties regardless of name, with types and nulls preserved.
    """
    property_cols = [
        df[i]
        for i, name in enumerate(df.columns)
        if name not in (key_col, geometry_col)
    ]
    members = F.struct(
        F.lit("Feature").alias("type"),
        F.col(key_col).alias("id"),
        F.struct(property_cols).alias("properties"),
    )
    parsed = with_geometry(
        df.select(key_col, geometry_col, members.alias("members")), geometry_col
    )
    geometry_json = F.coalesce(
        to_geojson(F.col("geometry_type"), F.col("coordinates")), F.lit("null")
    )
    json_suffix = F.substr(F.to_json("members", _EXPORT_FORMAT), F.lit(2))
    feature = F.concat(F.lit('{"geometry":'), geometry_json, F.lit(","), json_suffix)
    return parsed.select(
        key_col, geometry_col, "geometry_type", feature.alias("feature")
    )


def collection_document(key_col: str = "id") -> Column:
    """Aggregate a group's features into a FeatureCollection, ordered by key."""
    features = F.sort_array(F.collect_list(F.struct(key_col, "feature")))["feature"]
    json_prefix = F.lit('{"type":"FeatureCollection","features":[')
    return F.concat(json_prefix, F.array_join(features, ","), F.lit("]}")).alias(
        "document"
    )


def write_geojson(
    features: DataFrame,
    path: str,
    properties_schema: StructType,
    bytes_per_file: int | None = None,
    key_col: str = "id",
) -> None:
    """Write a folder of files of about ``bytes_per_file``, each a complete FeatureCollection."""
    features = materialize(features)
    total_bytes = features.agg(F.sum(F.octet_length("feature"))).first()[0]
    if total_bytes:
        default_file_bytes = min(
            max(total_bytes // get_core_count(features) + 1, SMALLEST_FILE),
            LARGEST_FILE,
        )
        shard = F.pmod(
            F.xxhash64(key_col),
            F.lit(total_bytes // (bytes_per_file or default_file_bytes) + 1),
        )
        groups = features.groupBy(shard)
    else:
        # A global aggregation returns one row even for empty input, giving one empty collection.
        groups = features.groupBy()
    documents = groups.agg(collection_document(key_col)).select("document")
    documents.write.option("maxRecordsPerFile", 1).text(path)
    properties_ddl = properties_schema.toNullable().toDDL()
    files.create(features.sparkSession, f"{path}/{PROPERTY_TYPES_FILE}", properties_ddl)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_geojson`` output as ``id``, typed properties, geometry type and position count.

    These files are known to be well-formed, so each is parsed once with no extra validation.
    """
    properties_ddl = files.read_text(spark, f"{path}/{PROPERTY_TYPES_FILE}")
    schema = f"""features array<struct<id bigint, properties struct<{properties_ddl}>,
        geometry struct<type string, coordinates string>>>"""
    # Each document is one line. With ``multiLine``, Spark would re-read the file for every geometry.
    documents = (
        spark.read.schema(schema).options(**_EXPORT_FORMAT, mode="FAILFAST").json(path)
    )
    return documents.select(F.inline("features")).select(
        "id",
        "properties.*",
        F.col("geometry.type").alias("geometry_type"),
        position_count(F.col("geometry.coordinates")).alias("position_count"),
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``document``, with ``file_no`` assigned in file name order."""
    documents = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.make_valid_utf8("value").alias("document"),
    )
    listing = spark.read.format("binaryFile").load(path)
    file_names = listing.select(F.col("_metadata.file_path").alias("file_name"))
    numbered = lookup_join(
        documents, with_global_rank(file_names, ["file_name"]), "file_name"
    )
    return numbered.select(F.col("rank").alias("file_no"), "document")


def parse_collections(documents: DataFrame) -> DataFrame:
    """Add ``is_collection`` (true for a well-formed FeatureCollection) and ``features``."""
    members = parse_object(F.col("document"), "type string, features array<string>")
    return with_columns_no_pushdown(documents, _members=members).select(
        *documents.columns,
        F.col("_members.type").eqNullSafe("FeatureCollection").alias("is_collection"),
        "_members.features",
    )


def invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that are not well-formed FeatureCollections."""
    return (
        parse_collections(documents)
        .where(~F.col("is_collection"))
        .select(*documents.columns)
    )


def read_features(documents: DataFrame) -> DataFrame:
    """Explode valid documents into one row per feature, keeping all columns except ``document``.

    Adds ``feature_index``, ``feature`` as JSON, ``feature_id`` and ``properties`` as strings, and
    ``geometry_type``, ``position_count`` and ``coordinates``. Parsed fields are null for non-object
    elements. Features are repartitioned so that a large document is parsed in parallel.
    """
    source_cols = documents.drop("document").columns
    protected = with_columns_no_pushdown(
        documents, _text=protect_numbers(F.col("document"))
    )
    object_flags = are_objects(F.col("document"), "features", F.col("features")).alias(
        "is_object"
    )
    elements = F.posexplode(F.arrays_zip("features", object_flags)).alias(
        "feature_index", "element"
    )
    features = (
        parse_collections(protected.withColumn("document", F.col("_text")))
        .where("is_collection")
        .select(*source_cols, elements)
        .selectExpr(
            *source_cols,
            "feature_index",
            "element.features AS feature",
            "element.is_object",
        )
        .repartition(*source_cols, "feature_index")
    )
    schema = """id string, properties map<string,string>,
        geometry struct<type string, coordinates string, geometries string>"""
    members = F.col("_members")
    geometry = members["geometry"]
    properties = F.transform_values(
        members["properties"], lambda _, text: restore_numbers(text)
    )
    positions_json = F.coalesce(
        geometry["coordinates"], geometry["geometries"], F.lit("")
    )
    parsed = F.when(F.col("is_object"), F.from_json("feature", schema))
    return with_columns_no_pushdown(features, _members=parsed).select(
        *source_cols,
        "feature_index",
        restore_numbers(F.col("feature")).alias("feature"),
        restore_numbers(members["id"]).alias("feature_id"),
        properties.alias("properties"),
        geometry["type"].alias("geometry_type"),
        F.when(geometry.isNotNull(), position_count(positions_json)).alias(
            "position_count"
        ),
        geometry["coordinates"].alias("coordinates"),
    )


def geometry_text(feature: Column) -> Column:
    """Return a feature's geometry object as a JSON string, or null if it has none."""
    geometry = F.from_json(feature, "geometry string")["geometry"]
    return let(geometry, lambda text: F.when(text.startswith("{"), text))


def with_typed_properties(features: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed column for each property in ``types``, null where the JSON type differs."""
    # Any JSON value parses as a string, so read strings as variants to check their actual type.
    fields = [
        f"`{name}` {'variant' if dtype == 'string' else dtype}"
        for name, dtype in types.items()
    ]
    members = F.from_json("feature", f"properties struct<{', '.join(fields)}>")

    def extract_property(name: str) -> Column:
        value = F.col("_typed")[name]
        if types[name] == "string":
            return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        return value

    parsed = with_columns_no_pushdown(features, _typed=members["properties"])
    return parsed.withColumns({name: extract_property(name) for name in types}).drop(
        "_typed"
    )
