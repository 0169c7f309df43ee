"""GeoJSON export and import jobs for the zones table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.geometry import to_geojson, parse_coordinates
from reelkin.functions.text import ID_PATTERN, fully_matches
from reelkin.operators.layout import repartition_across_cores
from reelkin.operators.ranking import assign_chunks
from reelkin.sources.geojson import (
    collection_document,
    geometry_text,
    invalid_documents,
    parse_collections,
    read_export,
    read_features,
    to_features,
    with_geometry,
    with_typed_properties,
    write_geojson,
)
from reelkin.sources.layouts import ZONE_PROPERTIES
from reelkin.sources.tables import Data, load, load_raw_table
from reelkin.storage.output import Output, format_preview, raise_if_rejected
from reelkin.storage.scratch import materialize, materialize_with_metrics


def geometry_to_geojson(
    spark: SparkSession, data: Data, strict: bool = False
) -> DataFrame:
    """Parse each zone's WKT or GeoJSON text into a GeoJSON geometry and numeric coordinates."""
    zones = with_geometry(load(spark, data, "zones").select("id", "geo_json"))
    if strict:
        raise_if_rejected(
            "zones", zones.where(_has_invalid_geometry()).select("id", "geo_json")
        )
    geometry_columns = F.col("geometry_type"), F.col("coordinates")
    status = F.when(F.col("geo_json").isNull(), "missing").when(
        _has_invalid_geometry(), "unreadable"
    )
    return zones.select(
        "id",
        status.otherwise("ok").alias("status"),
        "geometry_type",
        parse_coordinates(*geometry_columns).alias("coordinates"),
        to_geojson(*geometry_columns).alias("geometry"),
    )


def rows_to_features(spark: SparkSession, data: Data) -> DataFrame:
    """Convert each zone to a GeoJSON Feature, with its attribute columns as properties."""
    return to_features(load(spark, data, "zones")).select(
        "id", "geometry_type", "feature"
    )


def feature_collection(
    spark: SparkSession, data: Data, per_document: int = 100
) -> DataFrame:
    """Group each district's zones, ordered by id, into FeatureCollections of bounded size."""
    zones = load(spark, data, "zones")
    # Sort only the keys, so geometries are shuffled once, to their target document.
    chunks = assign_chunks(
        zones.select("id", "district"), ["id"], ["district"], per_document
    )
    return (
        to_features(zones)
        .join(
            chunks.select("id", "district", F.col("run").cast("int").alias("shard")),
            "id",
        )
        .groupBy("district", "shard")
        .agg(
            F.count("*").cast("int").alias("feature_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            collection_document(),
        )
    )


def export_zones(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    refresh: bool = False,
    strict: bool = False,
    bytes_per_file: int | None = None,
) -> DataFrame:
    """Export the zones as GeoJSON files and return one ``document`` row per file.

    An existing complete export is reused unless ``refresh`` is set. Unparseable geometries are
    exported as null, and their raw text is quarantined.
    """
    path = _ensure_export(data, Output(spark, out, strict), refresh, bytes_per_file)
    return spark.read.text(path, wholetext=True).toDF("document")


def zones_roundtrip(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    refresh: bool = False,
    strict: bool = False,
    bytes_per_file: int | None = None,
) -> DataFrame:
    """Export the zones as GeoJSON files, read them back, and report a feature count and preview.

    All columns other than the id and geometry are restored with their original types.
    """
    output = Output(spark, out, strict)
    path = _ensure_export(data, output, refresh, bytes_per_file)
    reloaded, metrics = materialize_with_metrics(
        read_export(spark, path), features=F.count("*")
    )
    report_lines = [
        f"Features loaded: {metrics['features']}",
        *format_preview("zones", reloaded),
    ]
    output.report("zones_roundtrip", report_lines)
    return reloaded


def delivered_feature_count(spark: SparkSession, data: Data) -> DataFrame:
    """Count the features in the valid incoming GeoJSON files."""
    collections = parse_collections(
        repartition_across_cores(load(spark, data, "zone_files"))
    ).where("is_collection")
    return collections.agg(
        F.zeroifnull(F.sum(F.array_size("features"))).alias("feature_count")
    )


def zones_import_merge(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert incoming GeoJSON features into the zones table.

    The last feature for each id replaces the entire row. The target is the table in ``out`` if
    one exists, and the job is safe to interrupt or rerun.
    """
    output = Output(spark, out, strict)
    documents = repartition_across_cores(load(spark, data, "zone_files"))
    output.quarantine("zone_files", invalid_documents(documents))
    order_columns = ["file_no", "feature_index"]
    features = materialize(
        read_features(documents).select(*order_columns, "feature", "feature_id")
    )
    has_valid_id = F.coalesce(
        fully_matches(F.col("feature_id"), ID_PATTERN), F.lit(False)
    )
    output.quarantine(
        "features", features.where(~has_valid_id).select(*order_columns, "feature")
    )

    record = F.struct(*ZONE_PROPERTIES, "geo_json")
    incoming = (
        with_typed_properties(features.where(has_valid_id), ZONE_PROPERTIES)
        .withColumn("geo_json", geometry_text(F.col("feature")))
        .groupBy(F.col("feature_id").try_cast("bigint").alias("id"))
        .agg(
            F.max_by(record, F.struct(*order_columns)).alias("new"),
            F.max("file_no").alias("source_file_no"),
        )
    )
    table = output.table("zones")
    existing = table.read() if table.latest() else load(spark, data, "zones")

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
    )
    merged = (
        existing.select("id", record.alias("old"))
        .join(incoming, "id", "full")
        .withColumn("zone", F.coalesce(new, old))
        .select("id", "zone.*", "source_file_no", change_type.alias("change"))
    )
    return table.publish(merged)


def _ensure_export(
    data: Data, output: Output, refresh: bool, bytes_per_file: int | None
) -> str:
    """Return the path of a complete export, writing it first if missing or ``refresh`` is set."""
    export = output.table("zones_geojson")
    if refresh or not export.latest():
        zones = load_raw_table(output.spark, data, "zones")
        invalid_geometry = F.when(_has_invalid_geometry(), F.col("geo_json")).alias(
            "unreadable"
        )
        features = materialize(
            to_features(zones).select("id", "feature", invalid_geometry)
        )
        invalid_count = output.quarantine(
            "geometries", features.select("id", "unreadable").dropna()
        )
        output.report(
            "export_zones", [f"Unreadable geometries exported as null: {invalid_count}"]
        )
        with export.new_version() as path:
            write_geojson(
                features, path, zones.drop("id", "geo_json").schema, bytes_per_file
            )
    return export.current_path()


def _has_invalid_geometry() -> Column:
    return F.col("geo_json").isNotNull() & F.col("geometry_type").isNull()
