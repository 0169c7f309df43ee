"""Validation, measurement and spatial join jobs for zone geometries.

Coordinates are treated as planar, except in ``nearest_depot``, which uses great-circle distance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.geometry import AREA_TYPES, LINE_TYPES, parse_coordinates
from reelkin.functions.numbers import array_sum
from reelkin.functions.planar import bounding_box, is_closed, path_length, polygon_area
from reelkin.operators.coverage import compute_coverage
from reelkin.operators.globe import TIE, find_nearest_sites
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import with_columns_no_pushdown, repartition_across_cores
from reelkin.operators.pairs import expand_class_pairs
from reelkin.operators.spatial import find_covering_areas, find_intersecting_areas
from reelkin.sources.geojson import with_geometry
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize


def zone_validation(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Report each zone's first GeoJSON violation as ``problem`` and detect duplicate geometries."""
    zones = load(spark, data, "zones")
    geometry_type = F.col("geometry_type")
    paths = F.flatten("parts")
    is_polygon = geometry_type.isin(*AREA_TYPES)
    min_positions = (
        F.when(is_polygon, 4).when(geometry_type.isin(*LINE_TYPES), 2).otherwise(1)
    )

    def is_out_of_range(position: Column) -> Column:
        return (F.abs(position[0]) > 180) | (F.abs(position[1]) > 90)

    problem = (
        F.when(F.col("geo_json").isNull(), "missing")
        .when(geometry_type.isNull(), "unreadable")
        .when(is_polygon & F.exists(paths, lambda ring: ~is_closed(ring)), "open_ring")
        .when(F.exists(paths, lambda path: F.size(path) < min_positions), "too_short")
        .when(F.exists(F.flatten(paths), is_out_of_range), "out_of_range")
        .otherwise("none")
    )
    # Serialize the parsed coordinates and normalize negative zero so equal geometries hash the same.
    canonical_json = F.regexp_replace(F.to_json("parts"), r"-(?=0\.0[,\]])", "")
    shape_key = _fingerprint(F.concat(geometry_type, canonical_json))
    validated = materialize(
        _with_parts(zones).select("id", problem.alias("problem"), shape_key)
    )

    invalid_zones = validated.where(F.col("problem") != "none").select("id", "problem")
    Output(spark, out, strict).quarantine("zones", zones.join(invalid_zones, "id"))
    first_ids = validated.groupBy("shape").agg(F.min("id").alias("first_id"))
    return lookup_join(validated, first_ids, "shape", "left").drop("shape")


def zone_measures(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each parseable zone's bounding box, area and length, treating rings as closed."""
    geometry_type = F.col("geometry_type")
    paths = F.flatten("parts")
    is_polygon = geometry_type.isin(*AREA_TYPES)
    area = F.when(is_polygon, array_sum(F.col("parts"), polygon_area))
    length = F.when(
        is_polygon | geometry_type.isin(*LINE_TYPES),
        array_sum(paths, lambda path: path_length(path, is_polygon)),
    )
    zones = _with_parts(load(spark, data, "zones")).where(geometry_type.isNotNull())
    return with_columns_no_pushdown(zones, box=bounding_box(F.flatten(paths))).select(
        "id",
        "box.*",
        F.zeroifnull(area).alias("area"),
        F.zeroifnull(length).alias("length"),
    )


def points_in_zones(spark: SparkSession, data: Data) -> DataFrame:
    """Left join each point to all polygon zones that cover it; unmatched points keep one row."""
    zones = _with_shape_key(load(spark, data, "zones"), "name", "Point", *AREA_TYPES)
    is_point = F.col("geometry_type") == "Point"
    position = F.col("parts")[0][0][0]
    distinct_points = _distinct_shapes(zones.where(is_point)).select(
        F.col("shape").alias("point"), position[0].alias("x"), position[1].alias("y")
    )
    covering_pairs = find_covering_areas(
        distinct_points, _distinct_shapes(zones.where(~is_point))
    )

    polygons = zones.where(~is_point).select("shape", "id", "name")
    covering_pairs = tiled_join(
        covering_pairs, polygons.toDF("shape", "zone_id", "zone_name"), "shape"
    )
    matches = distinct_points.select("point").join(
        covering_pairs.drop("shape"), "point", "left"
    )
    points = zones.where(is_point).select("shape", "id").toDF("point", "point_id")
    return tiled_join(points, matches, "point").drop("point")


def zone_overlaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find all pairs of polygon zones that overlap or touch."""
    zones = _with_shape_key(load(spark, data, "zones"), "kind", *AREA_TYPES)
    intersecting_pairs = find_intersecting_areas(materialize(_distinct_shapes(zones)))
    return expand_class_pairs(
        intersecting_pairs, zones.select("shape", "id", "kind"), "shape", "id"
    ).select(
        F.col("a.id").alias("zone_a"),
        F.col("b.id").alias("zone_b"),
        F.coalesce(F.col("a.kind") == F.col("b.kind"), F.lit(False)).alias("same_kind"),
    )


def nearest_depot(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each stop to its nearest depot, with the great-circle distance in metres.

    Depots within a millimetre of the minimum distance are tied; ties are broken by lowest id.
    """
    zones = load(spark, data, "zones").where(F.col("kind").isin("stop", "depot"))
    points = with_geometry(zones.select("id", "name", "kind", "geo_json"))
    lon = F.col("position")[0]
    lat = F.col("position")[1]
    valid_points = materialize(
        with_columns_no_pushdown(
            points.where(F.col("geometry_type") == "Point"),
            position=_geometry_parts()[0][0][0],
        )
        .where((F.abs(lon) <= 180) & (F.abs(lat) <= 90))
        .select("id", "name", "kind", lon.alias("lon"), lat.alias("lat"))
    )
    stops = valid_points.where(F.col("kind") == "stop").selectExpr(
        "id AS stop_id", "lon", "lat"
    )
    depots = valid_points.where(F.col("kind") == "depot").withColumnRenamed(
        "id", "site"
    )
    nearest_depots = lookup_join(
        find_nearest_sites(stops, depots), depots.select("site", "name"), "site"
    )
    return lookup_join(stops, nearest_depots, ["lon", "lat"], "left").select(
        "stop_id",
        F.col("site").alias("depot_id"),
        F.col("name").alias("depot_name"),
        F.when(F.col("distance") < TIE, 0.0)
        .otherwise(F.col("distance"))
        .alias("distance_m"),
    )


def district_coverage(
    spark: SparkSession, data: Data, tolerance: float = 0.009
) -> DataFrame:
    """Compute the union area and overlap area of the zones for each district and kind.

    The error in each area is at most ``tolerance`` times the union area.
    """
    zones = load(spark, data, "zones").withColumn("group", F.struct("district", "kind"))
    zones = _with_shape_key(zones, "group", *AREA_TYPES)
    distinct_shapes = zones.groupBy(zones.drop("id").columns).agg(
        F.count("*").alias("copies")
    )
    polygons = repartition_across_cores(distinct_shapes).select(
        "group", "shape", "copies", _geometry_parts().alias("parts")
    )
    zone_counts = zones.groupBy("group").agg(F.count("*").alias("zone_count"))
    return zone_counts.join(
        compute_coverage(polygons, tolerance), "group", "left"
    ).select(
        "group.*",
        "zone_count",
        F.zeroifnull("covered").alias("covered_area"),
        F.zeroifnull(F.least("overlap", "covered")).alias("overlap_area"),
    )


def _geometry_parts() -> Column:
    return parse_coordinates(F.col("geometry_type"), F.col("coordinates"))


def _with_parts(zones: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        with_geometry(zones.select("id", "geo_json")), parts=_geometry_parts()
    )


def _fingerprint(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("shape")


def _with_shape_key(
    zones: DataFrame, extra_column: str, *geometry_types: str
) -> DataFrame:
    """Filter zones by geometry type and add a ``shape`` hash key shared by duplicate geometries."""
    parsed = with_geometry(zones.select("id", extra_column, "geo_json")).drop(
        "geo_json"
    )
    filtered = parsed.where(F.col("geometry_type").isin(*geometry_types))
    return materialize(filtered.select("*", _fingerprint(F.col("coordinates"))))


def _distinct_shapes(zones: DataFrame) -> DataFrame:
    """Deduplicate shapes to avoid redundant spatial tests, and parse coordinates into ``parts``."""
    distinct_shapes = zones.select("shape", "geometry_type", "coordinates").distinct()
    return with_columns_no_pushdown(
        repartition_across_cores(distinct_shapes), parts=_geometry_parts()
    ).select("shape", "parts")
