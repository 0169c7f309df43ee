"""Check GeoJSON export, load and merge against Python's built-in JSON parser."""

import json
import re
from pathlib import Path

import pytest
from reelkin.plans.zone_exchange import (
    delivered_feature_count,
    export_zones,
    feature_collection,
    geometry_to_geojson,
    rows_to_features,
    zones_import_merge,
    zones_roundtrip,
)
from reelkin.sources.geojson import read_export
from reelkin.storage.output import BadInputError, Output
from tests import brute_force
from tests.support import rows_of, read_stored_rows, make_tables

PROPERTY_TYPES = {
    "name": str,
    "kind": str,
    "district": str,
    "population": int,
    "active": bool,
}


def read_sorted_zones(data_dir):
    return sorted(read_stored_rows(data_dir, "zones"), key=lambda zone: zone["id"])


def zone_to_feature(zone):
    geometry = brute_force.geometry(zone["geo_json"])
    return {
        "type": "Feature",
        "id": zone["id"],
        "properties": {name: zone[name] for name in PROPERTY_TYPES},
        "geometry": geometry and {"type": geometry[0], "coordinates": geometry[1]},
    }


def is_collection(document):
    parsed = brute_force.parse_strict_json(document)
    return isinstance(parsed, dict) and parsed.get("type") == "FeatureCollection"


def read_delivered_features(data_dir):
    """Yield (file number, index, parsed feature, feature with numbers kept as raw strings)."""
    for file in sorted(
        read_stored_rows(data_dir, "zone_files"), key=lambda file: file["file_no"]
    ):
        if is_collection(file["document"]):
            parsed = json.loads(file["document"]).get("features")
            raw = json.loads(file["document"], parse_int=str, parse_float=str).get(
                "features"
            )
            for index, pair in enumerate(
                zip(parsed, raw) if isinstance(parsed, list) else []
            ):
                yield file["file_no"], index, *(
                    f if isinstance(f, dict) else {} for f in pair
                )


def parse_optional_json(text):
    return text and json.loads(text)


def test_strict_conversion_rejects_unparseable_geometry_but_allows_null(spark):
    def make_zones(geometry_text):
        return make_tables(
            spark, zones=[(1, None, None, None, None, None, geometry_text)]
        )

    assert geometry_to_geojson(spark, make_zones(None), strict=True).count() == 1
    with pytest.raises(BadInputError, match="POINT EMPTY"):
        geometry_to_geojson(spark, make_zones("POINT EMPTY"), strict=True)


def test_roundtrip_preserves_extra_columns_and_types(spark, tmp_path, out):
    zones_df = make_tables(spark, zones=[(1, "a", None, None, 5, True, "POINT(1 2)")])[
        "zones"
    ].selectExpr(
        "* EXCEPT (kind)",
        "2.50BD AS `area km²`",
        "TIMESTAMP '2024-05-06 07:08:09.123456' AS surveyed",
        "array('x', NULL) AS tags",
    )
    zones_df.write.parquet(f"{tmp_path}/zones.parquet")
    expected_df = zones_df.drop("geo_json")
    for data in (str(tmp_path), {}):
        loaded_df = zones_roundtrip(spark, data, out).drop(
            "geometry_type", "position_count"
        )
        assert (
            loaded_df.dtypes == expected_df.dtypes
            and loaded_df.collect() == expected_df.collect()
        )


def test_committed_export_is_reused_and_partial_export_is_rebuilt(spark, out):
    uncommitted_dir = Path(out, "zones_geojson", "v000001")
    uncommitted_dir.mkdir(parents=True)
    # Simulate a file truncated by an interrupted write.
    (uncommitted_dir / "part-0.txt").write_text(
        '{"type":"FeatureCollection","features":[{"id":9'
    )
    data = make_tables(spark, zones=[(1, "a", None, None, None, None, "CIRCLE(1)")])

    assert rows_of(zones_roundtrip(spark, data, out), "id", "geometry_type") == [
        (1, None)
    ]
    assert rows_of(Output(spark, out).table("quarantine/geometries").read()) == [
        (1, "CIRCLE(1)")
    ]
    assert export_zones(spark, {}, out).count() == 1
    empty_export_df = export_zones(
        spark, make_tables(spark, zones=[]), out, refresh=True
    )
    assert json.loads(empty_export_df.first().document) == {
        "type": "FeatureCollection",
        "features": [],
    }


@pytest.mark.parametrize(
    "properties",
    [
        ["name", "population"],
        ["array(name, kind) AS tags", "struct(population, active) AS census"],
    ],
)
def test_read_export_avoids_repeated_file_scans(spark, out, properties):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    rows = [
        (n, "two\nlines", "stop", None, n, True, f"POINT({n}\n1)") for n in range(2_000)
    ]
    zones_df = make_tables(spark, zones=rows)["zones"].selectExpr(
        "id", "geo_json", *properties
    )
    export_zones(spark, {"zones": zones_df}, out)
    path = Output(spark, out).table("zones_geojson").current_path()
    export_bytes = sum(file.stat().st_size for file in Path(path).glob("part-*"))
    baseline_bytes = get_bytes_read()
    loaded_rows = rows_of(read_export(spark, path))
    assert get_bytes_read() - baseline_bytes < 2 * export_bytes
    assert loaded_rows == [
        (*row, "Point", 1) for row in rows_of(zones_df.drop("geo_json"))
    ]
