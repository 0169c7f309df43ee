"""Test geometry validation, measures and spatial joins against plain Python references."""

import math
import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from reelkin.operators import coverage
from reelkin.operators.trapezoids import decompose_into_trapezoids
from reelkin.plans.zone_geometry import (
    district_coverage,
    nearest_depot,
    points_in_zones,
    zone_measures,
    zone_overlaps,
    zone_validation,
)
from tests import brute_force
from tests.support import rows_of, make_tables

POLYGON_TYPES = ("Polygon", "MultiPolygon")
LINE_TYPES = ("LineString", "MultiLineString")


def parse_geometries(zones, *geometry_types):
    parsed = {zone["id"]: brute_force.geometry(zone["geo_json"]) for zone in zones}
    return {
        zone_id: brute_force.normalize_coordinate_depth(*geometry)
        for zone_id, geometry in parsed.items()
        if geometry and geometry[0] in geometry_types
    }


def classify_geometry_problem(text):
    geometry = brute_force.geometry(text)
    if not geometry:
        return "missing" if text is None else "unreadable"
    kind, coordinates = geometry
    paths = [
        path
        for part in brute_force.normalize_coordinate_depth(*geometry)
        for path in part
    ]
    if kind in POLYGON_TYPES and any(path[0] != path[-1] for path in paths):
        return "open_ring"
    if min(map(len, paths)) < (
        4 if kind in POLYGON_TYPES else 2 if kind in LINE_TYPES else 1
    ):
        return "too_short"
    if any(abs(x) > 180 or abs(y) > 90 for x, y in brute_force.positions(coordinates)):
        return "out_of_range"
    return "none"


@pytest.fixture
def framed(spark):
    geometries = [
        "POLYGON((0 0,9 0,9 9,0 9,0 0),(2 2,7 2,7 7,2 7,2 2))",
        "POLYGON((4 4,5 4,5 5,4 4))",
        "POLYGON((9 9,12 9,12 12,9 9))",
        "POLYGON((8 11,10 13,8 13,8 11))",
        "POINT(1 1)",
        "POINT(3 3)",
    ]
    zones = [
        (i, f"z{i}", "a", None, None, None, wkt) for i, wkt in enumerate(geometries, 1)
    ]
    return make_tables(spark, zones=zones)


def test_overlaps_include_shared_vertices_but_not_holes_or_bbox_only_matches(
    spark, framed
):
    assert rows_of(zone_overlaps(spark, framed)) == [(1, 3, True)]


def test_point_in_polygon_hole_matches_no_zone(spark, framed):
    assert rows_of(points_in_zones(spark, framed)) == [(5, 1, "z1"), (6, None, None)]


def make_zones(spark, specs):
    """Build zones from (kind, district, geometry) tuples; return the tables and rows as dicts."""
    rows = [
        (i, f"z{i}", kind, district, None, None, wkt)
        for i, (kind, district, wkt) in enumerate(specs)
    ]
    tables = make_tables(spark, zones=rows)
    return tables, [dict(zip(tables["zones"].columns, row)) for row in rows]


def assert_nearest_depots(df, zones):
    def to_unit_vector(lon, lat):
        lon, lat = np.radians([lon, lat])
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    points = {
        key: parts[0][0][0] for key, parts in parse_geometries(zones, "Point").items()
    }
    vectors = {
        key: to_unit_vector(x, y)
        for key, (x, y) in points.items()
        if abs(x) <= 180 and abs(y) <= 90
    }
    stops, depots = (
        [zone for zone in zones if zone["kind"] == kind and zone["id"] in vectors]
        for kind in ("stop", "depot")
    )
    depot_vectors = np.array([vectors[depot["id"]] for depot in depots]).reshape(-1, 3)
    actual = {row.stop_id: row[1:] for row in df.collect()}
    assert actual.keys() == {stop["id"] for stop in stops}
    for key, (*depot, distance) in actual.items():
        angles = np.arctan2(
            np.linalg.norm(np.cross(depot_vectors, vectors[key]), axis=1),
            depot_vectors @ vectors[key],
        )
        distances_m = 6_371_008.8 * angles
        nearest = [
            (d["id"], d["name"], m)
            for d, m in zip(depots, distances_m)
            if m <= distances_m.min() + 1e-3
        ]
        *expected_depot, min_distance = min(nearest, default=(None, None, None))
        assert depot == expected_depot
        assert distance == (
            min_distance
            and pytest.approx(min_distance * (min_distance >= 1e-3), abs=1e-6)
        )


def test_nearest_depot_handles_poles_antimeridian_and_dense_clusters(spark):
    rng = random.Random(2)
    points = [
        (179.9, 5),
        (-179.9, 5),
        (180, 5),
        (-180, 5),
        (10, 90),
        (-170, 90),
        (0, 89.9),
    ]
    for spread in (60, 0.01, 1e-8):
        points += [
            (rng.uniform(-spread, spread), rng.uniform(0, spread)) for _ in range(60)
        ]
    specs = [
        (rng.choice(["stop", "depot"]), None, f"POINT({x:.15f} {y:.15f})")
        for x, y in points
    ]
    tables, zones = make_zones(
        spark, [*specs, ("stop", None, "POINT(140 -40)"), *specs[:9]]
    )
    assert_nearest_depots(nearest_depot(spark, tables), zones)


def test_nearest_depot_keeps_stops_when_no_valid_depot_exists(spark):
    tables, _ = make_zones(
        spark, [("stop", None, "POINT(1 2)"), ("depot", None, "POINT(200 2)")]
    )
    assert rows_of(nearest_depot(spark, tables)) == [(0, None, None, None)]


def compute_scanline_areas(geometries, num_lines=1500):
    """Estimate the union area and the area covered by two or more geometries using scanlines."""
    ys = np.unique(
        [y for geometry in geometries for _, y in brute_force.positions(geometry)]
    )
    steps = np.linspace(0, len(ys) - 1, (len(ys) - 1) * (num_lines // len(ys) + 2) + 1)
    bounds = np.interp(steps, range(len(ys)), ys)
    midpoints = (bounds[:-1] + bounds[1:]) / 2
    crossings = defaultdict(list)
    for zone, geometry in enumerate(geometries):
        for part, polygon in enumerate(geometry):
            for ring, path in enumerate(polygon):
                for (x1, y1), (x2, y2) in brute_force.ring_edges(path):
                    for line in range(*np.searchsorted(midpoints, sorted((y1, y2)))):
                        x = x1 + (midpoints[line] - y1) / (y2 - y1) * (x2 - x1)
                        crossings[line].append((x, zone, part, ring))

    totals = np.zeros(2)
    for line, events in crossings.items():
        events, active_rings = sorted(events), set()
        for (x, *ring), (next_x, *_) in zip(events, events[1:]):
            active_rings ^= {tuple(ring)}
            parts = {r[:2] for r in active_rings if not r[2]} - {
                r[:2] for r in active_rings if r[2]
            }
            depth = len({zone for zone, _ in parts})
            height = bounds[line + 1] - bounds[line]
            totals[:depth] += (next_x - x) * height
    return totals


def assert_coverage(df, zones):
    groups = defaultdict(list)
    geometries = parse_geometries(zones, *POLYGON_TYPES)
    for zone in zones:
        if zone["id"] in geometries:
            groups[zone["district"], zone["kind"]].append(geometries[zone["id"]])
    actual = {row[:2]: row[2:] for row in df.collect()}
    assert actual.keys() == groups.keys()
    for group, (count, covered, overlap) in actual.items():
        expected = compute_scanline_areas(groups[group])
        assert count == len(groups[group]) and 0 <= overlap <= covered
        assert (covered, overlap) == pytest.approx(
            expected, abs=1e-10 + 0.01 * expected[0]
        )


@pytest.mark.parametrize("seed", range(10))
def test_trapezoid_decomposition_preserves_area_of_self_intersecting_polygons(seed):
    geometry = np.random.default_rng(seed).integers(0, 9, size=(2, 3, 5, 2)).tolist()
    bottom, top, *sides = decompose_into_trapezoids(geometry).T
    widths = sides[2] + sides[3] - sides[0] - sides[1]
    assert ((top - bottom) * widths / 2).sum() == pytest.approx(
        compute_scanline_areas([geometry])[0], abs=1e-3
    )


def test_coverage_handles_adjacent_sliver_tiny_and_near_duplicate_polygons(spark):
    def square(x, y, side):
        return f"POLYGON(({x} {y},{x + side} {y},{x + side} {y + side},{x} {y + side}))"

    districts = {
        "neighbours": ["POLYGON((0 0,7 3,0 3))", "POLYGON((0 0,7 0,7 3))"],
        "slivers": ["POLYGON((0 0,9 9,9 9.001))", "POLYGON((0 9,9 0,9 0.002))"],
        "specks": [
            square(-170, -80, 0.001),
            square(170, 80, 0.001),
            square(170.0005, 80, 0.001),
        ],
        "near copies": [
            square(5, 5, 1),
            *(square(i / 1000, i / 3000, 1) for i in range(1, 30)),
        ],
        "copies": [square(0, 0, 2)] * 3,
        None: ["POLYGON((0 0,1 1,2 2))"],
    }
    tables, zones = make_zones(
        spark, [("park", name, wkt) for name in districts for wkt in districts[name]]
    )
    assert_coverage(district_coverage(spark, tables), zones)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_tiles_are_split_only_above_the_sweep_limit(spark, monkeypatch, is_crowded):
    monkeypatch.setattr(coverage, "_split", Mock(wraps=coverage._split))
    if is_crowded:
        monkeypatch.setattr(coverage, "PIECES_PER_SWEEP", 30)
    rings = np.random.default_rng(0).random((25, 4, 2)).round(4)
    geometries = [
        "POLYGON((" + ",".join(f"{x} {y}" for x, y in ring) + "))" for ring in rings
    ]
    tables, zones = make_zones(spark, [("park", "tangle", wkt) for wkt in geometries])
    assert_coverage(district_coverage(spark, tables), zones)
    assert coverage._split.called == is_crowded
