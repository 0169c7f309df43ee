"""Brute-force, pure Python reference implementations for results not covered by SQL queries."""

import json
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

COORDINATE_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def parse_graph(lines: list[str]) -> dict[int, list[int]]:
    """Return each vertex's adjacency list, skipping malformed lines."""
    graph = {}
    for tokens in (re.findall(r"\S+", line, re.ASCII) for line in lines):
        if tokens and all(re.fullmatch("[0-9]{1,18}", token) for token in tokens):
            source, *neighbours = map(int, tokens)
            graph.setdefault(source, []).extend(neighbours)
            for vertex in neighbours:
                graph.setdefault(vertex, [])
    return graph


def to_undirected(graph: dict) -> dict[int, set[int]]:
    undirected = {
        vertex: set(neighbours) - {vertex} for vertex, neighbours in graph.items()
    }
    for vertex, neighbours in graph.items():
        for neighbour in set(neighbours) - {vertex}:
            undirected[neighbour].add(vertex)
    return undirected


def compute_distances(
    graph: dict, source: int, max_depth: float = 10
) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph.get(vertex, ()):
            if neighbour not in distances and distances[vertex] < max_depth:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def compute_core_numbers(graph: dict) -> dict[int, int]:
    remaining = {vertex: set(neighbours) for vertex, neighbours in graph.items()}
    core_numbers = {}
    k = 0
    while remaining:
        vertex = min(remaining, key=lambda v: len(remaining[v]))
        k = core_numbers[vertex] = max(k, len(remaining[vertex]))
        for neighbour in remaining.pop(vertex):
            remaining[neighbour].remove(vertex)
    return core_numbers


def compute_betweenness(graph: dict) -> dict[int, float]:
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        depth, path_counts, dependency = (
            compute_distances(graph, source),
            Counter({source: 1}),
            defaultdict(float),
        )
        parents = {
            v: [u for u in graph[v] if depth.get(u) == depth[v] - 1] for v in depth
        }
        for vertex in depth:
            path_counts[vertex] += sum(
                path_counts[parent] for parent in parents[vertex]
            )
        for vertex in list(depth)[:0:-1]:
            centrality[vertex] += dependency[vertex]
            for parent in parents[vertex]:
                dependency[parent] += (
                    path_counts[parent] / path_counts[vertex] * (1 + dependency[vertex])
                )
    num_pairs = max(1, len(graph) * (len(graph) - 1))
    return {vertex: total / num_pairs for vertex, total in centrality.items()}


def parse_genres(text: str | None) -> set[str]:
    return set((text or "").split("|")) - {"", "(no genres listed)"}


def build_movie_sets(ratings: list[dict]) -> dict[int, set[int]]:
    movies_by_user = defaultdict(set)
    for row in ratings:
        if row["user_id"] is not None and row["movie_id"] is not None:
            movies_by_user[row["user_id"]].add(row["movie_id"])
    return movies_by_user


def parse_strict_json(text: str, **options) -> object:
    """Parse standard JSON, returning None if the text is invalid."""
    try:
        return json.loads(text, parse_constant=int, **options)
    except ValueError:
        return None


def geometry(text: str | None) -> tuple[str, list] | None:
    """Parse WKT or GeoJSON into ``(type, coordinates)``, returning None if it is malformed."""
    if text is None:
        return None
    parsed = parse_strict_json(text)
    if isinstance(parsed, dict):
        geom_type = parsed.get("type")
        coordinates = parsed.get("coordinates")
    else:
        geom_type, coordinates = _parse_wkt(text)
    if (
        isinstance(geom_type, str)
        and geom_type in COORDINATE_DEPTHS
        and _has_depth(coordinates, COORDINATE_DEPTHS[geom_type])
    ):
        return geom_type, coordinates
    return None


def normalize_coordinate_depth(geom_type: str, coordinates: list) -> list:
    for _ in range(4 - COORDINATE_DEPTHS[geom_type]):
        coordinates = [coordinates]
    return coordinates


def positions(coordinates: list) -> list[list]:
    if coordinates and not isinstance(coordinates[0], list):
        return [coordinates]
    return [position for part in coordinates for position in positions(part)]


def ring_edges(ring: list) -> list[tuple]:
    return list(zip(ring, ring[1:] + ring[:1]))


def ring_area(ring: list) -> float:
    return float(
        abs(sum(_cross_product((0, 0), a, b) for a, b in ring_edges(ring))) / 2
    )


def covers_point(polygons: list, point: list) -> bool:
    def is_inside_ring(ring):
        x, y = point
        spanning_edges = [
            (a, b) for a, b in ring_edges(ring) if (a[1] > y) != (b[1] > y)
        ]
        return (
            sum(
                x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
                for a, b in spanning_edges
            )
            % 2
        )

    return any(
        _segments_intersect(edge, (point, point)) for edge in _polygon_edges(polygons)
    ) or any(
        is_inside_ring(shell) and not any(map(is_inside_ring, holes))
        for shell, *holes in polygons
    )


def polygons_intersect(left: list, right: list) -> bool:
    right_bbox = _bounding_box(positions(right))
    candidate_edges = [
        edge
        for edge in _polygon_edges(left)
        if _boxes_intersect(_bounding_box(edge), right_bbox)
    ]
    return (
        any(
            _segments_intersect(a, b)
            for a in candidate_edges
            for b in _polygon_edges(right)
        )
        or any(covers_point(left, ring[-1]) for rings in right for ring in rings)
        or any(covers_point(right, ring[-1]) for rings in left for ring in rings)
    )


def find_intersecting_bbox_pairs(left: dict, right: dict) -> list[tuple]:
    """Return the key pairs whose geometries have intersecting bounding boxes."""
    boxes = [
        {key: _bounding_box(positions(c)) for key, c in side.items()}
        for side in (left, right)
    ]
    return [
        (a, b)
        for a in left
        for b in right
        if _boxes_intersect(boxes[0][a], boxes[1][b])
    ]


def _bounding_box(points) -> list[tuple]:
    return [(min(axis), max(axis)) for axis in zip(*points)]


def _boxes_intersect(a: list, b: list) -> bool:
    return all(p[0] <= q[1] and q[0] <= p[1] for p, q in zip(a, b))


def _polygon_edges(polygons: list) -> list[tuple]:
    return [edge for rings in polygons for ring in rings for edge in ring_edges(ring)]


def _cross_product(*points) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in points)
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _segments_intersect(a: tuple, b: tuple) -> bool:
    return (
        _boxes_intersect(_bounding_box(a), _bounding_box(b))
        and _cross_product(*a, b[0]) * _cross_product(*a, b[1]) <= 0
        and _cross_product(*b, a[0]) * _cross_product(*b, a[1]) <= 0
    )


def _has_depth(value: object, depth: int) -> bool:
    if depth == 0:
        return type(value) in (int, float) and math.isfinite(value)
    has_valid_length = isinstance(value, list) and (
        len(value) == 2 if depth == 1 else len(value) > 0
    )
    return has_valid_length and all(_has_depth(part, depth - 1) for part in value)


def _parse_wkt(text: str) -> tuple[str | None, list | None]:
    keyword, *tokens = re.findall(r"[(),]|[^\s(),]+", text, re.ASCII) or [""]
    geom_type = {name.lower(): name for name in COORDINATE_DEPTHS}.get(keyword.lower())

    def parse_element() -> list:
        if tokens[0] != "(":
            numbers = []
            while NUMBER.fullmatch(tokens[0]):
                numbers.append(float(tokens.pop(0)))
            return numbers
        parts = []
        while (token := tokens.pop(0)) != ")":
            if token != ("," if parts else "("):
                raise IndexError(token)
            parts.append(parse_element())
        return parts

    try:
        coordinates = parse_element()
    except IndexError:
        return None, None
    if geom_type == "MultiPoint":
        coordinates = [
            part[0] if isinstance(part, list) and len(part) == 1 else part
            for part in coordinates
        ]
    if geom_type == "Point":
        coordinates = coordinates[0] if len(coordinates) == 1 else None
    return (None, None) if tokens else (geom_type, coordinates)
