"""Planar geometry on arrays. A position is ``[x, y]`` and a path is an array of positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.numbers import array_sum


def bounding_box(positions: Column) -> Column:
    """Return the bounding box as a struct of ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    xs = F.transform(positions, lambda position: position[0])
    ys = F.transform(positions, lambda position: position[1])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two bounding boxes overlap or touch."""
    return (
        (a["min_x"] <= b["max_x"])
        & (b["min_x"] <= a["max_x"])
        & (a["min_y"] <= b["max_y"])
        & (b["min_y"] <= a["max_y"])
    )


def is_closed(path: Column) -> Column:
    """Check whether a path's first and last positions are equal."""
    first, last = path[0], F.element_at(path, -1)
    return (first[0] == last[0]) & (first[1] == last[1])


def path_edges(path: Column, closed: Column | bool = True) -> Column:
    """Return the edges between consecutive positions as ``(x1, y1, x2, y2)`` structs.

    The last edge returns to the start if ``closed`` is true, and has zero length otherwise.
    """

    def build_edge(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(path, index + 1), F.when(F.lit(closed), path[0]), start)
        return F.struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    return F.transform(path, build_edge)


def edge_bounding_box(edge: Column) -> Column:
    """Return the bounding box of an edge."""
    return F.struct(
        F.least(edge["x1"], edge["x2"]).alias("min_x"),
        F.least(edge["y1"], edge["y2"]).alias("min_y"),
        F.greatest(edge["x1"], edge["x2"]).alias("max_x"),
        F.greatest(edge["y1"], edge["y2"]).alias("max_y"),
    )


def cross_product(edge: Column, x: Column, y: Column) -> Column:
    """Return twice the signed area of the edge-point triangle, positive for points to the left."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    return dx * (y - edge["y1"]) - dy * (x - edge["x1"])


def edges_intersect(a: Column, b: Column) -> Column:
    """Check whether two edges cross or touch."""

    def straddles(line: Column, edge: Column) -> Column:
        cross1 = cross_product(line, edge["x1"], edge["y1"])
        cross2 = cross_product(line, edge["x2"], edge["y2"])
        return F.signum(cross1) * F.signum(cross2) <= 0

    return (
        boxes_intersect(edge_bounding_box(a), edge_bounding_box(b))
        & straddles(a, b)
        & straddles(b, a)
    )


def path_length(path: Column, closed: Column | bool) -> Column:
    """Compute the length of a path, including the closing edge if ``closed`` is true."""
    return array_sum(
        path_edges(path, closed),
        lambda e: F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"]),
    )


def ring_area(ring: Column) -> Column:
    """Compute a ring's area relative to its first vertex, to stay precise far from the origin."""
    return (
        F.abs(
            array_sum(
                path_edges(ring),
                lambda edge: cross_product(edge, ring[0][0], ring[0][1]),
            )
        )
        / 2
    )


def polygon_area(rings: Column) -> Column:
    """Compute the area of the exterior (first) ring minus the areas of its holes."""
    return array_sum(
        rings, lambda ring, i: F.when(i == 0, 1).otherwise(-1) * ring_area(ring)
    )
