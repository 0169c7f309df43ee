"""Decompose areas into non-overlapping trapezoids with horizontal bases, for easy clipping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.storage.shipping import ship_library

# The y-coordinates of the two bases, then the x-coordinates of the four corners.
CORNERS = ("bottom", "top", "left_bottom", "left_top", "right_bottom", "right_top")
_SLABS_PER_BATCH = 256


def explode_trapezoids(areas: DataFrame) -> DataFrame:
    """Explode ``parts``, an array of polygons, into one row of ``CORNERS`` per trapezoid.

    A polygon's first ring is its exterior and the rest are holes. Rings use the even-odd rule.
    """
    other_cols = areas.drop("parts").columns

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trapezoids = [
                decompose_into_trapezoids(parts.as_py()) for parts in batch["parts"]
            ]
            parent_rows = batch.select(other_cols).take(
                np.repeat(range(len(batch)), list(map(len, trapezoids)))
            )
            corners = np.ascontiguousarray(np.vstack(trapezoids).T)
            yield pa.record_batch(
                [*parent_rows.columns, *corners], names=[*other_cols, *CORNERS]
            )

    ship_library(areas.sparkSession)
    corners_ddl = ", ".join(f"{name} double" for name in CORNERS)
    return areas.mapInArrow(
        decompose_batches, f"{areas.select(other_cols).schema.toDDL()}, {corners_ddl}"
    )


def decompose_into_trapezoids(polygons: list) -> np.ndarray:
    """Return one row of ``CORNERS`` per trapezoid by sweeping the slabs between vertex y-values."""
    edges = _Edges(polygons)
    vertex_ys = np.unique([edges.low, edges.high])
    trapezoids = [np.zeros((0, len(CORNERS)))]
    for start in range(0, len(vertex_ys) - 1, _SLABS_PER_BATCH):
        slab_ys, slab, edge = edges.in_slabs(
            vertex_ys[start : start + _SLABS_PER_BATCH + 1]
        )
        boundaries = edges.borders(slab, edge)
        slab, left, right = (
            slab[boundaries[::2]],
            edge[boundaries[::2]],
            edge[boundaries[1::2]],
        )

        # Merge pieces bounded by the same two edges in consecutive slabs into one trapezoid.
        order = np.lexsort((slab, right, left))
        slab, left, right = slab[order], left[order], right[order]
        is_first = np.ones(len(slab), bool)
        is_first[1:] = (
            (np.diff(slab) != 1) | (np.diff(left) != 0) | (np.diff(right) != 0)
        )
        base_ys = slab_ys[slab[is_first]], slab_ys[slab[np.roll(is_first, -1)] + 1]
        corner_xs = [
            edges.x_at(side[is_first], y) for side in (left, right) for y in base_ys
        ]
        trapezoids.append(np.column_stack([*base_ys, *corner_xs]))
    return np.vstack(trapezoids)


class _Edges:
    """The non-horizontal edges of an area, each oriented upwards."""

    def __init__(self, polygons: list) -> None:
        rings = [np.array(ring, float) for polygon in polygons for ring in polygon]
        ring_keys = [
            (i, ring_idx)
            for i, polygon in enumerate(polygons)
            for ring_idx in range(len(polygon))
        ]
        segments = np.vstack(
            [np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in rings]
        )
        segments = np.where(
            segments[:, [1]] > segments[:, [3]], np.roll(segments, 2, axis=1), segments
        )
        non_horizontal = segments[:, 1] < segments[:, 3]
        self.low_x, self.low, self.high_x, self.high = segments[non_horizontal].T
        self.ring = np.repeat(range(len(rings)), list(map(len, rings)))[non_horizontal]
        self.polygon, ring_idx = np.array(ring_keys)[self.ring].T
        self.is_hole = ring_idx > 0

    def x_at(self, edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Interpolate the x-coordinate of each edge at the given ``y``."""
        fraction = (y - self.low[edge]) / (self.high[edge] - self.low[edge])
        return self.low_x[edge] + fraction * (self.high_x[edge] - self.low_x[edge])

    def in_slabs(
        self, slab_ys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split slabs at edge intersections and list each slab's edges from left to right."""
        tolerance = 1e-13 * np.abs([self.low_x, self.high_x]).max()
        while True:
            spans_slab = (self.low <= slab_ys[:-1, None]) & (
                slab_ys[1:, None] <= self.high
            )
            slab, edge = np.nonzero(spans_slab)
            bottom_x = self.x_at(edge, slab_ys[slab])
            top_x = self.x_at(edge, slab_ys[slab + 1])
            order = np.lexsort((bottom_x + top_x, slab))
            slab, edge = slab[order], edge[order]

            bottom_dx = np.diff(bottom_x[order])
            top_dx = np.diff(top_x[order])
            crossings = np.flatnonzero(
                (np.diff(slab) == 0) & (np.minimum(bottom_dx, top_dx) < -tolerance)
            )
            fraction = bottom_dx[crossings] / (bottom_dx[crossings] - top_dx[crossings])
            refined_ys = np.union1d(
                slab_ys,
                slab_ys[slab[crossings]] + fraction * np.diff(slab_ys)[slab[crossings]],
            )
            if len(refined_ys) == len(slab_ys):
                return slab_ys, slab, edge
            slab_ys = refined_ys

    def borders(self, slab: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Return the indices in the ``in_slabs`` edge list where the interior starts or ends."""
        delta = np.zeros(len(edge), np.int64)
        delta[np.lexsort((self.ring[edge], slab))] = 1 - 2 * (np.arange(len(edge)) % 2)
        # Holes count double, so a depth of 1 means inside the exterior ring and outside all holes.
        polygon_order = np.lexsort((self.polygon[edge], slab))
        depth = np.cumsum((delta * (1 + self.is_hole[edge]))[polygon_order])
        delta[polygon_order] = np.diff((depth == 1).astype(np.int64), prepend=0)
        return np.flatnonzero(np.diff(np.cumsum(delta) > 0, prepend=False))
