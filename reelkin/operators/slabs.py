"""Bounds on the area covered by a tile's trapezoids, computed by sweeping horizontal slabs.

No trapezoid begins or ends inside a slab. If no sides cross either, the covered width at mid-height
gives the slab's exact area, so only slabs with crossings are subdivided.
"""

import numpy as np

# Subdivisions per slab and the maximum refinement depth, which is limited by double precision.
SPLIT, LEVELS = 4, 26
_SPANS_PER_BATCH = 500_000
# Weight of the tile boundary, so that a depth also encodes whether the position is inside the tile.
_INSIDE = 1 << 32


def sweep_coverage_bounds(
    trapezoids: np.ndarray, weights: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return lower and upper bounds on the unit square's area covered at least once and twice.

    ``trapezoids`` has one row per trapezoid, with its multiplicity in ``weights``. Each pair of
    bounds differs by at most ``tolerance`` times the covered area.
    """
    y_coords = np.unique(trapezoids[:, :2])
    slabs = np.column_stack([y_coords[:-1], y_coords[1:]])
    converged_total = np.zeros(4)
    for _ in range(LEVELS):
        batches = np.array_split(
            slabs, len(slabs) * len(trapezoids) // _SPANS_PER_BATCH + 1
        )
        bounds = np.vstack(
            [_slab_bounds(trapezoids, weights, *batch.T) for batch in batches]
        )
        total = converged_total + bounds.sum(axis=0)
        needs_split = _exceeds_tolerance(bounds, tolerance)
        if not needs_split.any() or not _exceeds_tolerance(total, tolerance):
            break
        converged_total += bounds[~needs_split].sum(axis=0)
        split_points = np.linspace(*slabs[needs_split].T, SPLIT + 1)
        slabs = np.column_stack([split_points[:-1].ravel(), split_points[1:].ravel()])
    return total


def _exceeds_tolerance(bounds: np.ndarray, tolerance: float) -> np.ndarray:
    return (bounds[..., 1::2] - bounds[..., ::2]).max(axis=-1) > tolerance * bounds[
        ..., 0
    ]


def _slab_bounds(
    trapezoids: np.ndarray, weights: np.ndarray, min_y: np.ndarray, max_y: np.ndarray
) -> np.ndarray:
    """Return each slab's lower and upper bounds on the area covered at least once and twice."""
    trapezoid_idx, slab_idx = np.nonzero(
        (trapezoids[:, [0]] <= min_y) & (max_y <= trapezoids[:, [1]])
    )
    slab_order = np.argsort(slab_idx, kind="stable")
    trapezoid_idx, slab_idx = trapezoid_idx[slab_order], slab_idx[slab_order]
    position = 1 + np.arange(len(slab_idx)) - np.searchsorted(slab_idx, slab_idx)

    def to_slab_rows(boundary: tuple, sides: np.ndarray) -> np.ndarray:
        """Build one row of (left, right) values per slab: the tile boundary, then each trapezoid."""
        rows = np.zeros((len(min_y), position.max(initial=0) + 1, 2), sides.dtype)
        rows[:, 0], rows[slab_idx, position] = boundary, sides
        return rows

    bottom, top = trapezoids[trapezoid_idx, :2].T
    start = trapezoids[trapezoid_idx, 2::2]
    end = trapezoids[trapezoid_idx, 3::2]
    bottom_x, top_x = (
        to_slab_rows(
            (0, 1),
            start + (end - start) * ((y[slab_idx] - bottom) / (top - bottom))[:, None],
        )
        for y in (min_y, max_y)
    )
    depth_deltas = to_slab_rows(
        (_INSIDE, -_INSIDE), weights[trapezoid_idx, None] * np.array([1, -1])
    )

    # Inscribed and bounding rectangles give tight bounds when many trapezoids overlap.
    min_x = np.minimum(bottom_x, top_x)
    max_x = np.maximum(bottom_x, top_x)
    inner, _ = _covered_widths(
        np.dstack([max_x[..., 0], np.maximum(max_x[..., 0], min_x[..., 1])]),
        depth_deltas,
    )
    outer, _ = _covered_widths(np.dstack([min_x[..., 0], max_x[..., 1]]), depth_deltas)

    # The error of the mid-height width is bounded by how far the sides deviate from their order there.
    middle, order = _covered_widths((bottom_x + top_x) / 2, depth_deltas)
    error = np.zeros((len(min_y), 1))
    for base_x in (bottom_x, top_x):
        xs = np.take_along_axis(base_x.reshape(order.shape), order, axis=1)
        error += (np.maximum.accumulate(xs, axis=1) - xs).sum(axis=1, keepdims=True) / 2
    error[error < order.shape[1] * np.finfo(float).eps] = 0

    widths = np.dstack(
        [np.maximum(inner, middle - error), np.minimum(outer, middle + error)]
    )
    return widths.reshape(-1, 4) * (max_y - min_y)[:, None]


def _covered_widths(
    sides: np.ndarray, depth_deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slab's widths covered at least once and twice, and the sort order of its sides."""
    xs = sides.reshape(len(sides), -1)
    order = np.argsort(xs, axis=1)
    gaps = np.diff(np.take_along_axis(xs, order, axis=1))
    depths = np.take_along_axis(depth_deltas.reshape(xs.shape), order, axis=1).cumsum(
        axis=1
    )[:, :-1]
    return (
        np.column_stack([(gaps * (depths >= _INSIDE + n)).sum(axis=1) for n in (1, 2)]),
        order,
    )
