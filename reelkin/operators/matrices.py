"""Embeddings as NumPy matrices: conversion, sampling, norms and clustering."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K_MEANS_ITERATIONS = 6
_STRIP = 1024
_TINY = np.finfo(float).smallest_subnormal


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and non-zero, with only finite, non-null components."""
    # Spark orders NaN above infinity, so checking the maximum also detects NaN.
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    is_finite = (max_value < float("inf")) & (min_value > float("-inf"))
    has_no_nulls = ~F.exists(vector, F.isnull)
    return F.coalesce(
        is_finite & ((max_value != 0) | (min_value != 0)) & has_no_nulls, F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1).astype(dtype)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, avoiding intermediate overflow and underflow."""
    scale = np.abs(matrix).max(axis=1, initial=_TINY)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm, leaving zero rows unchanged."""
    return matrix / np.maximum(row_norms(matrix), _TINY)[:, None]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (row) to each centroid (column)."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    offsets = (centroids**2).sum(axis=1) / 2
    batches = (
        points[start : start + _STRIP] for start in range(0, len(points), _STRIP)
    )
    return np.hstack(
        [(batch @ centroids.T - offsets).argmax(axis=1) for batch in batches]
    )


def k_means(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids with Lloyd's algorithm, seeded from distinct points."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_clusters
    ]
    for _ in range(K_MEANS_ITERATIONS):
        labels = nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def hash_sample(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, independent of partitioning."""
    row_hash = F.xxhash64(*df.columns)
    # Prefilter so that each task need not send ``max_rows`` rows. Duplicate rows share a hash,
    # so the filter can leave too few rows, in which case it is skipped.
    prefiltered = df.where(
        F.pmod(row_hash, F.lit(max(total_rows // (2 * max_rows), 1))) == 0
    )
    has_enough_rows = (
        total_rows < 4 * max_rows or prefiltered.limit(max_rows).count() == max_rows
    )
    return (prefiltered if has_enough_rows else df).orderBy(row_hash).limit(max_rows)
