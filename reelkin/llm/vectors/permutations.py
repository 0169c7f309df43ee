"""Permutation index: encodes vectors by the order of their nearest pivots (Amato et al., 2014)."""

from dataclasses import dataclass

import numpy as np

from reelkin.llm.common.ragged import bounds_of, concat_ranges
from reelkin.operators.matrices import k_means, normalize_rows


@dataclass(frozen=True)
class Pivots:
    """Unit-length reference vectors. The first ``cells`` of them also partition the space."""

    points: np.ndarray
    prefix: int
    cells: int

    @classmethod
    def spread_over(
        cls, sample: np.ndarray, num_pivots: int, prefix_length: int, num_cells: int
    ) -> "Pivots":
        """Start with the k-means centroids and add the other pivots by farthest-first traversal.

        This aligns cells with clusters and stops near-duplicates from using up the pivots.
        """
        centroids = k_means(sample, min(num_cells, num_pivots))
        cell_pivots = (
            normalize_rows(centroids[centroids.any(axis=1)])
            if centroids.any()
            else sample[:1]
        )
        pivots = list(cell_pivots)
        max_similarity = (sample @ cell_pivots.T).max(axis=1)
        while len(pivots) < min(num_pivots, len(sample)):
            pivots.append(sample[max_similarity.argmin()])
            max_similarity = np.maximum(max_similarity, sample @ pivots[-1])
        return cls(np.array(pivots), min(prefix_length, len(pivots)), len(cell_pivots))

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
        distances = -(vectors @ self.points.T)
        nearest = np.argpartition(distances, self.prefix - 1, axis=1)[:, : self.prefix]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int16)

    def cell_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells sorted by distance from each vector, starting with its own cell."""
        return np.argsort(-(vectors @ self.points[: self.cells].T), axis=1).astype(
            np.int32
        )


class InvertedFiles:
    """Inverted index from each pivot to the vectors whose prefix contains it, with its position."""

    def __init__(self, permutations: np.ndarray, num_pivots: int) -> None:
        self.size, self.prefix = permutations.shape
        by_pivot = np.argsort(permutations.ravel(), kind="stable")
        self.vectors, self.positions = np.divmod(by_pivot, self.prefix)
        self.bounds = bounds_of(np.bincount(permutations.ravel(), minlength=num_pivots))

    @property
    def farthest(self) -> int:
        """The maximum footrule distance, reached when two permutations share no pivot."""
        return self.prefix * (self.prefix + 1)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance from the query to every indexed vector.

        The distance sums the position differences over all pivots; a pivot missing from a prefix
        takes the position after the last. Only the posting lists of the query's pivots are read.
        """
        starts = self.bounds[permutation]
        lengths = self.bounds[permutation + 1] - starts
        postings = concat_ranges(starts, lengths)
        max_positions = np.maximum(
            self.positions[postings], np.repeat(np.arange(self.prefix), lengths)
        )
        overlap = np.bincount(
            self.vectors[postings], self.prefix - max_positions, self.size
        )
        return self.farthest - 2 * overlap
