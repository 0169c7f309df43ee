"""A product quantiser over coarse inverted lists (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelkin.llm.vectors.dimensions import pad_or_truncate
from reelkin.operators.matrices import k_means, nearest_centroid, squared_distances

NUM_CODEWORDS = 256
# Absorbs rounding error in the bounds, so that they err towards an extra probe or comparison.
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model with a centroid per inverted list and a codebook per residual subspace.

    Vectors of a different dimension are padded or truncated, so distances remain lower bounds.
    """

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> "Quantiser":
        """Train the coarse centroids and codebooks with k-means on a sample of unit vectors."""
        centroids = k_means(sample, lists)
        residuals = sample - centroids[nearest_centroid(sample, centroids)]
        subvectors = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        return cls(
            centroids, [k_means(subvector, NUM_CODEWORDS) for subvector in subvectors]
        )

    def assign(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and a mask of lists with a boundary within ``radius``."""
        distances = squared_distances(
            pad_or_truncate(vectors, self.centroids.shape[1]), self.centroids
        )
        list_ids = distances.argmin(axis=1)
        # The boundary between two lists is the hyperplane halfway between their centroids.
        margins = distances - distances.min(axis=1, keepdims=True)
        return (
            list_ids,
            margins <= 2 * radius * self._spacing[list_ids] + ROUNDING_TOLERANCE,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its reconstruction error."""
        subvectors = self._residual_parts(vectors, list_ids)
        codes = [
            nearest_centroid(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return squared distances from one list's encoded vectors (rows) to raw queries (columns).

        Each query is compared once with every codeword. A pair then costs a lookup per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(
            self._residual_parts(queries, list_id), self.codebooks, codes.T
        ):
            distances += (
                squared_distances(codebook, subvector)
                .astype(np.float32)
                .take(code, axis=0)
            )
        return distances

    def _residual_parts(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        residuals = (
            pad_or_truncate(vectors, self.centroids.shape[1]) - self.centroids[lists]
        )
        return np.array_split(residuals, len(self.codebooks), axis=1)

    @cached_property
    def _spacing(self) -> np.ndarray:
        sq_distances = squared_distances(self.centroids, self.centroids)
        return np.sqrt(np.maximum(sq_distances, 0), dtype=np.float32)
