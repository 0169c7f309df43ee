"""Ragged arrays: variable-length rows in a flat buffer, for vectorised text processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """Create a zero-copy view of an Arrow string or binary array, which must have no nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """The flat index of the first value in each non-empty row."""
        return self.bounds[:-1][self.lengths > 0]

    @property
    def lasts(self) -> np.ndarray:
        """The flat index of the last value in each non-empty row."""
        return self.bounds[1:][self.lengths > 0] - 1

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must be aligned with ``values``."""
        totals = np.zeros(len(self), dtype)
        totals[self.lengths > 0] = np.add.reduceat(terms, self.firsts, dtype=dtype)
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], bounds_of(self.sums(mask)))

    def runs(self, mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Return the maximal runs of values selected by ``mask``, and each row's run offsets."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        is_start[self.firsts], is_end[self.lasts] = mask[self.firsts], mask[self.lasts]
        starts = np.flatnonzero(is_start)
        run_values = Ragged(
            self.values[mask], bounds_of(np.flatnonzero(is_end) + 1 - starts)
        )
        return run_values, np.searchsorted(starts, self.bounds)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = bounds_of(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
