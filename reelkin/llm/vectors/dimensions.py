"""Utilities for tables with mixed vector dimensions, such as embeddings from different models."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_blocks_by_dimension(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of up to ``block_size`` rows with the same ``vector`` dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in pc.unique(dimensions):
            matching_rows = batch.filter(pc.equal(dimensions, dimension))
            for start in range(0, len(matching_rows), block_size):
                yield matching_rows[start : start + block_size]


def pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Zero-pad or truncate vectors to an index's dimension. This never increases a distance."""
    pad_width = dimension - vectors.shape[1]
    return (
        np.pad(vectors, [(0, 0), (0, pad_width)])
        if pad_width > 0
        else vectors[:, :dimension]
    )
