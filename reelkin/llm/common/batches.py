"""Helpers for applying vectorised functions to text columns in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.storage.shipping import ship_library

# A task's working memory is a few dozen times the larger of this and its longest text.
CHUNK_BYTES = 1 << 20


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, fill nulls with an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each. Individual texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def apply_in_chunks(
    df: DataFrame, func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of rows, sized by the first column.

    ``func`` is broadcast, so any model bound to it is sent to each worker only once. Results are
    yielded per chunk, so neither Python nor the JVM buffers the output of a whole batch.
    """
    ship_library(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in map(pa.StructArray.flatten, batches):
            for row_slice in chunk_slices(arrays[0]):
                yield broadcast_func.value(*(array[row_slice] for array in arrays))

    return F.arrow_udf(apply, return_type)(F.struct(*columns))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
