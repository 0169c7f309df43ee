"""Sum-by-key aggregation for large numbers of narrow rows with high-cardinality keys.

Map-side aggregation saves little on such rows, and they compress poorly in row format. Instead,
each task shuffles its rows for a bucket (the ``lot`` column) as one block of sorted, compressed
columns. Frequent values are dictionary-encoded with a one-byte code per row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from reelkin.operators.layout import MEGABYTE, source_bytes, num_partitions_for_work
from reelkin.storage.scratch import materialize_with_metrics
from reelkin.storage.shipping import ship_library

ROWS_PER_LOT = ROWS_AT_ONCE = 4_000_000
# Below this input size, a plain shuffle is faster than counting and packing the rows.
WORTH_PACKING_BYTES = 8 * MEGABYTE
# Fraction sampled to estimate the row count and hot keys. Affects partitioning, never results.
_SAMPLE_FRACTION = 0.01
# Ids that differ only in this many low bits fill under a quarter of a bucket, even at ten rows each.
RANGE_BITS = 16
ROWS_PER_BATCH = 50_000
# Escape code for a row whose values are stored individually instead of dictionary-encoded.
_RARE_VALUE_CODE = 255
_NUMPY_DTYPES = {"bigint": np.int64, "double": np.float64}
PACKED_BLOCK_SCHEMA = (
    StructType()
    .add("lot", "integer")
    .add("size", "long")
    .add("listed", "long")
    .add("codes", "binary")
    .add("columns", ArrayType(BinaryType()))
)


def should_pack(rows: DataFrame) -> bool:
    """Return whether the source files are known to be large enough to benefit from packing."""
    return (source_bytes(rows) or 0) >= WORTH_PACKING_BYTES


@dataclass(frozen=True)
class Census:
    """Key frequencies: the row ``count`` per ``key`` and the ``total`` row count."""

    counts: DataFrame
    total: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "Census":
        """Count the rows for each value of the ``key`` column in a single pass."""
        counts = rows.groupBy(F.col(key).alias("key")).count()
        counts, metrics = materialize_with_metrics(
            counts, total=F.zeroifnull(F.sum("count"))
        )
        return cls(counts, **metrics)


def assign_buckets(
    rows: DataFrame, keys: Sequence[str], census: Census | None, lots: int
) -> DataFrame:
    """Add the bucket id column ``lot`` by hashing the first key.

    First keys that are hot according to ``census`` are salted with a hash of the other keys.
    ``census`` may be None if few rows share both of the first two keys, in which case the salt is
    the range that the second key falls in.
    """
    first_key, *other_keys = keys

    def bucket_id(salt: Column) -> Column:
        return F.pmod(F.xxhash64(first_key, salt), F.lit(lots)).alias("lot")

    if census is None:
        return rows.select(
            *rows.columns, bucket_id(F.shiftright(other_keys[0], RANGE_BITS))
        )
    # At most 4 * lots keys have more than one salt value, which bounds the broadcast size.
    num_salts = F.ceil(F.col("count") / (census.total or 1) * 4 * lots)
    hot_keys = (
        census.counts.select("key", num_salts)
        .toDF(first_key, "slots")
        .where("slots > 1")
    )
    salt = F.pmod(F.xxhash64(*other_keys), F.col("slots"))
    return rows.join(F.broadcast(hot_keys), first_key, "left").select(
        *rows.columns, bucket_id(salt)
    )


def sum_clustered_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum by ``keys`` with a packed shuffle, clustering by the first key. Scans the input twice.

    Clustered output is far smaller, both in a table and in a later shuffle on that key.
    """
    key_counts = Census.of(
        rows.select(keys[0]).sample(_SAMPLE_FRACTION, seed=0), keys[0]
    )
    num_buckets = num_partitions_for_work(
        rows, key_counts.total / _SAMPLE_FRACTION, ROWS_PER_LOT
    )
    return sum_in_parcels(
        assign_buckets(rows, keys, key_counts, num_buckets), keys, num_buckets
    )


def sum_in_parcels(rows: DataFrame, keys: Sequence[str], lots: int) -> DataFrame:
    """Group by ``keys`` and sum all other columns except ``lot``, using a packed shuffle.

    Keys and values must be non-null 64-bit numbers, and keys must be finite. The bucket id ``lot``
    must be less than ``lots`` and determined by the keys. Each bucket is summed by one task.
    """
    return reduce_by_bucket(
        rows, keys, lots, lambda columns: columns, _sums(rows, keys).schema
    )


def version_in_parcels(
    rows: DataFrame, keys: Sequence[str], lots: int, version: int
) -> DataFrame:
    """Return the ``sum_in_parcels`` rows whose last key is ``version``, with their previous sums.

    The sums of the latest earlier version with the same remaining keys are added as ``old_<name>``,
    or 0 if there is none. The bucket id ``lot`` must be determined by those remaining keys alone.
    """
    sums, num_keys = _sums(rows, keys), len(keys)

    def add_previous_sums(columns: list[np.ndarray]) -> list[np.ndarray]:
        indices = np.flatnonzero(columns[num_keys - 1] == version)
        has_previous = indices > 0
        for key in columns[: num_keys - 1]:
            has_previous &= key[indices] == key[indices - 1]
        previous = [
            np.where(has_previous, column[indices - 1], 0)
            for column in columns[num_keys:]
        ]
        return [column[indices] for column in columns] + previous

    result = sums.withColumns(
        {f"old_{name}": F.col(name) for name in sums.columns[num_keys:]}
    )
    return reduce_by_bucket(rows, keys, lots, add_previous_sums, result.schema)


def _sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = rows.drop("lot", *keys).columns
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_columns))


def reduce_by_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    lots: int,
    finalize: Callable[[list[np.ndarray]], list[np.ndarray | pa.Array]],
    schema: StructType,
) -> DataFrame:
    """Sum each bucket by key, then map its sorted columns to ``schema`` with ``finalize``."""
    result = _sums(rows, keys)
    names = schema.names
    dtypes = [_NUMPY_DTYPES[dtype] for _, dtype in result.dtypes]
    num_keys = len(keys)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_columns(batches, ROWS_AT_ONCE):
            sum_in_place(columns, 1 + num_keys)
            bucket_ids, starts = np.unique(columns.pop(0), return_index=True)
            bounds = zip(starts, [*starts[1:], None])
            slices = (
                [column[start:end] for column in columns] for start, end in bounds
            )
            packed = pack_buckets(zip(bucket_ids, slices), num_keys)
            columns.clear()
            yield packed

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (blocks := [block for batch in batches for block in batch.to_pylist()]):
            return
        column_chunks = list(zip(*(_unpack_block(block, num_keys) for block in blocks)))
        columns = [np.hstack(column_chunks.pop(0)).view(dtype) for dtype in dtypes]
        sum_in_place(columns, num_keys)
        yield from pa.table(finalize(columns), names=names).to_batches(ROWS_PER_BATCH)

    ship_library(rows.sparkSession)
    cast_columns = [
        F.col(name).cast(dtype) for name, dtype in [("lot", "int"), *result.dtypes]
    ]
    shuffled = (
        rows.select(cast_columns)
        .mapInArrow(pack, PACKED_BLOCK_SCHEMA)
        .repartitionById(lots, "lot")
    )
    return shuffled.mapInArrow(unpack, schema)


def pack_buckets(
    lots: Iterable[tuple[int, list[np.ndarray]]], keys: int
) -> pa.RecordBatch:
    """Pack each ``(bucket_id, columns)`` pair into a block. The first ``keys`` columns are keys."""
    blocks = [
        {"lot": bucket_id, **_pack_block(columns, keys)} for bucket_id, columns in lots
    ]
    return pa.RecordBatch.from_pylist(blocks, to_arrow_schema(PACKED_BLOCK_SCHEMA))


def read_encoded_block(
    block: dict, keys: int
) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Return a block's key columns, dictionary indices and dictionary columns as 64-bit words."""
    size = block["size"]
    dictionary_size = block["listed"]
    columns = block["columns"]
    indices = np.frombuffer(
        pa.decompress(block["codes"], size, "zstd"), np.uint8
    ).astype(np.intp)
    rare_rows = np.flatnonzero(indices == _RARE_VALUE_CODE)
    indices[rare_rows] = np.arange(dictionary_size - len(rare_rows), dictionary_size)
    return (
        [decompress_array(column, size, is_key=True) for column in columns[:keys]],
        indices,
        [
            decompress_array(column, dictionary_size, is_key=False)
            for column in columns[keys:]
        ],
    )


def _rebatch_columns(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate Arrow batches into NumPy columns of about ``rows`` rows each."""
    buffer, size = [], 0

    def flush() -> list[np.ndarray]:
        column_chunks = list(zip(*buffer))
        buffer.clear()
        return [np.hstack(column_chunks.pop(0)) for _ in range(len(column_chunks))]

    for batch in batches:
        buffer.append([column.to_numpy() for column in batch.columns])
        size += len(batch)
        if size >= rows:
            yield flush()
            size = 0
    if size:
        yield flush()


def sum_in_place(columns: list[np.ndarray], keys: int) -> None:
    """Sort and group by the first ``keys`` columns, summing the rest one by one to save memory."""
    group_ids = _dense_ranks(columns[:keys])
    order = np.argsort(group_ids)
    starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    for index, column in enumerate(columns):
        if index < keys:
            columns[index] = column[order[starts]]
        else:
            columns[index] = np.add.reduceat(column[order], starts)
            # Normalize negative zero to match SQL's SUM.
            columns[index] += 0


def _dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row as an order-preserving non-negative integer. Columns must not contain NaN."""
    codes = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        ranks, uniques = pd.factorize(column, sort=True)
        if upper_bound * len(uniques) >= 2**63:
            codes, upper_bound = pd.factorize(codes, sort=True)[0], len(codes)
        codes *= len(uniques)
        codes += ranks
        upper_bound *= len(uniques)
    return codes


def _pack_block(columns: list[np.ndarray], keys: int) -> dict:
    """Pack sorted rows. The dictionary holds the most frequent values, then each remaining row's."""
    values = [column.view(np.int64) for column in columns[keys:]]
    value_ids = pd.factorize(_dense_ranks(values))[0]
    counts = np.bincount(value_ids)
    frequent_ids = np.argsort(-counts)[
        : min(_RARE_VALUE_CODE, np.count_nonzero(counts > 1))
    ]
    code_by_id = np.full(len(counts), _RARE_VALUE_CODE, np.uint8)
    row_by_id = np.empty_like(counts)
    code_by_id[frequent_ids], row_by_id[value_ids] = np.arange(
        len(frequent_ids)
    ), np.arange(len(value_ids))
    codes = code_by_id[value_ids]
    dictionary_rows = np.append(
        row_by_id[frequent_ids], np.flatnonzero(codes == _RARE_VALUE_CODE)
    )
    return {
        "size": len(codes),
        "listed": len(dictionary_rows),
        "codes": pa.compress(codes, "zstd", asbytes=True),
        "columns": [
            *(compress_array(column, is_key=True) for column in columns[:keys]),
            *(
                compress_array(column[dictionary_rows], is_key=False)
                for column in values
            ),
        ],
    }


def _unpack_block(block: dict, keys: int) -> list[np.ndarray]:
    """Decode a block into columns of 64-bit words."""
    key_columns, indices, dictionary = read_encoded_block(block, keys)
    return [*key_columns, *(column[indices] for column in dictionary)]


def compress_array(values: np.ndarray, is_key: bool) -> bytes:
    """Byte-shuffle and compress an array. Sorted keys are XOR-delta encoded first."""
    words = values.view(np.int64)
    if is_key:
        words = words ^ np.append(0, words[:-1])
    return pa.compress(
        words.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def decompress_array(compressed: bytes, size: int, is_key: bool) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8)
    words = byte_planes.reshape(8, size).T.flatten().view(np.int64)
    return np.bitwise_xor.accumulate(words) if is_key else words
