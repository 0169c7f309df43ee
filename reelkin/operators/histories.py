"""Sums of products over the common users of each movie pair, without shuffling the pairs.

Each pair is owned by its lower movie ID, and each movie is hashed to a bucket (the ``lot``
column). A bucket receives one copy of the history of every user who rated one of its movies,
starting at the first such movie. Its task can then generate and aggregate its pairs locally, a
few movies at a time. A user with ``n`` movies adds at most ``n`` user-movie cells to each
bucket's shuffle input, regardless of the number of pairs.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.layout import num_partitions_for_work
from reelkin.operators.parcels import (
    PACKED_BLOCK_SCHEMA,
    ROWS_PER_BATCH,
    read_encoded_block,
    pack_buckets,
    reduce_by_bucket,
    sum_in_place,
)
from reelkin.operators.ratings import USER_MOVIE

CELLS_PER_MAP_TASK = PAIRS_AT_ONCE = 2_000_000
# Role of a shuffled cell: its movie is owned by another bucket, is owned by the receiving bucket,
# or is the first movie in a user's history that the receiving bucket owns.
_FOREIGN, _OWN, _FIRST = range(3)


def find_hot_movies(
    cells: DataFrame, lots: int, cell_count: int | None = None
) -> list[int]:
    """Return the IDs of movies that would skew a bucket. There are fewer than ``4 * lots``."""
    is_hot = F.col("count") > (cells.count() if cell_count is None else cell_count) / (
        4 * lots
    )
    return [
        row.movie_id
        for row in cells.groupBy("movie_id").count().where(is_hot).collect()
    ]


def sum_from_histories(
    cells: DataFrame,
    products: Mapping[str, tuple[str, str]],
    lots: int,
    hot_movies: Sequence[int],
    cell_count: int,
) -> DataFrame:
    """Sum the given column products over the common users of each pair ``item_a < item_b``.

    Each product multiplies a column of ``item_a`` by a column of ``item_b``. ``lots`` is the
    number of buckets. Hot movies have no bucket and their pairs are owned by the other movie, so
    the caller must aggregate pairs of two hot movies. Rows are emitted in runs sorted by the
    first product.
    """
    value_cols = sorted({name for product in products.values() for name in product})
    dtypes = [
        np.int64 if dtype == "bigint" else np.float64
        for dtype in _sum_types(cells, value_cols)
    ]
    sum_types = _sum_types(cells, [F.col(a) * F.col(b) for a, b in products.values()])
    output_types = {
        "item_a": "bigint",
        "item_b": "bigint",
        **dict(zip(products, sum_types)),
    }
    pairs_per_batch = PAIRS_AT_ONCE

    def pack_histories(sorted_cells: list[np.ndarray]) -> list[pa.Array]:
        return pack_buckets(
            _histories_by_bucket(sorted_cells, lots, hot_movies), keys=1
        ).columns

    def aggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (blocks := [block for batch in batches for block in batch.to_pylist()]):
            return
        movies, codes, (roles, *raw_dictionaries) = _unpack_histories(blocks)
        dictionaries = {
            name: raw.view(dtype)
            for name, raw, dtype in zip(value_cols, raw_dictionaries, dtypes)
        }
        for a, b in _pairs(movies, roles.astype(np.int8)[codes], pairs_per_batch):
            arrays, codes_a, codes_b = [movies[a], movies[b]], codes[a], codes[b]
            arrays += [
                dictionaries[left][codes_a] * dictionaries[right][codes_b]
                for left, right in products.values()
            ]
            sum_in_place(arrays, keys=2)
            # IDs are delta-encoded, and one large delta increases the size of its entire block.
            order = np.lexsort((arrays[1] >> 32, arrays[2]))
            yield from pa.table(arrays, names=list(output_types)).take(
                order
            ).to_batches(ROWS_PER_BATCH)

    num_map_tasks = num_partitions_for_work(cells, cell_count, CELLS_PER_MAP_TASK)
    user_bucket = F.pmod(F.xxhash64("user_id"), F.lit(num_map_tasks)).alias("lot")
    bucketed = cells.select(*USER_MOVIE, *value_cols, user_bucket)
    packed = reduce_by_bucket(
        bucketed, USER_MOVIE, num_map_tasks, pack_histories, PACKED_BLOCK_SCHEMA
    )
    schema = ", ".join(map(" ".join, output_types.items()))
    return packed.repartitionById(lots, "lot").mapInArrow(aggregate_pairs, schema)


def _sum_types(cells: DataFrame, exprs: Sequence[Column | str]) -> list[str]:
    return [dtype for _, dtype in cells.agg(*map(F.sum, exprs)).dtypes]


def _histories_by_bucket(
    sorted_cells: list[np.ndarray], lots: int, hot_movies: Sequence[int]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each bucket ID with the movies, roles and values of the cells it needs."""
    users, movies, *values = sorted_cells
    history_ids = pd.factorize(users)[0]
    is_hot = np.isin(movies, hot_movies)
    hot_last_order = np.argsort(2 * history_ids + is_hot, kind="stable")
    bucket_ids = np.where(
        is_hot, lots, (pd.util.hash_array(movies) % lots).astype(int)
    )[hot_last_order]
    ends = np.bincount(history_ids).cumsum()
    positions_by_bucket = np.split(
        np.argsort(bucket_ids, kind="stable"), np.bincount(bucket_ids).cumsum()
    )
    for bucket, owned_positions in enumerate(positions_by_bucket[:lots]):
        if len(owned_positions):
            starts = owned_positions[
                np.diff(history_ids[owned_positions], prepend=-1) > 0
            ]
            lengths = ends[history_ids[starts]] - starts
            positions = _ranges(starts, lengths)
            roles = np.where(bucket_ids[positions] == bucket, _OWN, _FOREIGN)
            roles[lengths.cumsum() - lengths] = _FIRST
            indices = hot_last_order[positions]
            yield bucket, [
                movies[indices],
                roles,
                *(column[indices] for column in values),
            ]


def _unpack_histories(
    blocks: list[dict],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each cell's movie ID and dictionary code, plus the concatenated dictionaries."""
    size = sum(block["size"] for block in blocks)
    start = 0
    offset = 0
    dictionaries = []
    movies = np.empty(size, np.int64)
    codes = np.empty(size, np.int32)
    for block in blocks:
        (keys,), block_codes, values = read_encoded_block(block, keys=1)
        end = start + len(keys)
        movies[start:end], codes[start:end] = keys, block_codes + offset
        start, offset = end, offset + block["listed"]
        dictionaries.append(values)
    return movies, codes, list(map(np.hstack, zip(*dictionaries)))


def _pairs(
    movies: np.ndarray, roles: np.ndarray, pairs_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices pairing each owned cell with the later cells in its history.

    The lower movie ID comes first in each pair. An owned movie is never split across batches.
    """
    owned_indices = np.flatnonzero(roles != _FOREIGN)
    owned_indices = owned_indices[np.argsort(movies[owned_indices], kind="stable")]
    bounds = np.append(np.flatnonzero(roles == _FIRST), len(roles))
    pair_counts = (
        bounds[np.searchsorted(bounds, owned_indices, side="right")] - owned_indices - 1
    )
    movie_starts = np.flatnonzero(np.diff(movies[owned_indices], prepend=-1))
    batch_ids = (pair_counts.cumsum() - pair_counts)[movie_starts] // pairs_per_batch
    splits = movie_starts[np.diff(batch_ids, prepend=0) > 0]
    for indices, counts in zip(
        np.split(owned_indices, splits), np.split(pair_counts, splits)
    ):
        if counts.any():
            x = np.repeat(indices, counts)
            y = _ranges(indices + 1, counts)
            to_swap = np.flatnonzero(movies[x] > movies[y])
            x[to_swap], y[to_swap] = y[to_swap], x[to_swap]
            yield x, y


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
