"""Skew-resistant equi-joins.

A side is broadcast only after a size check. If it is too large, hot keys are salted: their rows
on one side are split into salt buckets, and the other side is replicated to each bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.layout import (
    get_core_count,
    estimated_bytes,
    fits_broadcast,
    hashable_columns,
    is_file_scan,
    num_partitions_for_work,
)
from reelkin.storage.scratch import materialize, materialize_with_metrics

# Hot keys are broadcast, so their number is capped. Any other key accounts for less than
# 1 / MAX_HOT_KEYS of the work and is joined without salting.
MAX_HOT_KEYS = 100_000
# Each salt bucket targets a quarter of the rows per core, clamped to these bounds.
SMALLEST_PIECE, LARGEST_PIECE = 2_000, 1_000_000
SAMPLE_FRACTION = 0.01
TILE_SIDE = 1_000
MATCHES_PER_TASK = 20_000_000
BYTES_PER_TASK = 64 << 20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Join keys must have the same types on
    both sides. If ``lookup_df`` is too large to broadcast, ``rows`` is read twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(lookup_df) and not is_file_scan(lookup_df):
        # Aggregates and filters inherit their input's estimate. Materialize to get the real size.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)

    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup_df, keys, how)
    salted = _mark_hot(rows, keys, hot_keys).select(
        *rows.columns, _assign_salt("_n", rows).alias("_salt")
    )
    replicated = _mark_hot(lookup_df, keys, hot_keys).select(
        *lookup_df.columns, _explode_salts("_n").alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that tolerates skew on both sides.

    The matches for a hot key are split into tiles of bounded size and distributed across tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right = materialize(right)
    if fits_broadcast(right):
        # A large left side already has enough partitions.
        is_small = estimated_bytes(left) < get_core_count(left) * BYTES_PER_TASK
        partitioned = left.repartition(get_core_count(left)) if is_small else left
        return partitioned.join(F.broadcast(right), keys)

    left = materialize(left)
    match_count = F.col("_left").cast("double") * F.col("_right")
    counts, metrics = materialize_with_metrics(
        _key_counts(left, keys, "_left").join(
            _key_counts(right, keys, "_right"), "_key"
        ),
        matches=F.sum(match_count),
    )
    hot_keys = (
        counts.where(F.greatest("_left", "_right") > TILE_SIDE)
        .orderBy(match_count.desc(), "_key")
        .limit(MAX_HOT_KEYS)
        .withColumns(
            {side: F.ceil(F.col(side) / TILE_SIDE) for side in ("_left", "_right")}
        )
    )
    left_tiles = _mark_hot(left, keys, hot_keys).select(
        *left.columns,
        _assign_salt("_left", left).alias("_i"),
        _explode_salts("_right").alias("_j"),
    )
    right_tiles = _mark_hot(right, keys, hot_keys).select(
        *right.columns,
        _assign_salt("_right", right).alias("_j"),
        _explode_salts("_left").alias("_i"),
    )
    tile_keys = [*keys, "_i", "_j"]
    num_partitions = max(
        num_partitions_for_work(left, metrics["matches"] or 0, MATCHES_PER_TASK),
        num_partitions_for_work(
            left, estimated_bytes(left) + estimated_bytes(right), BYTES_PER_TASK
        ),
    )
    return (
        left_tiles.repartition(num_partitions, *tile_keys)
        .join(right_tiles, tile_keys)
        .drop("_i", "_j")
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys that need salting and their bucket count ``_n``, or None if there are none.

    Sampling is sufficient because salting only affects partitioning, never the join result.
    """
    counts, metrics = materialize_with_metrics(
        _key_counts(
            rows.select(keys).sample(SAMPLE_FRACTION, seed=0), keys, "_sampled"
        ),
        total=F.zeroifnull(F.sum("_sampled")),
        most=F.zeroifnull(F.max("_sampled")),
    )
    target_bucket_size = metrics["total"] / SAMPLE_FRACTION / (4 * get_core_count(rows))
    sampled_bucket_size = SAMPLE_FRACTION * min(
        max(target_bucket_size, SMALLEST_PIECE), LARGEST_PIECE
    )
    if metrics["most"] <= sampled_bucket_size:
        return None
    hot_keys = counts.select(
        "_key", F.ceil(F.col("_sampled") / sampled_bucket_size).alias("_n")
    ).where("_n > 1")
    return hot_keys.orderBy(F.desc("_n"), "_key").limit(MAX_HOT_KEYS)


def _key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count("*").alias(name))


def _mark_hot(df: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    return df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )


def _assign_salt(num_salts_col: str, df: DataFrame) -> Column:
    """Compute a row's salt. The partition ID spreads duplicates and is stable across retries."""
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns(df))
    return F.pmod(row_hash, F.coalesce(num_salts_col, F.lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(num_salts_col, F.lit(1)) - 1))
