"""Cogroup the members and visitors of each index cell into tiles of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import num_partitions_for_work
from reelkin.storage.scratch import materialize_with_metrics

MEMBERS_PER_TILE, VISITORS_PER_TILE = 8_192, 2_048
PAIRS_PER_TASK = 1_000_000_000


def compare_in_tiles(
    members: DataFrame,
    visitors: DataFrame,
    cell: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    side: int = 0,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each member-visitor pair in a cell exactly once.

    Both inputs need a ``node`` column that is unique within a cell; large cells are hash-partitioned
    into blocks on it. Pairs are never materialized as rows, and a task holds at most one block from
    each input. ``side`` raises the block size to that many rows, which reduces row replication.
    """

    def count_by_cell(side: DataFrame, count_col: str) -> DataFrame:
        return side.groupBy(*cell).agg(F.count("*").alias(count_col))

    cell_counts, metrics = materialize_with_metrics(
        count_by_cell(members, "members").join(
            count_by_cell(visitors, "visitors"), list(cell)
        ),
        pairs=F.sum(F.col("members").cast("double") * F.col("visitors")),
    )
    num_rows = F.ceil(F.col("members") / max(MEMBERS_PER_TILE, side))
    num_cols = F.ceil(F.col("visitors") / max(VISITORS_PER_TILE, side))
    tile_keys = [*cell, "tile_row", "tile_column"]
    num_partitions = 2 * num_partitions_for_work(
        members, metrics["pairs"] or 0, 2 * PAIRS_PER_TASK
    )

    def assign_tiles(
        side: DataFrame, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        tiled = lookup_join(side, cell_counts, cell).select(
            *side.columns, tile_row.alias("tile_row"), tile_column.alias("tile_column")
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return tiled.toDF(*tiled.columns).repartition(num_partitions, *tile_keys)

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare(left, right) if len(left) and len(right) else empty_result

    member_tiles = assign_tiles(
        members, _hash_block_id(num_rows), _explode_block_ids(num_cols)
    ).groupBy(*tile_keys)
    visitor_tiles = assign_tiles(
        visitors, _explode_block_ids(num_rows), _hash_block_id(num_cols)
    ).groupBy(*tile_keys)
    return member_tiles.cogroup(visitor_tiles).applyInArrow(compare_tile, schema)


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))
