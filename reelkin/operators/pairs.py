"""Pair generation within groups, such as a user's movies, using tiles of bounded size.

A self-join on the group key would make one task produce all pairs of the largest group. Instead,
a large group is hashed into blocks, and each pair of blocks is a tile that any task can process.
A small group is a single tile and is never replicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import get_core_count, num_partitions_for_work
from reelkin.storage.scratch import materialize

BLOCK_SIZE = 1_000
PAIRS_PER_TASK = 8_000_000
EXPLODE_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics used to plan pair generation.

    ``members`` is the input DataFrame and ``member_count`` its row count. ``large`` holds the
    groups that exceed one tile. ``large_pairs`` and ``small_pairs`` estimate the number of pairs
    in those groups and in the remaining groups.
    """

    members: DataFrame
    large: DataFrame
    member_count: int
    large_pairs: float
    small_pairs: float

    @classmethod
    def of(
        cls, members: DataFrame, group_col: str, *extra_aggs: Column
    ) -> "GroupSizes":
        """Compute group sizes. ``large`` includes each group's ``count`` and any ``extra_aggs``."""
        is_large = F.col("count") > BLOCK_SIZE
        pair_count = F.pow("count", 2) / 2
        totals = Observation()
        sizes = members.groupBy(group_col).agg(F.count("*").alias("count"), *extra_aggs)
        sizes = sizes.observe(
            totals,
            F.zeroifnull(F.sum("count")).alias("member_count"),
            F.zeroifnull(F.sum(F.when(is_large, pair_count))).alias("large_pairs"),
            F.zeroifnull(F.sum(F.when(~is_large, pair_count))).alias("small_pairs"),
        )
        return cls(members, materialize(sizes.where(is_large)), **totals.get)


def generate_pairs_by_group(
    members: DataFrame, group_col: str, member_col: str, sizes: GroupSizes | None = None
) -> DataFrame:
    """Return all member pairs within each group, as the group key and structs ``a`` and ``b``.

    The rows of ``members`` must be distinct. The structs hold all columns except the group key,
    and ``a`` has the strictly smaller ``member_col``. Pass ``sizes`` if already computed.
    """
    if sizes is None:
        members = materialize(members)
        sizes = GroupSizes.of(members, group_col)
    entries = to_entry_structs(members, group_col)
    tiles = _small_group_tiles(entries, group_col, sizes)
    if sizes.large_pairs:
        tiles = tiles.unionByName(_large_group_tiles(entries, group_col, sizes))
    # A tile without a right side pairs each of its entries with those after it.
    right_entries = F.coalesce(
        "right", F.slice("left", F.col("place") + 2, F.size("left"))
    )
    pairs = (
        tiles.select("*", F.posexplode("left").alias("place", "x"))
        .select(group_col, "x", F.explode(right_entries).alias("y"))
        .where(F.col("x")[member_col] != F.col("y")[member_col])
    )
    return canonicalize_pairs(pairs, member_col)


def expand_class_pairs(
    class_pairs: DataFrame, members: DataFrame, key: str, member_col: str
) -> DataFrame:
    """Expand class pairs ``a <= b`` into all pairs of their members, as structs ``a`` and ``b``.

    This lets expensive comparisons run once per equivalence class. The ``key`` column of
    ``members`` identifies each member's class. Other columns of ``class_pairs`` are preserved.
    """
    entries = to_entry_structs(members, key)
    left_expanded = tiled_join(class_pairs, entries.toDF("a", "x"), "a")
    joined = tiled_join(left_expanded, entries.toDF("b", "y"), "b")
    dedup_condition = (F.col("a") != F.col("b")) | (
        F.col("x")[member_col] < F.col("y")[member_col]
    )
    return canonicalize_pairs(joined.where(dedup_condition), member_col)


def to_entry_structs(members: DataFrame, group_col: str) -> DataFrame:
    """Select the group key and pack all other columns into an ``entry`` struct."""
    return members.select(
        group_col, F.struct(*members.drop(group_col).columns).alias("entry")
    )


def canonicalize_pairs(pairs: DataFrame, member_col: str) -> DataFrame:
    """Replace structs ``x`` and ``y`` with ``a`` and ``b``, in ascending ``member_col`` order."""
    x, y = F.col("x"), F.col("y")
    x_first = x[member_col] < y[member_col]
    ordered = {
        "a": F.when(x_first, x).otherwise(y),
        "b": F.when(x_first, y).otherwise(x),
    }
    return pairs.withColumns(ordered).drop("x", "y")


def explode_range(
    df: DataFrame, limit: Column, name: str, repartition: bool = False
) -> DataFrame:
    """Repeat each row with column ``name`` ranging from 1 to ``limit``.

    The range is exploded in chunks to keep arrays small. If ``repartition`` is set, the chunks
    are shuffled so that a row with a very large limit is spread across tasks.
    """
    chunk_size = F.greatest(F.lit(EXPLODE_CHUNK_SIZE), F.ceil(F.sqrt(limit)))
    chunks = df.withColumn("_start", F.explode(F.sequence(F.lit(1), limit, chunk_size)))
    if repartition:
        chunks = chunks.repartition(get_core_count(df))
    chunk_range = F.sequence("_start", F.least(limit, F.col("_start") + chunk_size - 1))
    return chunks.withColumn(name, F.explode(chunk_range)).drop("_start")


def _small_group_tiles(
    entries: DataFrame, group_col: str, sizes: GroupSizes
) -> DataFrame:
    """Build one tile per small group, with all its entries in ``left``."""
    if sizes.large_pairs:
        entries = lookup_join(entries, sizes.large, group_col, "anti")
    return (
        entries.repartition(
            num_partitions_for_work(entries, sizes.small_pairs, PAIRS_PER_TASK),
            group_col,
        )
        .groupBy(group_col)
        .agg(F.collect_list("entry").alias("left"))
        .withColumn("right", F.when(F.lit(False), F.col("left")))
    )


def _large_group_tiles(
    entries: DataFrame, group_col: str, sizes: GroupSizes
) -> DataFrame:
    """Split each large group into blocks and build one tile per block and per pair of blocks."""
    block_counts = sizes.large.select(
        group_col, F.ceil(F.col("count") / BLOCK_SIZE).alias("blocks")
    )
    blocks = (
        lookup_join(entries, block_counts, group_col)
        .groupBy(
            group_col,
            "blocks",
            F.pmod(F.xxhash64("entry"), F.col("blocks")).alias("own"),
        )
        .agg(F.collect_list("entry").alias("entries"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    left = blocks.withColumnsRenamed(
        {"entries": "left", "own": "row", "partner": "column"}
    )
    right = blocks.withColumnsRenamed(
        {"entries": "right", "own": "column", "partner": "row"}
    )
    tile_keys = [group_col, "row", "column"]
    row = F.col("row")
    column = F.col("column")
    num_partitions = num_partitions_for_work(entries, sizes.large_pairs, PAIRS_PER_TASK)
    partitioned = left.where(row <= column).repartition(num_partitions, *tile_keys)
    joined = partitioned.join(right.where(row <= column).hint("merge"), tile_keys)
    return joined.select(
        group_col, "left", F.when(row < column, F.col("right")).alias("right")
    )
