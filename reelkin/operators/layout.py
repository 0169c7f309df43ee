"""Size-based partitioning and broadcast heuristics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEGABYTE = 1 << 20
# A salted join costs an extra pass, so broadcasting is worthwhile somewhat above Spark's threshold.
BROADCAST_THRESHOLD_FACTOR = 3
# Below this size, a shuffle takes longer than doing all the work in one task.
MIN_REPARTITION_BYTES = MEGABYTE // 8
# Narrow rows take tens of times more space in a hash table or sort buffer than on disk.
IN_MEMORY_BYTES_PER_TASK = 4 * MEGABYTE


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size of a DataFrame's sources, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return None if unknown_size in sizes else sum(sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame is small enough, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= BROADCAST_THRESHOLD_FACTOR * threshold


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects a file scan, which makes its size estimate reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def num_partitions_for_work(
    df: DataFrame, total_work: float, work_per_task: int
) -> int:
    """Return a partition count that bounds the work per task and is a multiple of the core count.

    Passing an explicit count to ``repartition`` also stops adaptive query execution from
    coalescing partitions that have small inputs but produce many rows.
    """
    num_cores = get_core_count(df)
    return num_cores * (int(total_work // (work_per_task * num_cores)) + 1)


def num_partitions_for_memory(df: DataFrame) -> int:
    """Return a partition count large enough for each partition to fit in memory.

    Uses the size of the source files, because join size estimates can be far too high.
    """
    size = source_bytes(df)
    if size is None:
        return (
            df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
        )
    return num_partitions_for_work(df, size, IN_MEMORY_BYTES_PER_TASK)


def repartition_across_cores(
    df: DataFrame, *keys: str, bytes_per_core: int = 32 * MEGABYTE
) -> DataFrame:
    """Repartition a moderately sized input across all cores before expensive per-row work.

    Partitioning by ``keys`` avoids another shuffle when aggregating by them. An input large
    enough to be read by all cores anyway is returned unchanged.
    """
    num_cores = get_core_count(df)
    if MIN_REPARTITION_BYTES <= estimated_bytes(df) <= num_cores * bytes_per_core:
        return df.repartition(num_cores, *keys or hashable_columns(df))
    return df


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can hash, i.e. those that contain no map type."""
    return [
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting predicate pushdown recompute them in later filters.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    It never pushes a filter below the generator that produces the filtered column.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, uses no Python worker."""
    row_array = F.array([F.struct(*map(F.lit, row)) for row in rows]).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_array))
