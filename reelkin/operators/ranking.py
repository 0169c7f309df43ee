"""Rankings, running totals and medians that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.storage.scratch import freeze, materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits at most ``k`` rows."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_key: str, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(group_key).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def with_global_rank(df: DataFrame, order: Order) -> DataFrame:
    """Sort all rows and add a 1-based ``rank``.

    After a distributed sort, a row's rank is its position in its partition plus the row count of
    all preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = freeze(df.orderBy(*order))
    partition_id = F.spark_partition_id()
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    # The lower 33 bits of the generated id hold the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    return sorted_df.withColumn("rank", F.lit(list(offsets))[partition_id] + row_index)


def with_running_total(
    df: DataFrame, value: Column, order: Order, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value``, and ``group_total``.

    The rows are evenly range-partitioned, so a large group is summed by many tasks. Only groups
    that cross a partition boundary need totals from other partitions. Each partition has at most
    two such groups, which bounds the broadcast size by the number of partitions. ``order`` must
    have no ties.
    """
    # Range boundaries come from sampling, so materialize the partitions to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Structs compare null fields as equal, which makes the join null-safe.
    join_key = F.struct("_range", *group_keys)

    range_window = Window.partitionBy(*group_keys).orderBy("_range")
    offsets = (
        partitioned.groupBy("_range", *group_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            join_key.alias("_piece"),
            F.sum("_sum")
            .over(range_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            (F.sum("_sum").over(Window.partitionBy(*group_keys)) - F.col("_sum")).alias(
                "_elsewhere"
            ),
            F.count("*").over(Window.partitionBy(*group_keys)).alias("_ranges"),
        )
        .where(F.col("_ranges") > 1)
    )

    local_window = Window.partitionBy("_range", *group_keys)
    running_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        partitioned.withColumns(
            {
                "_so_far": F.sum(value).over(running_window),
                "_here": F.sum(value).over(local_window),
            }
        )
        .withColumn("_piece", join_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .select(
            *df.columns,
            (F.col("_so_far") + F.coalesce("_before", F.lit(0))).alias("running"),
            (F.col("_here") + F.coalesce("_elsewhere", F.lit(0))).alias("group_total"),
        )
    )


def assign_chunks(
    df: DataFrame, order: Order, group_keys: Sequence[str], size: int
) -> DataFrame:
    """Split each group into chunks of ``size`` rows, adding the 0-based chunk index as ``run``."""
    numbered = with_running_total(df, F.lit(1), order, group_keys)
    return numbered.select(
        *df.columns, F.expr(f"(running - 1) div {size:d}").alias("run")
    )


def median_by_group(df: DataFrame, group_key: str, value_column: str) -> DataFrame:
    """Compute each group's exact ``median`` from the cumulative counts of its distinct values."""
    counts = (
        df.where(F.col(value_column).isNotNull())
        .groupBy(group_key, value_column)
        .count()
    )
    cumulative = with_running_total(counts, F.col("count"), [value_column], [group_key])
    exclusive_count = F.col("running") - F.col("count")
    inclusive_count = F.col("running")
    median_rows = cumulative.where(
        F.col("group_total").between(2 * exclusive_count, 2 * inclusive_count)
    )
    return median_rows.groupBy(group_key).agg(F.avg(value_column).alias("median"))
