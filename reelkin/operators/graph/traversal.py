"""Breadth-first search. Each level is materialized, and only the frontier is expanded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.layout import create_literal_df, union_by_name
from reelkin.storage.scratch import (
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)

MAX_HOPS = 10


def single_vertex(spark: SparkSession, vertex: int) -> DataFrame:
    """Create a single-row DataFrame containing ``vertex``."""
    return create_literal_df(spark, "vertex bigint", [[vertex]])


def reach(graph: Adjacency, sources: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Run a multi-source BFS from up to 64 sources, tracked in the ``origins`` bitmask.

    In each output row, ``vertex`` is exactly ``distance`` hops from the sources in ``origins``.
    """
    levels = [
        materialize(sources.select("vertex", "origins", F.lit(0).alias("distance")))
    ]
    new_origins = F.bit_or("origins").bitwiseAND(
        F.bitwise_not(F.coalesce(F.bit_or("seen"), F.lit(0)))
    )
    for distance in range(1, max_hops + 1):
        messages = graph.send(levels[-1].drop("distance"))
        visited = read_scratch_tables(levels).select(
            "vertex", F.col("origins").alias("seen")
        )
        level, metrics = materialize_with_metrics(
            union_by_name([messages, visited])
            .groupBy("vertex")
            .agg(new_origins.alias("origins"), F.lit(distance).alias("distance"))
            .where(F.col("origins") != 0),
            vertices=F.count("*"),
        )
        if not metrics["vertices"]:
            break
        levels.append(level)
    return read_scratch_tables(levels)


def distances(
    graph: Adjacency, start: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return every ``vertex`` within ``max_hops`` of ``start``, with its ``distance``."""
    sources = start.withColumn("origins", F.lit(1).cast("bigint"))
    return reach(graph, sources, max_hops).drop("origins")
