"""Betweenness centrality, estimated by sampling shortest paths (Riondato and Kornaropoulos, 2014).

A shortest path has interior vertices only if its endpoints are non-adjacent vertices of the same
component, so only those pairs are sampled, however rare they are. The ``strangers`` column counts
a vertex's non-neighbours within its component.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.graph.components import find_connected_components
from reelkin.operators.graph.edges import neighbor_counts, drop_null_neighbors
from reelkin.operators.graph.path_sampling import PathSampler
from reelkin.operators.graph.traversal import MAX_HOPS
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import with_running_total
from reelkin.storage.scratch import materialize, materialize_with_metrics

# With 2,000 samples a vertex's standard error is at most 0.011.
NUM_SAMPLES = 2_000
# Target relative standard error for the sum of all estimates.
TARGET_RELATIVE_ERROR = 0.035
# Bounds on the factor by which the sampling rate grows between rounds.
LEAST_GROWTH, MOST_GROWTH = 1.5, 32
# One full breadth-first search (BFS) costs about as much as sampling this many single paths.
SAMPLES_PER_SEARCH = 8


def estimate_betweenness(links: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Estimate each vertex's share of shortest paths between ordered pairs within ``max_hops``.

    The sample grows, with no upper bound, until the sum of all estimates meets the target error.
    When few non-adjacent pairs are within ``max_hops``, some vertices would be sampled repeatedly.
    A single full BFS from each of them covers all its non-neighbours instead, which can only
    reduce the error.
    """
    links = materialize(links)
    degrees = materialize(neighbor_counts(links))
    non_neighbor_count = (F.col("component_size") - 1 - F.col("neighbor_count")).alias(
        "strangers"
    )
    indexed = with_running_total(
        find_connected_components(links), F.lit(1), ["vertex"], ["component_id"]
    )
    vertices, metrics = materialize_with_metrics(
        indexed.join(degrees, "vertex").select(
            "vertex",
            "component_id",
            (F.col("running") - 1).alias("place"),
            non_neighbor_count,
        ),
        vertices=F.count("*"),
        pairs=F.sum(F.col("strangers").cast("double")),
    )
    if not metrics["pairs"] or max_hops < 2:
        return degrees.select("vertex", F.lit(0.0).alias("betweenness_estimate"))

    # Use smaller blocks, since many searches pass through the same hubs at once.
    with Adjacency.of_links(links, blocks_per_task=256) as graph:
        sampler, rate = (
            PathSampler(graph, degrees, max_hops),
            NUM_SAMPLES / metrics["pairs"],
        )
        use_full_bfs, bfs_paths = F.lit(False), []
        while True:
            endpoints = _sample_non_neighbors(
                vertices.where(~use_full_bfs), vertices, links, rate
            )
            paths = union_by_name(
                [
                    sampler.between(endpoints).withColumn("chance", F.lit(rate)),
                    *bfs_paths,
                ]
            )
            variance_ratio = (
                _relative_error(paths, rate, max_hops) / TARGET_RELATIVE_ERROR
            ) ** 2
            if variance_ratio <= 1:
                break
            rate *= min(max(1.2 * variance_ratio, LEAST_GROWTH), MOST_GROWTH)
            use_full_bfs = F.col("strangers") * rate >= SAMPLES_PER_SEARCH
            bfs_paths = [sampler.out_of(vertices.where(use_full_bfs))]

    interior_vertex = F.explode(F.slice("path", 2, F.size("path") - 2)).alias("vertex")
    path_counts = (
        paths.select(interior_vertex, "chance")
        .groupBy("vertex")
        .agg(F.sum(_path_weight()).alias("paths"))
    )
    betweenness = F.zeroifnull("paths") / float(
        metrics["vertices"] * (metrics["vertices"] - 1)
    )
    return degrees.join(path_counts, "vertex", "left").select(
        "vertex", F.least(betweenness, F.lit(1.0)).alias("betweenness_estimate")
    )


def _path_weight() -> Column:
    """Return a path's inverse probability weight: the number of pairs it represents."""
    return F.coalesce(1 / F.col("chance"), F.lit(1.0))


def _relative_error(paths: DataFrame, rate: float, max_hops: int) -> float:
    """Return the relative standard error of the estimated number of interior vertices."""
    num_interior = F.size("path") - 2
    sampled_square = F.when(F.isnotnull("chance"), num_interior * num_interior)
    total, sum_squares = paths.agg(
        F.sum(num_interior * _path_weight()), F.zeroifnull(F.sum(sampled_square))
    ).first()
    # Add one maximum-length path, since long paths may exist even if none was sampled.
    return (
        math.sqrt(sum_squares + (max_hops - 1) ** 2) / rate / total
        if total
        else math.inf
    )


def _sample_non_neighbors(
    sources: DataFrame, vertices: DataFrame, links: DataFrame, rate: float
) -> DataFrame:
    """Sample each source's non-neighbours at ``rate``.

    Searches 2n and 2n + 1 start at the endpoints of pair n.
    """
    count = F.col("strangers").cast("decimal(28,0)")
    running_total = F.col("running")
    hash_ordered = with_running_total(
        sources.where(count > 0), count, [F.xxhash64("vertex"), "vertex"]
    )
    start, stop = (
        F.round(bound * rate).cast("bigint")
        for bound in (running_total - count, running_total)
    )
    target_index = F.pmod(F.xxhash64("pair"), F.col("strangers")).alias("nth")
    samples = materialize(
        hash_ordered.where(start < stop)
        .withColumn("pair", F.explode(F.sequence(start, stop - 1)))
        .select("pair", "vertex", "component_id", target_index)
    )

    # The n-th non-neighbour's position in the component is n plus the number of excluded vertices
    # (the source and its neighbours) that precede it.
    sampled_sources = materialize(samples.select("vertex").distinct())
    excluded = lookup_join(
        drop_null_neighbors(links), sampled_sources, "vertex", "semi"
    ).unionByName(sampled_sources.withColumn("neighbor", F.col("vertex")))
    excluded_positions = lookup_join(
        excluded, vertices.selectExpr("vertex AS neighbor", "place"), "neighbor"
    )
    offsets = with_running_total(
        materialize(excluded_positions), F.lit(1), ["place"], ["vertex"]
    ).select(
        "vertex", (F.col("place") - F.col("running") + 1).alias("strangers_before")
    )
    pairs = (
        tiled_join(offsets, samples, "vertex")
        .groupBy(*samples.columns)
        .agg(
            (
                F.col("nth") + F.count_if(F.col("strangers_before") <= F.col("nth"))
            ).alias("place")
        )
        .join(
            vertices.withColumnRenamed("vertex", "stranger"), ["component_id", "place"]
        )
    )
    endpoints = pairs.select(
        "pair", F.posexplode(F.array("vertex", "stranger")).alias("end", "vertex")
    )
    return materialize(
        endpoints.select((2 * F.col("pair") + F.col("end")).alias("search"), "vertex")
    )
