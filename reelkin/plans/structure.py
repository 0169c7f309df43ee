"""Centrality, cohesion and community detection jobs for the character graph.

PageRank uses the directed edges as listed. The other jobs ignore direction, duplicate edges and
self-loops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.graph.betweenness import estimate_betweenness
from reelkin.operators.graph.centrality import compute_pagerank
from reelkin.operators.graph.cohesion import count_common_neighbors, count_triangles
from reelkin.operators.graph.components import (
    detect_communities,
    find_connected_components,
)
from reelkin.operators.graph.cores import compute_core_numbers
from reelkin.operators.graph.edges import (
    top_k_by_degree,
    neighbor_counts,
    to_undirected,
)
from reelkin.operators.ranking import top_k_per_group
from reelkin.plans.paths import START
from reelkin.sources.graph_text import adjacency_lists
from reelkin.sources.tables import Data, load
from reelkin.storage.scratch import materialize


def pagerank(spark: SparkSession, data: Data, iterations: int = 10) -> DataFrame:
    """Compute each character's PageRank over the whole graph."""
    return compute_pagerank(
        adjacency_lists(load(spark, data, "graph_lines")), iterations
    )


def personalized_pagerank(
    spark: SparkSession, data: Data, source: int = START, iterations: int = 10
) -> DataFrame:
    """Compute personalized PageRank from ``source``, keeping characters with a positive score."""
    adjacency = adjacency_lists(load(spark, data, "graph_lines"))
    return compute_pagerank(adjacency, iterations, source).where(F.col("score") > 0)


def connected_components(spark: SparkSession, data: Data) -> DataFrame:
    """Find the connected components of the character co-appearance graph."""
    return find_connected_components(_load_undirected_edges(spark, data))


def label_communities(
    spark: SparkSession, data: Data, iterations: int = 10
) -> DataFrame:
    """Detect character communities using label propagation."""
    return detect_communities(_load_undirected_edges(spark, data), iterations)


def triangle_clustering(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each character's triangle count and local clustering coefficient."""
    degree = F.col("neighbor_count").cast("double")
    coefficient = F.try_divide(2 * F.col("triangles"), degree * (degree - 1))
    return count_triangles(_load_undirected_edges(spark, data)).withColumn(
        "clustering", F.zeroifnull(coefficient)
    )


def core_numbers(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each character's core number in the k-core decomposition."""
    return compute_core_numbers(_load_undirected_edges(spark, data))


def approx_betweenness(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each character's betweenness centrality."""
    return estimate_betweenness(_load_undirected_edges(spark, data))


def link_suggestions(
    spark: SparkSession, data: Data, subjects: int = 10, k: int = 10
) -> DataFrame:
    """Predict links for the highest-degree characters, ranked by common neighbour count."""
    edges = _load_undirected_edges(spark, data)
    degrees = materialize(neighbor_counts(edges))
    top_vertices = materialize(
        top_k_by_degree(degrees, subjects, "neighbor_count").drop("rank")
    )
    candidates = count_common_neighbors(edges, top_vertices)
    top_candidates = top_k_per_group(
        candidates, "vertex", [F.desc("shared"), "candidate"], k
    )
    union_size = F.col("neighbor_count") + F.col("candidate_count") - F.col("shared")
    # The broadcast side has at most subjects * k rows.
    return (
        degrees.toDF("candidate", "candidate_count")
        .join(F.broadcast(top_candidates.join(top_vertices, "vertex")), "candidate")
        .withColumn("jaccard", F.col("shared") / union_size)
        .select("vertex", "rank", "candidate", "shared", "jaccard")
    )


def _load_undirected_edges(spark: SparkSession, data: Data) -> DataFrame:
    return materialize(to_undirected(adjacency_lists(load(spark, data, "graph_lines"))))
