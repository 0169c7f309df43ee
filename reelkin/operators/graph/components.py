"""Connected components and community detection for undirected graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each vertex's ``component_id`` (its component's minimum id) and ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex merges into the one
    with the smallest hash among itself and its neighbours, which shrinks the graph by a constant
    factor. The number of iterations is logarithmic in the graph's size, regardless of diameter.
    """
    links = materialize(links).withColumn("neighbor", F.coalesce("neighbor", "vertex"))
    links = links.where(F.col("vertex") <= F.col("neighbor"))
    leader_maps = [_assign_leaders(links, seed=0)]
    remaining_edges, num_edges = _contract_graph(links, leader_maps[-1])
    while num_edges:
        leader_maps.append(_assign_leaders(remaining_edges, seed=len(leader_maps)))
        contracted, num_edges = _contract_graph(remaining_edges, leader_maps[-1])
        delete_scratch_tables(remaining_edges)
        remaining_edges = contracted

    # Later mappings are smaller, so resolve them first.
    roots = leader_maps.pop()
    while leader_maps:
        roots = materialize(_resolve_leaders(leader_maps.pop(), roots))
    components = roots.groupBy("leader").agg(
        F.min("vertex").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, "leader").drop("leader")


def detect_communities(links: DataFrame, iterations: int) -> DataFrame:
    """Compute each vertex's ``community`` and ``community_size`` by synchronous label propagation.

    Each vertex adopts the most frequent label among itself and its neighbours, breaking ties by
    the largest label.
    """
    links = materialize(links)
    labels = materialize(
        links.select("vertex", F.col("vertex").alias("community")).distinct()
    )
    top_label = F.max(F.struct("count", "community"))["community"].alias("community")
    with Adjacency.of_links(links) as graph:
        for _ in range(iterations):
            label_counts = (
                graph.send(labels).union(labels).groupBy("vertex", "community").count()
            )
            prev_labels, labels = labels, materialize(
                label_counts.groupBy("vertex").agg(top_label)
            )
            delete_scratch_tables(prev_labels)
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community").select(
        "vertex", "community", "community_size"
    )


def _assign_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map both endpoints of every edge to a ``leader`` at most two hops away."""

    def hash_vertex(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    lower_hash_endpoint = F.when(
        hash_vertex("vertex") < hash_vertex("neighbor"), F.col("vertex")
    )
    one_hop_leaders = (
        links.withColumn("better", lower_hash_endpoint.otherwise(F.col("neighbor")))
        .select(F.explode(F.array("vertex", "neighbor")).alias("vertex"), "better")
        .groupBy("vertex")
        .agg(F.min_by("better", hash_vertex("better")).alias("leader"))
    )
    return materialize(_resolve_leaders(one_hop_leaders, one_hop_leaders))


def _resolve_leaders(leader_map: DataFrame, next_leader_map: DataFrame) -> DataFrame:
    """Replace each leader with its own leader in ``next_leader_map``, if it has one."""
    joined = lookup_join(
        leader_map, next_leader_map.toDF("leader", "next"), "leader", "left"
    )
    return joined.select("vertex", F.coalesce("next", "leader").alias("leader"))


def _contract_graph(links: DataFrame, leader_map: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated edges between different leaders, and their count."""
    with_leaders = lookup_join(links, leader_map.toDF("vertex", "this"), "vertex")
    with_leaders = lookup_join(
        with_leaders, leader_map.toDF("neighbor", "that"), "neighbor"
    )
    leader_edges = with_leaders.where(F.col("this") != F.col("that")).select(
        F.least("this", "that").alias("vertex"),
        F.greatest("this", "that").alias("neighbor"),
    )
    contracted, metrics = materialize_with_metrics(
        leader_edges.distinct(), links=F.count("*")
    )
    return contracted, metrics["links"]
