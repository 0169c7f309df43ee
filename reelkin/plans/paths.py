"""Distances and paths in the character graph. Edges are treated as directed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.graph.centrality import (
    compute_closeness,
    estimate_reachable_pairs,
)
from reelkin.operators.graph.edges import directed_edges, find_hubs
from reelkin.operators.graph.routes import (
    find_last_hop_edges,
    find_lexicographic_shortest_path,
)
from reelkin.operators.graph.traversal import MAX_HOPS, distances, single_vertex
from reelkin.operators.layout import create_literal_df
from reelkin.sources.graph_text import (
    adjacency_lists,
    bad_adjacency_lines,
    quarantine_and_lookup_names,
    parse_adjacency,
    valid_adjacency_lists,
    with_names,
)
from reelkin.sources.lines import materialize_parsed
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize, materialize_with_metrics

# Default start and target character ids.
START, TARGET = 5306, 173
SEPARATION_COLUMNS = (
    "start_id bigint, target_id bigint, start_name string, target_name string, hops int,"
    " arrivals bigint"
)


def hops_between(
    spark: SparkSession,
    data: Data,
    start: int = START,
    target: int = TARGET,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the distance in ``hops`` (null beyond ``max_hops``) and the last-hop edge count."""
    return last_hops(spark, data, start, target, max_hops).agg(
        F.lit(start).cast("bigint").alias("start_id"),
        F.lit(target).cast("bigint").alias("target_id"),
        *(agg_expr.alias(name) for name, agg_expr in _hop_aggregates().items()),
    )


def degrees_of_separation(
    spark: SparkSession,
    data: Data,
    start: int = START,
    target: int = TARGET,
    max_hops: int = MAX_HOPS,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the number of hops between two characters, along with their names."""
    output = Output(spark, out, strict)
    parsed = materialize_parsed(parse_adjacency(load(spark, data, "graph_lines")))
    output.quarantine("graph_lines", bad_adjacency_lines(parsed))
    names = quarantine_and_lookup_names(
        output, load(spark, data, "name_lines"), start, target
    )
    last_hop_edges = find_last_hop_edges(
        valid_adjacency_lists(parsed), start, target, max_hops
    )
    hops, arrivals = materialize_with_metrics(last_hop_edges, **_hop_aggregates())[
        1
    ].values()

    pair_label = f"{names[0] or start} and {names[1] or target}"
    degrees = hops or f"more than {max_hops}"
    output.report(
        "degrees_of_separation",
        [f"Degrees of separation between {pair_label}: {degrees}"],
    )
    return create_literal_df(
        spark, SEPARATION_COLUMNS, [(start, target, *names, hops, arrivals)]
    )


def last_hops(
    spark: SparkSession,
    data: Data,
    start: int = START,
    target: int = TARGET,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the target's shortest-path predecessors; ``arrivals`` counts their edges to it."""
    return find_last_hop_edges(
        _load_adjacency_lists(spark, data), start, target, max_hops
    )


def shortest_path(
    spark: SparkSession,
    data: Data,
    start: int = START,
    target: int = TARGET,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Return the shortest path between two characters, breaking ties by lowest id at each step."""
    path = find_lexicographic_shortest_path(
        _load_adjacency_lists(spark, data), start, target, max_hops
    )
    path_with_names = with_names(path, load(spark, data, "name_lines"))
    return path_with_names.select("step", "vertex", "name").orderBy("step")


def bfs_distances(
    spark: SparkSession, data: Data, start: int = START, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the distance to every character within ``max_hops`` of ``start``."""
    with Adjacency(_load_adjacency_lists(spark, data)) as graph:
        return distances(graph, single_vertex(spark, start), max_hops)


def expand_neighbors(
    spark: SparkSession, data: Data, frontier_size: int = 10
) -> DataFrame:
    """Expand a frontier of the highest-degree characters by one hop and return the neighbors."""
    adjacency = _load_adjacency_lists(spark, data)
    frontier = [
        row.vertex for row in find_hubs(adjacency, frontier_size).take(frontier_size)
    ]
    return (
        directed_edges(adjacency.where(F.col("vertex").isin(frontier)))
        .groupBy(F.col("dst").alias("vertex"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_distinct("src").cast("int").alias("source_count"),
        )
        .withColumn("in_frontier", F.col("vertex").isin(frontier))
    )


def hub_closeness(
    spark: SparkSession, data: Data, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute closeness centrality for the ten highest-degree characters."""
    adjacency = _load_adjacency_lists(spark, data)
    with Adjacency(adjacency) as graph:
        return compute_closeness(graph, find_hubs(adjacency, 10), max_hops).drop("rank")


def approx_separation_profile(
    spark: SparkSession, data: Data, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Estimate the number of ordered character pairs reachable within each hop count."""
    return estimate_reachable_pairs(_load_adjacency_lists(spark, data), max_hops)


def _hop_aggregates() -> dict[str, Column]:
    return {"hops": F.min("hops"), "arrivals": F.zeroifnull(F.sum("arrivals"))}


def _load_adjacency_lists(spark: SparkSession, data: Data) -> DataFrame:
    return materialize(adjacency_lists(load(spark, data, "graph_lines")))
