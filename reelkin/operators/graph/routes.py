"""Shortest paths between two vertices using bidirectional breadth-first search.

Always expanding the smaller frontier visits only a small part of a well-connected graph.
The frontiers can then be broadcast, and the adjacency lists are only scanned, never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.traversal import MAX_HOPS, single_vertex
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import union_by_name
from reelkin.storage.scratch import materialize_with_metrics


def find_last_hop_edges(
    adjacency: DataFrame, start: int, target: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the target's predecessors on shortest paths from ``start``, within ``max_hops``.

    ``arrivals`` counts each predecessor's edges to the target, and ``hops`` is the total path
    length. If ``start`` equals ``target``, this finds the shortest cycles. ``adjacency`` is
    scanned once per hop, so it should be materialized.
    """
    origin = single_vertex(adjacency.sparkSession, start)
    return _bidirectional_search(adjacency, origin, start, target, max_hops)


def find_lexicographic_shortest_path(
    adjacency: DataFrame, start: int, target: int, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the lexicographically smallest shortest path, if any, as ``(step, vertex)`` rows.

    The smallest path to a vertex extends the smallest path to one of its predecessors, so each
    vertex only needs to propagate one path.
    """
    origin = single_vertex(adjacency.sparkSession, start).withColumn(
        "path", F.array("vertex")
    )
    last_hop = _bidirectional_search(adjacency, origin, start, target, max_hops)
    path = last_hop.agg(
        F.array_append(F.min("path"), F.lit(target).cast("bigint")).alias("path")
    )
    return path.select(F.posexplode("path").alias("step", "vertex"))


def _bidirectional_search(
    adjacency: DataFrame, origin: DataFrame, start: int, target: int, max_hops: int
) -> DataFrame:
    """Propagate the origin row along all shortest paths to the target's predecessors.

    ``fwd_levels`` holds vertices by distance from the origin, and ``bwd_levels`` by distance to
    the target. Once the two frontiers intersect, the forward rows are propagated through the
    backward levels to complete the paths.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")

    def expand_forward(frontier: DataFrame) -> DataFrame:
        joined = lookup_join(adjacency, frontier.select(origin.columns), "vertex")
        expanded = joined.withColumn("vertex", F.explode("neighbors"))
        if "path" in origin.columns:
            expanded = expanded.withColumn(
                "path", F.array_append("path", F.col("vertex"))
            )
        return expanded.select(origin.columns)

    def expand_backward(frontier: DataFrame) -> DataFrame:
        edges = adjacency.select("vertex", F.explode("neighbors").alias("dst"))
        return lookup_join(
            edges, frontier.selectExpr("vertex AS dst"), "dst", "semi"
        ).drop("dst")

    seeds, metrics = _initial_frontiers(adjacency, start, target)
    fwd_levels = [origin]
    bwd_levels = [seeds.select("vertex", "arrivals").dropna()]
    fwd_size = 1
    bwd_size = metrics["behind"]
    intersects = metrics["direct"]
    if not intersects and max_hops > 1:
        first_hop = seeds.where(F.col("ahead") & (F.col("vertex") != start))
        fwd_levels.append(
            first_hop.withColumn("path", F.array(F.lit(start), "vertex"))[
                origin.columns
            ]
        )
        fwd_size = metrics["ahead"]
        intersects = metrics["met"]
    while (
        not intersects
        and fwd_size
        and bwd_size
        and len(fwd_levels) + len(bwd_levels) <= max_hops
    ):
        if fwd_size <= bwd_size:
            level, fwd_size, intersects = _next_frontier(
                expand_forward(fwd_levels[-1]), fwd_levels, bwd_levels[-1]
            )
            fwd_levels.append(level)
        else:
            level, bwd_size, intersects = _next_frontier(
                expand_backward(bwd_levels[-1]), bwd_levels, fwd_levels[-1]
            )
            bwd_levels.append(level)

    frontier = (fwd_levels[-1] if intersects else origin.limit(0)).select(
        origin.columns
    )
    for level in reversed(bwd_levels[1:-1]):
        frontier = _min_row_per_vertex(
            expand_forward(frontier), _flag_vertices(level, "on_the_way")
        ).where("on_the_way")
    last_hop = _min_row_per_vertex(
        expand_forward(frontier) if len(bwd_levels) > 1 else frontier, bwd_levels[0]
    ).dropna()
    return last_hop.withColumn("hops", F.lit(len(fwd_levels) + len(bwd_levels) - 1))


def _initial_frontiers(
    adjacency: DataFrame, start: int, target: int
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the first frontier in each direction and return it with count metrics.

    ``ahead`` flags the successors of ``start``; ``arrivals`` counts a vertex's edges to ``target``.
    """
    successors = adjacency.where(F.col("vertex") == start).select(
        F.explode("neighbors").alias("vertex")
    )
    edge_count = F.size("neighbors") - F.size(F.array_remove("neighbors", target))
    predecessors = adjacency.where(F.array_contains("neighbors", target)).select(
        "vertex", edge_count.alias("n")
    )
    is_successor = F.isnotnull("ahead")
    is_predecessor = F.isnotnull("arrivals")
    return materialize_with_metrics(
        union_by_name([_flag_vertices(successors, "ahead"), predecessors])
        .groupBy("vertex")
        .agg(F.min("ahead").alias("ahead"), F.sum("n").alias("arrivals")),
        ahead=F.count_if(is_successor),
        behind=F.count_if(is_predecessor),
        direct=F.count_if(is_predecessor & (F.col("vertex") == start)),
        met=F.count_if(is_predecessor & is_successor),
    )


def _next_frontier(
    candidates: DataFrame, visited_levels: list[DataFrame], opposite_frontier: DataFrame
) -> tuple[DataFrame, int, bool]:
    """Return the materialized next frontier, its size, and whether the two frontiers intersect."""
    flagged = _min_row_per_vertex(
        candidates,
        _flag_vertices(union_by_name(visited_levels), "visited"),
        _flag_vertices(opposite_frontier, "met"),
    )
    level, metrics = materialize_with_metrics(
        flagged.where(F.isnull("visited")).drop("visited"),
        rows=F.count("*"),
        met=F.count("met"),
    )
    return level, metrics["rows"], metrics["met"] > 0


def _min_row_per_vertex(candidates: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Return each column's minimum per candidate vertex, including columns from ``lookup_dfs``.

    A single union and aggregation avoids a separate join for each lookup table.
    """
    combined = union_by_name(
        [candidates.withColumn("arrived", F.lit(True)), *lookup_dfs]
    )
    min_exprs = [F.min(name).alias(name) for name in combined.drop("vertex").columns]
    return combined.groupBy("vertex").agg(*min_exprs).where("arrived").drop("arrived")


def _flag_vertices(level: DataFrame, flag_col: str) -> DataFrame:
    return level.select("vertex", F.lit(True).alias(flag_col))
