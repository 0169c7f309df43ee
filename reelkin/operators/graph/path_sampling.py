"""Shortest-path sampling in an undirected graph, using batched breadth-first search (BFS).

Each vertex that a ``search`` reaches stores the number of shortest ``paths`` to it and one ``path``
sampled uniformly from them, so no backward pass is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import union_by_name
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)


class PathSampler:
    """Samples shortest paths of at most ``max_hops``, given a graph and its ``degrees``."""

    def __init__(self, graph: Adjacency, degrees: DataFrame, max_hops: int):
        self._graph = graph
        self._degrees = degrees
        self._max_hops = max_hops

    def between(self, endpoints: DataFrame) -> DataFrame:
        """Sample one shortest ``path`` per reachable pair using bidirectional BFS.

        Searches 2n and 2n + 1 start at the endpoints of pair n. Always expanding the cheaper of
        the two frontiers visits only a small part of a well-connected graph.
        """
        state = materialize(_init_searches(endpoints))
        hop_results = []
        for hops in range(self._max_hops + 1):
            hop_result, metrics = materialize_with_metrics(
                _evaluate_frontiers(state, self._degrees),
                cost=F.sum(F.when(F.col("grower").isNotNull(), F.col("cost"))),
            )
            hop_results.append(hop_result)
            if not metrics["cost"] or hops == self._max_hops:
                break
            searches_to_expand = hop_result.select("pair", "grower").dropna()
            active_state = lookup_join(
                state.withColumn("pair", _pair_id()), searches_to_expand, "pair"
            )
            prev_state = state
            state = materialize(
                self._advance(active_state, F.col("search") == F.col("grower"))
            )
            delete_scratch_tables(prev_state)
        return read_scratch_tables(hop_results).dropna(subset="path")

    def out_of(self, sources: DataFrame) -> DataFrame:
        """Sample one shortest ``path`` from each source ``vertex`` to every vertex it reaches."""
        state = _init_searches(
            sources.select(F.col("vertex").alias("search"), "vertex")
        )
        states = []
        for _ in range(self._max_hops):
            state, metrics = materialize_with_metrics(
                self._advance(state, F.lit(True)), reached=F.count_if("is_frontier")
            )
            states.append(state)
            if not metrics["reached"]:
                break
        return read_scratch_tables(states).where("is_frontier")

    def _advance(self, state: DataFrame, should_expand: Column) -> DataFrame:
        """Expand the frontiers of the searches matching ``should_expand`` by one hop.

        A search keeps only its frontier and the previous level, as no edge leads further back.
        """
        columns = ["search", "vertex", "paths", "path"]
        expanding_state = state.where(should_expand)
        frontier = expanding_state.where("is_frontier").select(columns)
        path = F.array_append(_sample_path("search", "vertex"), F.col("vertex"))
        next_frontier = (
            self._graph.send(frontier)
            .groupBy("search", "vertex")
            .agg(F.sum("paths").alias("paths"), path.alias("path"))
            .join(expanding_state, ["search", "vertex"], "anti")
            .withColumn("is_frontier", F.lit(True))
        )
        visited = frontier.select("search", "vertex", F.lit(False).alias("is_frontier"))
        return union_by_name(
            [
                next_frontier,
                visited,
                state.where(~should_expand).select(*columns, "is_frontier"),
            ]
        )


def _pair_id() -> Column:
    return F.shiftright("search", 1).alias("pair")


def _init_searches(searches: DataFrame) -> DataFrame:
    initial_cols = {
        "paths": F.lit(1.0),
        "path": F.array("vertex"),
        "is_frontier": F.lit(True),
    }
    return searches.withColumns(initial_cols)


def _evaluate_frontiers(state: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return, per ``pair``, a ``path`` if its frontiers meet, or else the search to expand next.

    That search (``grower``) is the one whose frontier has fewer edges (``cost``). It is null if
    either frontier is empty.
    """

    def get_side_value(side: int, col_name: str) -> Column:
        return F.max(F.when(F.col("search") % 2 == side, F.col(col_name)))

    path_suffix = F.slice(
        F.reverse(get_side_value(1, "path")), 2, F.array_size(get_side_value(1, "path"))
    )
    costs = [F.sum(f"cost{side}") for side in (0, 1)]
    search_to_expand = 2 * F.col("pair") + (costs[1] < costs[0]).cast("int")
    return (
        state.where("is_frontier")
        .join(degrees, "vertex")
        .groupBy(_pair_id(), "vertex")
        .agg(
            F.concat(get_side_value(0, "path"), path_suffix).alias("path"),
            (get_side_value(0, "paths") * get_side_value(1, "paths")).alias("paths"),
            *(
                get_side_value(side, "neighbor_count").alias(f"cost{side}")
                for side in (0, 1)
            ),
        )
        .groupBy("pair")
        .agg(
            _sample_path("pair").alias("path"),
            F.when(F.count("path") == 0, search_to_expand).alias("grower"),
            F.least(*costs).alias("cost"),
        )
    )


def _sample_path(*seed_cols: str) -> Column:
    """Return an aggregate that samples one ``path`` per group, weighted by ``paths``.

    Sampling uses a hash of the row, so the result is deterministic across task retries.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*seed_cols, "path"), 11) + 1) / 2.0**53
    return F.min_by("path", -F.log(uniform) / F.col("paths"))
