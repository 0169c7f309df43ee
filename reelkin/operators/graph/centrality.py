"""Centrality and distance metrics: PageRank, closeness and the neighbourhood function."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.graph.edges import directed_degrees, directed_edges, find_hubs
from reelkin.operators.graph.traversal import MAX_HOPS, reach, single_vertex
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import create_literal_df, union_by_name
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)

DAMPING = 0.85
# HyperLogLog sketches with 2^10 registers have a standard error of about 3%.
SKETCH_BITS = 10
# Four landmarks give at most (hops + 1)^4 distance vectors, which limits the number of
# lower-bound sketches to broadcast.
NUM_LANDMARKS = 4
# Radix for packing the landmark distances, chosen so that they all fit in one bigint.
_BASE = 1 << 15


def compute_pagerank(
    adj_lists: DataFrame, iterations: int, source: int | None = None
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` over a fixed number of iterations. Scores sum to 1.

    The random walk restarts at ``source`` if given (personalized PageRank), and otherwise at a
    uniformly random vertex. It also restarts from dangling vertices, which have no outgoing edges.
    """
    adj_lists = materialize(adj_lists)
    vertices = directed_degrees(adj_lists).select("vertex", "out_degree")
    if source is not None:
        with_source = union_by_name(
            [vertices, single_vertex(adj_lists.sparkSession, source)]
        ).fillna(0)
        vertices = with_source.groupBy("vertex").agg(
            F.sum("out_degree").alias("out_degree")
        )

    is_dangling = F.col("out_degree") == 0
    restart_weight = (
        F.lit(1.0) if source is None else (F.col("vertex") == source).cast("double")
    )
    checkpoint, weight_metrics = materialize_with_metrics(
        vertices,
        total=F.sum(restart_weight),
        stuck=F.sum(F.when(is_dangling, restart_weight)),
    )
    total_weight = weight_metrics["total"] or 1.0
    dangling_mass = (weight_metrics["stuck"] or 0.0) / total_weight
    scores = checkpoint.withColumn("score", restart_weight / total_weight)

    with Adjacency(adj_lists) as graph:
        for _ in range(iterations):
            contributions = scores.where(~is_dangling & (F.col("score") > 0)).select(
                "vertex", (F.col("score") / F.col("out_degree")).alias("share")
            )
            incoming_mass = F.coalesce(F.sum("share"), F.lit(0.0))
            restart_mass = restart_weight * (
                (1 - DAMPING + DAMPING * dangling_mass) / total_weight
            )
            scores, metrics = materialize_with_metrics(
                union_by_name([graph.send(contributions), scores.drop("score")])
                .groupBy("vertex")
                .agg(
                    F.max("out_degree").alias("out_degree"),
                    (DAMPING * incoming_mass + restart_mass).alias("score"),
                ),
                stuck=F.sum(F.when(is_dangling, F.col("score"))),
            )
            delete_scratch_tables(checkpoint)
            checkpoint, dangling_mass = scores, metrics["stuck"] or 0.0
    return scores.select("vertex", "score")


def compute_closeness(
    graph: Adjacency, sources: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Add distance statistics to at most 64 source vertices, numbered from 1 by ``rank``."""
    sources = materialize(sources)
    source_bit = F.expr("shiftleft(1L, rank - 1)")
    levels = reach(graph, sources.withColumn("origins", source_bit), max_hops)
    distance = F.col("distance")
    count = F.col("count")
    distance_stats = (
        levels.where(distance > 0)
        .groupBy("origins", "distance")
        .count()
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(64))))
        .where(F.col("origins").bitwiseAND(source_bit) != 0)
        .groupBy("rank")
        .agg(
            F.sum(count).alias("reached"),
            F.sum(F.when(distance <= 2, count)).alias("within_two"),
            (F.sum(count * distance) / F.sum(count)).alias("mean_distance"),
            F.max(distance).alias("max_distance"),
            F.sum(count / distance).alias("harmonic"),
        )
    )
    with_stats = sources.join(distance_stats, "rank", "left")
    return with_stats.fillna(0, ["reached", "within_two", "harmonic"])


def estimate_reachable_pairs(
    adj_lists: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return a ``pair_estimate`` of the ordered vertex pairs within each number of ``hops``.

    Implements HyperANF (Boldi, Rosa and Vigna, 2011). Each vertex keeps a HyperLogLog sketch of
    the vertices that reach it, and propagates it for as long as it keeps growing.

    After a few hops, most of a sketch's contents arrive through a few landmark hubs. That lower
    bound (``floor``) is identical for all vertices with the same landmark distance vector
    (``ring``), so it is stored once per vector. A vertex's sketch is sent or stored only if it
    adds to the lower bound.
    """
    adj_lists = materialize(adj_lists)
    landmarks = materialize(
        find_hubs(adj_lists, NUM_LANDMARKS).select("vertex", "rank")
    )
    vertices = _with_landmark_distances(adj_lists, landmarks, max_hops)
    ring_counts, ring_metrics = materialize_with_metrics(
        vertices.groupBy("ring").count(), vertices=F.zeroifnull(F.sum("count"))
    )
    vertex_count = ring_metrics["vertices"]
    initial_sketch = F.hll_sketch_agg("vertex", SKETCH_BITS).alias("sketch")
    size_cols = F.lit(1).alias("size"), F.lit(0).alias("before")
    sketches = materialize(
        vertices.groupBy("vertex", "ring").agg(initial_sketch, *size_cols)
    )
    landmarks = materialize(lookup_join(sketches, landmarks, "vertex"))
    landmark_history = [
        materialize(landmarks.select("rank", F.lit(0).alias("hops"), "sketch"))
    ]

    pair_counts, has_changed = [vertex_count], ~F.col("size").eqNullSafe(
        F.col("before")
    )
    full_sketch = F.coalesce(F.hll_union("floor", "sketch"), "floor", "sketch")
    lower_bound_size = F.zeroifnull("floor_size")
    with Adjacency(_with_neighbor_rings(adj_lists, vertices)) as graph:
        for hops in range(1, max_hops + 1):
            lower_bounds, bound_metrics = materialize_with_metrics(
                _lower_bound_sketches(
                    ring_counts, read_scratch_tables(landmark_history), hops
                ),
                pairs=F.zeroifnull(F.sum(F.col("count") * lower_bound_size)),
            )
            messages = graph.send(
                sketches.where(has_changed).select("vertex", "sketch")
            )
            prev_sketches = sketches
            sketches = materialize(
                union_by_name(
                    [messages.select("vertex.*", "sketch"), sketches.drop("before")]
                )
                .join(F.broadcast(lower_bounds), "ring", "left")
                .where(~full_sketch.eqNullSafe(F.col("floor")))
                .groupBy("vertex", "ring")
                .agg(
                    F.hll_union_agg("sketch").alias("sketch"),
                    F.max("size").alias("before"),
                )
                .withColumn("size", F.hll_sketch_estimate("sketch"))
            )
            extra_pairs, num_changed = (
                sketches.join(F.broadcast(lower_bounds), "ring", "left")
                .agg(
                    F.sum(F.hll_sketch_estimate(full_sketch) - lower_bound_size),
                    F.count_if(has_changed),
                )
                .first()
            )
            landmark_history.append(
                materialize(_landmark_sketches(landmarks, sketches, lower_bounds, hops))
            )
            delete_scratch_tables(prev_sketches, lower_bounds)
            pair_counts.append(
                max(pair_counts[-1], bound_metrics["pairs"] + (extra_pairs or 0))
            )
            if not num_changed and pair_counts[-1] == pair_counts[-2]:
                break
    pair_counts += pair_counts[-1:] * (max_hops + 1 - len(pair_counts))
    rows = [(hops, pairs, vertex_count) for hops, pairs in enumerate(pair_counts)]
    schema = "hops int, pair_estimate bigint, vertex_count bigint"
    return create_literal_df(adj_lists.sparkSession, schema, rows).where(
        F.col("hops") > 0
    )


def _with_landmark_distances(
    adj_lists: DataFrame, landmarks: DataFrame, max_hops: int
) -> DataFrame:
    """Pack each vertex's landmark distances into ``ring``, one digit each, 0 if out of range.

    A landmark counts as one hop from itself, since it retains its sketch from the previous hop.
    """
    landmark_bit = F.expr("shiftleft(1L, rank - 1)")
    vertex_ids = adj_lists.select(
        F.explode(F.concat(F.array("vertex"), "neighbors")).alias("vertex")
    )
    place_values = sum(
        F.getbit("origins", F.lit(n)).cast("bigint") * _BASE**n
        for n in range(NUM_LANDMARKS)
    )
    with Adjacency(adj_lists) as graph:
        levels = reach(
            graph,
            landmarks.withColumn("origins", landmark_bit),
            min(max_hops, _BASE - 1),
        )
        digits = levels.select(
            "vertex", (F.greatest("distance", F.lit(1)) * place_values).alias("ring")
        )
        packed_distances = F.zeroifnull(F.sum("ring")).alias("ring")
        return materialize(
            union_by_name([digits, vertex_ids]).groupBy("vertex").agg(packed_distances)
        )


def _with_neighbor_rings(adj_lists: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return adjacency lists in which each neighbour is a struct of its ``vertex`` and ``ring``."""
    edges = materialize(
        lookup_join(directed_edges(adj_lists), vertices.toDF("dst", "ring"), "dst")
    )
    neighbor_struct = F.struct(F.col("dst").alias("vertex"), "ring")
    return edges.select("src", F.array(neighbor_struct), "dst").toDF(
        "vertex", "neighbors", "line_no"
    )


def _lower_bound_sketches(
    ring_counts: DataFrame, landmark_history: DataFrame, hops: int
) -> DataFrame:
    """Build a sketch per ``ring`` of the vertices that reach it via a landmark within ``hops``."""
    distances = F.array(
        *(F.expr(f"ring div {_BASE**n} % {_BASE}") for n in range(NUM_LANDMARKS))
    )
    return (
        ring_counts.select("*", F.posexplode(distances).alias("place", "distance"))
        .withColumns({"rank": F.col("place") + 1, "hops": hops - F.col("distance")})
        .join(F.broadcast(landmark_history), ["rank", "hops"])
        .groupBy("ring", "count")
        .agg(F.hll_union_agg("sketch").alias("floor"))
        # Normalize the serialized sketch so that a later union that adds nothing is byte-identical.
        .withColumn("floor", F.hll_union("floor", "floor"))
        .withColumn("floor_size", F.hll_sketch_estimate("floor"))
    )


def _landmark_sketches(
    landmarks: DataFrame, sketches: DataFrame, lower_bounds: DataFrame, hops: int
) -> DataFrame:
    """Return each landmark's full sketch: the union of its own sketch and its lower bound."""
    landmark_ranks = F.broadcast(landmarks.select("rank", "vertex", "ring"))
    partial_sketches = [
        sketches.join(landmark_ranks, "vertex").select("rank", "sketch"),
        lower_bounds.join(landmark_ranks, "ring").select(
            "rank", F.col("floor").alias("sketch")
        ),
    ]
    full_sketch = F.hll_union_agg("sketch").alias("sketch")
    return (
        union_by_name(partial_sketches)
        .groupBy("rank")
        .agg(F.lit(hops).alias("hops"), full_sketch)
    )
