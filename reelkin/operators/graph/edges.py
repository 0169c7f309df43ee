"""Edge and degree tables derived from adjacency lists (rows of ``vertex`` and ``neighbors``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.ranking import top_k


def directed_edges(adj_lists: DataFrame) -> DataFrame:
    """Return a ``src``, ``dst`` row per listed neighbour, including duplicates and self-loops."""
    return adj_lists.select(
        F.col("vertex").alias("src"), F.explode("neighbors").alias("dst")
    )


def out_degrees(adj_lists: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``line_count`` of every vertex that has an adjacency list."""
    degree = F.sum(F.size("neighbors")).alias("degree")
    return adj_lists.groupBy("vertex").agg(degree, F.count("*").alias("line_count"))


def top_k_by_degree(
    degrees: DataFrame, k: int, degree_col: str = "degree"
) -> DataFrame:
    """Return the ``k`` highest-degree vertices, breaking ties by highest id."""
    return top_k(degrees, [F.desc(degree_col), F.desc("vertex")], k)


def find_hubs(adj_lists: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vertices by out-degree, excluding those with no outgoing edges."""
    return top_k_by_degree(out_degrees(adj_lists).where(F.col("degree") > 0), k).drop(
        "line_count"
    )


def directed_degrees(adj_lists: DataFrame) -> DataFrame:
    """Return the ``out_degree`` and ``in_degree`` of every vertex in the adjacency lists."""
    occurrences = adj_lists.select(
        F.size("neighbors").alias("listed"),
        F.posexplode(F.concat(F.array("vertex"), "neighbors")).alias("place", "vertex"),
    )
    is_source = F.col("place") == 0
    return occurrences.groupBy("vertex").agg(
        F.sum(F.when(is_source, F.col("listed")).otherwise(0)).alias("out_degree"),
        F.count_if(~is_source).alias("in_degree"),
    )


def symmetrize_edges(adj_lists: DataFrame) -> DataFrame:
    """Return each adjacent ``vertex`` and ``neighbor`` pair in both directions.

    ``out`` and ``in`` count the outgoing and incoming edges. Self-loops and isolated vertices
    appear with a null neighbour, so every vertex in the input has a row.
    """
    edges = adj_lists.select("vertex", F.explode_outer("neighbors").alias("dst"))
    src = F.col("vertex")
    dst = F.coalesce("dst", "vertex")
    count = F.col("dst").isNotNull().cast("int")
    zero = F.lit(0)
    directions = [
        F.struct(
            vertex.alias("vertex"),
            F.nullif(neighbor, vertex).alias("neighbor"),
            out_count.alias("out"),
            in_count.alias("in"),
        )
        for vertex, neighbor, out_count, in_count in [
            (src, dst, count, zero),
            (dst, src, zero, count),
        ]
    ]
    return (
        edges.select(F.inline(F.array(*directions)))
        .groupBy("vertex", "neighbor")
        .agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    )


def to_undirected(adj_lists: DataFrame) -> DataFrame:
    """Return the simple undirected graph as *links*: distinct ``vertex``, ``neighbor`` rows.

    See ``symmetrize_edges`` for how self-loops and isolated vertices are represented.
    """
    return symmetrize_edges(adj_lists).select("vertex", "neighbor")


def drop_null_neighbors(links: DataFrame) -> DataFrame:
    """Drop rows with a null ``neighbor``."""
    return links.where(F.col("neighbor").isNotNull())


def neighbor_counts(links: DataFrame) -> DataFrame:
    """Return each vertex's ``neighbor_count``."""
    return links.groupBy("vertex").agg(F.count("neighbor").alias("neighbor_count"))
