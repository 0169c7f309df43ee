"""Jobs that compute degrees (co-appearances) in the character graph and normalize its files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.operators.graph.edges import (
    top_k_by_degree,
    symmetrize_edges,
    find_hubs,
    out_degrees,
    drop_null_neighbors,
)
from reelkin.operators.layout import create_literal_df
from reelkin.operators.ranking import assign_chunks
from reelkin.sources.graph_text import (
    adjacency_lists,
    bad_adjacency_lines,
    quarantine_and_lookup_names,
    parse_adjacency,
    vertex_names,
    with_names,
)
from reelkin.sources.lines import select_accepted, materialize_aggregates
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize


def vertex_degree(spark: SparkSession, data: Data) -> DataFrame:
    """Return the name and degree of every character that has an adjacency list."""
    degrees = out_degrees(adjacency_lists(load(spark, data, "graph_lines")))
    degrees_with_names = degrees.join(
        vertex_names(load(spark, data, "name_lines")), "vertex", "left"
    )
    return degrees_with_names.select("vertex", "name", "degree", "line_count")


def greatest_degree(spark: SparkSession, data: Data) -> DataFrame:
    """Return the id and degree of the highest-degree character, breaking ties by highest id."""
    degrees = out_degrees(adjacency_lists(load(spark, data, "graph_lines")))
    return top_k_by_degree(degrees, 1).select("vertex", "degree")


def most_connected_vertex(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Report the name and degree of the character with the most co-appearances."""
    output = Output(spark, out, strict)
    degree = F.sum(F.array_size("neighbors")).alias("degree")
    summary = materialize_aggregates(
        parse_adjacency(load(spark, data, "graph_lines")), "src", degree
    )
    output.quarantine("graph_lines", bad_adjacency_lines(summary))
    top_row = top_k_by_degree(
        select_accepted(summary).withColumnRenamed("src", "vertex"), 1
    ).first()
    (name,) = quarantine_and_lookup_names(
        output, load(spark, data, "name_lines"), top_row and top_row.vertex
    )

    rows = [(top_row.vertex, name, top_row.degree)] if top_row else []
    lines = [
        f"{name or v} is the best connected, with {n} co-appearances"
        for v, _, n in rows
    ]
    output.report("most_connected_vertex", lines)
    return create_literal_df(spark, "vertex bigint, name string, degree bigint", rows)


def named_hubs(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return the top ``k`` characters by degree with their names (null if missing)."""
    hubs = find_hubs(adjacency_lists(load(spark, data, "graph_lines")), k)
    hubs_with_names = with_names(hubs, load(spark, data, "name_lines"))
    return (
        hubs_with_names.select("rank", "vertex", "name", "degree")
        .orderBy("rank")
        .limit(k)
    )


def vertex_name(spark: SparkSession, data: Data, vertex: int = 5306) -> DataFrame:
    """Look up a character's name. The result is empty if it has none."""
    return vertex_names(load(spark, data, "name_lines")).where(
        F.col("vertex") == vertex
    )


def degree_distribution(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the distributions of out-degree, in-degree and distinct neighbor count."""
    measures = {"out": F.sum("out"), "in": F.sum("in"), "distinct": F.count("neighbor")}
    # A graph with E edges has fewer than 2 * sqrt(E) + 1 distinct degrees, which bounds this window.
    degree_window = Window.partitionBy("measure").orderBy(F.desc("degree"))
    return (
        symmetrize_edges(adjacency_lists(load(spark, data, "graph_lines")))
        .groupBy("vertex")
        .agg(*(degree.alias(name) for name, degree in measures.items()))
        .unpivot([], list(measures), "measure", "degree")
        .groupBy("measure", "degree")
        .agg(F.count("*").alias("vertex_count"))
        .withColumn("at_least_count", F.sum("vertex_count").over(degree_window))
    )


def adjacency_rewrite(
    spark: SparkSession, data: Data, per_line: int = 500, out: str | None = None
) -> DataFrame:
    """Write symmetric, deduplicated, sorted adjacency lists in chunks of ``per_line`` neighbors."""
    edges = materialize(
        symmetrize_edges(adjacency_lists(load(spark, data, "graph_lines"))).drop("in")
    )
    chunked_edges = assign_chunks(
        drop_null_neighbors(edges), ["neighbor"], ["vertex"], per_line
    )
    # Assign null-neighbor rows to the first chunk so that isolated vertices still get a line.
    null_neighbors = edges.where(F.col("neighbor").isNull()).withColumn("run", F.lit(0))
    ids = F.concat(F.array("vertex"), F.sort_array(F.collect_list("neighbor")))
    lines = materialize(
        chunked_edges.unionByName(null_neighbors)
        .groupBy("vertex", F.col("run").cast("int").alias("chunk"))
        .agg(
            F.array_join(ids.cast("array<string>"), " ").alias("line"),
            F.count("neighbor").cast("int").alias("neighbor_count"),
            F.count(F.when(F.col("out") == 0, F.col("neighbor")))
            .cast("int")
            .alias("added_count"),
        )
    )
    with Output(spark, out).table("adjacency").new_version() as path:
        lines.select("line").write.text(path)
    return lines
