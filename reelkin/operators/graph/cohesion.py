"""Triangle and common-neighbour counts for undirected graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.edges import neighbor_counts, drop_null_neighbors
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import repartition_across_cores
from reelkin.storage.scratch import materialize


def count_triangles(links: DataFrame) -> DataFrame:
    """Return each vertex's ``neighbor_count`` and the number of ``triangles`` that contain it.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * number of edges), even for hubs, and finds each triangle exactly once.
    """
    links = materialize(links)
    degrees = materialize(neighbor_counts(links))
    with_degrees = lookup_join(
        drop_null_neighbors(links), degrees.toDF("vertex", "own"), "vertex"
    )
    with_degrees = lookup_join(
        with_degrees, degrees.toDF("neighbor", "other"), "neighbor"
    )
    oriented_lists = materialize(
        with_degrees.where(F.struct("own", "vertex") < F.struct("other", "neighbor"))
        .groupBy("vertex")
        .agg(F.collect_list("neighbor").alias("above"))
    )
    oriented_edges = repartition_across_cores(oriented_lists).withColumn(
        "neighbor", F.explode("above")
    )
    triangles = lookup_join(
        oriented_edges, oriented_lists.toDF("neighbor", "beyond"), "neighbor"
    ).select(
        "vertex",
        "neighbor",
        F.explode(F.array_intersect("above", "beyond")).alias("apex"),
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("vertex", "neighbor", "apex")).alias("vertex")
    )
    triangle_counts = triangle_vertices.groupBy("vertex").agg(
        F.count("*").alias("triangles")
    )
    return degrees.join(triangle_counts, "vertex", "left").fillna(0, ["triangles"])


def count_common_neighbors(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the neighbours ``shared`` by each source and every ``candidate`` two hops away.

    Intended for a small set of source vertices.
    """
    first_hop = materialize(
        lookup_join(drop_null_neighbors(links), sources, "vertex", "semi")
    )
    second_hop = drop_null_neighbors(links).select(
        F.col("vertex").alias("candidate"), "neighbor"
    )
    return (
        lookup_join(second_hop, first_hop, "neighbor")
        .where(F.col("candidate") != F.col("vertex"))
        .groupBy("vertex", "candidate")
        .agg(F.count("*").alias("shared"))
        .join(
            first_hop.withColumnRenamed("neighbor", "candidate"),
            ["vertex", "candidate"],
            "anti",
        )
    )
