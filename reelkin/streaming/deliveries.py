"""Streaming jobs that incrementally update tables from purchase and adjacency list files.

Each job processes the files that arrived since its last run with the same ``out`` directory, and
returns the cumulative result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.graph.edges import directed_degrees, directed_edges
from reelkin.sources.delimited import parse_positional
from reelkin.sources.graph_text import (
    bad_adjacency_lines,
    parse_adjacency,
    valid_adjacency_lists,
)
from reelkin.sources.layouts import PURCHASES
from reelkin.sources.lines import select_accepted, materialize_parsed, select_rejected
from reelkin.sources.tables import Data, load_stream
from reelkin.storage.layouts import CUSTOMER_SPEND, DEGREES, DISTINCT_EDGES
from reelkin.storage.output import Output
from reelkin.storage.running import RunningTable
from reelkin.storage.scratch import materialize
from reelkin.streaming.batches import process_available_batches, filter_new_rows


def stream_spend_by_customer(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Maintain each customer's exact total spend, purchase count and refund total."""

    def summarise(parsed: DataFrame) -> DataFrame:
        return (
            select_accepted(parsed)
            .groupBy("customer_id")
            .agg(
                F.sum("amount").alias("total"),
                F.count("*").alias("purchase_count"),
                F.sum(F.least("amount", F.lit(0))).alias("refund_total"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize_parsed(parse_positional(batch_df, PURCHASES))
        output.quarantine(f"purchase_lines/batch-{batch_id}", select_rejected(parsed))
        totals.add(batch_id, summarise(parsed))

    stream = load_stream(spark, data, "purchase_lines")
    output = Output(spark, out, strict)
    totals = RunningTable(output.table("customer_spend"), CUSTOMER_SPEND)
    process_available_batches(stream, output, "customer_spend", process_batch)
    return totals.read()


def stream_vertex_degree(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Maintain each vertex's out-degree, in-degree and count of distinct out-neighbours."""

    def summarise(adjacency_lists: DataFrame, new_edges: DataFrame) -> DataFrame:
        edges_by_source = new_edges.groupBy(F.col("src").alias("vertex"))
        increments = edges_by_source.agg(F.count("*").alias("distinct_out"))
        return (
            directed_degrees(adjacency_lists)
            .join(increments, "vertex", "left")
            .fillna(0, ["distinct_out"])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize_parsed(parse_adjacency(batch_df))
        output.quarantine(f"graph_lines/batch-{batch_id}", bad_adjacency_lines(parsed))
        adjacency_lists = valid_adjacency_lists(parsed)
        new_edges = materialize(
            filter_new_rows(directed_edges(adjacency_lists).distinct(), edges)
        )
        # Commit the edges last, so that a replayed batch detects the same new edges.
        degrees.add(batch_id, summarise(adjacency_lists, new_edges))
        edges.add(batch_id, new_edges)

    stream = load_stream(spark, data, "graph_lines")
    output = Output(spark, out, strict)
    edges = RunningTable(output.table("distinct_edges"), DISTINCT_EDGES)
    degrees = RunningTable(output.table("degrees"), DEGREES)
    process_available_batches(stream, output, "degrees", process_batch)
    return degrees.read()
