"""K-core decomposition of an undirected graph.

Each vertex's ``core`` estimate starts at its degree and is lowered to the h-index of its
neighbours' estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). A vertex
stores those estimates as a histogram (``heard``), so only deltas are sent, and they are
pre-aggregated before they reach a hub. ``before`` is the estimate last sent to the vertex's
neighbours. While updates are pending on many edges, recomputing all histograms is cheaper than
looking them up and updating them incrementally.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import array_sum
from reelkin.operators.graph.adjacency import Adjacency
from reelkin.operators.graph.components import find_connected_components
from reelkin.operators.graph.edges import neighbor_counts
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import num_partitions_for_work
from reelkin.operators.parcels import ROWS_PER_LOT, reduce_by_bucket
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
    read_scratch_tables,
)

# A cascade pass (``_toppled``) costs about as much as this many regular steps, so it runs at this
# interval unless the number of changed vertices is already dropping quickly.
STEPS_PER_TOPPLING = 8
# One incremental histogram update costs about as much as recounting this many edges.
LINKS_PER_UPDATE = 100

_STATE_COLUMNS = ["vertex", "neighbor_count", "core", "before", "heard", "step"]


def compute_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each vertex's ``neighbor_count`` and exact ``core`` number.

    A step with few updates writes only the affected vertices. These partial tables are compacted
    whenever they have doubled the stored row count. A decrease that would take many steps to
    propagate along a chain is applied in a single cascade pass.
    """
    links = materialize(links)
    initial_cols = {
        "core": F.col("neighbor_count"),
        "before": F.lit(0).cast("bigint"),
        "heard": F.create_map().cast("map<bigint,bigint>"),
        "step": F.lit(0),
    }
    latest_part, metrics = _store(neighbor_counts(links).withColumns(initial_cols))
    parts = [latest_part]
    rows_added = 0
    change_counts = []
    num_vertices = metrics["rows"]
    num_edges = metrics["news"]
    num_buckets = num_partitions_for_work(links, num_vertices + num_edges, ROWS_PER_LOT)
    with Adjacency.of_links(links) as graph:
        for step in count(1):
            change_counts.append(metrics["falling"])
            changed = latest_part.where(F.col("core") != F.col("before"))
            if (
                not step % STEPS_PER_TOPPLING
                and 2 * change_counts[-1] > change_counts[1 - STEPS_PER_TOPPLING]
            ):
                updated = changed.unionByName(
                    _toppled(graph, _read_current_state(parts), changed)
                )
            elif metrics["news"] * LINKS_PER_UPDATE > num_edges:
                updated = _recompute_state(graph, parts, num_buckets)
            else:
                updated = _listen(
                    read_scratch_tables(parts),
                    materialize(_histogram_deltas(graph, changed)),
                )
            latest_part, metrics = _store(updated.withColumn("step", F.lit(step)))
            rows_added += metrics["rows"]
            if metrics["rows"] == num_vertices:
                delete_scratch_tables(*parts)
                parts, rows_added = [], 0
            elif rows_added > 2 * num_vertices:
                stale_parts, parts, rows_added = (
                    parts,
                    [materialize(_read_current_state(parts))],
                    metrics["rows"],
                )
                delete_scratch_tables(*stale_parts)
            parts.append(latest_part)
            if not metrics["falling"]:
                return _latest_core_estimates(parts).withColumn(
                    "core", F.col("core").cast("int")
                )


def _store(state: DataFrame) -> tuple[DataFrame, dict]:
    has_changed = F.col("core") != F.col("before")
    return materialize_with_metrics(
        state.select(_STATE_COLUMNS),
        rows=F.count("*"),
        falling=F.count_if(has_changed),
        news=F.zeroifnull(F.sum(F.when(has_changed, F.col("neighbor_count")))),
    )


def _latest_core_estimates(parts: list[DataFrame]) -> DataFrame:
    """Return each vertex's ``neighbor_count`` and latest ``core``, which is also its minimum."""
    estimates = read_scratch_tables(parts).select("vertex", "neighbor_count", "core")
    if len(parts) == 1:
        return estimates
    return estimates.groupBy("vertex", "neighbor_count").agg(
        F.min("core").alias("core")
    )


def _read_current_state(parts: list[DataFrame]) -> DataFrame:
    return _latest_state_per_vertex(read_scratch_tables(parts))


def _latest_state_per_vertex(rows: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct(*rows.drop("vertex").columns), "step").alias(
        "state"
    )
    return rows.groupBy("vertex").agg(latest_state).select("vertex", "state.*")


def _recompute_state(graph: Adjacency, parts: list[DataFrame], lots: int) -> DataFrame:
    """Recompute every vertex's state from the estimates alone, shuffling the counts once."""
    estimates = _latest_core_estimates(parts).select("vertex", "core")
    messages = graph.send(estimates).selectExpr(
        "vertex", "core AS value", "1L AS count"
    )
    # A neighbour's estimate is never 0, so histogram bin 0 can hold the vertex's own estimate.
    own_estimates = estimates.selectExpr("vertex", "0L AS value", "core AS count")
    counts = messages.unionByName(own_estimates).withColumn(
        "lot", F.pmod(F.xxhash64("vertex"), F.lit(lots))
    )
    schema = parts[0].drop("step").schema
    return reduce_by_bucket(
        counts, ["vertex", "value"], lots, _state_from_histograms, schema
    )


def _state_from_histograms(histograms: list[np.ndarray]) -> list[np.ndarray | pa.Array]:
    """Build the state columns from histogram counts sorted by vertex and value."""
    vertices, values, counts = histograms
    is_own_estimate = values == 0
    group_starts = np.flatnonzero(is_own_estimate)
    prev_core = counts[is_own_estimate]
    bin_counts = np.where(is_own_estimate, 0, counts)
    degrees = np.add.reduceat(bin_counts, group_starts)
    suffix_sums = (
        np.cumsum(degrees)[np.cumsum(is_own_estimate) - 1]
        - np.cumsum(bin_counts)
        + bin_counts
    )
    h_index = np.maximum.reduceat(np.minimum(values, suffix_sums), group_starts)
    offsets = np.append(group_starts, len(values)) - np.arange(len(group_starts) + 1)
    histogram_maps = pa.MapArray.from_arrays(
        offsets.astype(np.int32), values[~is_own_estimate], counts[~is_own_estimate]
    )
    return [
        vertices[is_own_estimate],
        degrees,
        np.minimum(prev_core, h_index),
        prev_core,
        histogram_maps,
    ]


def _histogram_deltas(graph: Adjacency, falling: DataFrame) -> DataFrame:
    """Compute the histogram deltas for each neighbour of a vertex whose estimate changed."""
    bin_deltas = F.array(
        F.struct(F.col("core").alias("value"), F.lit(1).alias("change")),
        F.struct(F.col("before").alias("value"), F.lit(-1).alias("change")),
    )
    return (
        graph.send(falling.select("vertex", "core", "before"))
        .select("vertex", F.inline(bin_deltas))
        .where(F.col("value") > 0)
        .groupBy("vertex", "value")
        .agg(F.sum("change").alias("change"))
        .groupBy("vertex")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("value", "change"))).alias(
                "news"
            )
        )
    )


def _listen(stored: DataFrame, news: DataFrame) -> DataFrame:
    """Apply the histogram deltas in ``news`` and return the new state of the affected vertices."""
    merged = F.map_zip_with(
        "heard", "news", lambda _, a, b: F.nvl(a, F.lit(0)) + F.nvl(b, F.lit(0))
    )
    return (
        _latest_state_per_vertex(stored.join(news, "vertex"))
        .withColumns(
            {"heard": F.map_filter(merged, lambda _, n: n > 0), "before": F.col("core")}
        )
        .withColumn("core", F.least("core", _h_index(F.col("heard"))))
    )


def _toppled(graph: Adjacency, state: DataFrame, falling: DataFrame) -> DataFrame:
    """Cascade the decreases in ``falling`` and return the new state of the affected vertices.

    A vertex with estimate k is *critical* if exactly k neighbours have an estimate of at least k.
    Its estimate decreases as soon as one of theirs drops below k, so a connected set of critical
    vertices with the same estimate can be decremented together.
    """
    core = F.col("core")
    support_counts = F.map_values(F.map_filter("heard", lambda value, _: value >= core))
    unchanged = state.join(falling, "vertex", "anti").withColumn("before", core)
    critical = materialize(
        unchanged.where((core > 1) & (array_sum(support_counts, lambda n: n) == core))
    )

    senders = critical.unionByName(falling).selectExpr(
        "vertex", "vertex AS neighbor", "core AS their_core", "before AS their_before"
    )
    messages = materialize(
        lookup_join(graph.send(senders), critical["vertex", "core"], "vertex")
    )
    same_core_edges = messages.where(
        (F.col("their_core") == core) & (F.col("their_before") == core)
    )
    seed_vertices = messages.where(
        (F.col("their_core") < core) & (core <= F.col("their_before"))
    )
    seed_vertices = seed_vertices.select("vertex").distinct()
    links = same_core_edges.select("vertex", "neighbor").unionByName(
        seed_vertices, allowMissingColumns=True
    )
    components = materialize(find_connected_components(links))
    affected_components = (
        components.join(seed_vertices, "vertex").select("component_id").distinct()
    )
    affected_vertices = lookup_join(
        components, affected_components, "component_id", "semi"
    )
    return critical.join(affected_vertices, "vertex", "semi").withColumn(
        "core", core - 1
    )


def _h_index(histogram: Column) -> Column:
    """Return the largest h such that a value-to-count map holds at least h values >= h."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        running_count = acc["count"] + entry["value"]
        h_index = F.greatest(acc["best"], F.least(entry["key"], running_count))
        return F.struct(running_count.alias("count"), h_index.alias("best"))

    zero = F.lit(0).cast("bigint")
    entries_desc = F.sort_array(F.map_entries(histogram), asc=False)
    return F.aggregate(
        entries_desc, F.struct(zero.alias("count"), zero.alias("best")), merge_entry
    )["best"]
