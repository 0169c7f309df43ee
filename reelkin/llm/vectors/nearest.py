"""Approximate maximum inner product search using a permutation index.

Each vector is indexed by the order of its nearest pivots and assigned to the cell with the nearest
centroid. A query probes the nearest cells. In each tile it reads the posting lists of its own
pivots, ranks the vectors by footrule distance, and reranks the top ones by exact inner product.
Candidates are centred before indexing, which shifts all of a query's scores by the same constant.

The number of cells to probe and the rerank depth depend on the data: both are low for clustered
embeddings and high for uniformly distributed ones. They are therefore calibrated first, on the
exact neighbours of a sample of the queries, to reach the target recall.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common.batches import as_column
from reelkin.llm.common.ragged import bounds_of
from reelkin.llm.vectors.dimensions import pad_or_truncate, iter_blocks_by_dimension
from reelkin.llm.vectors.permutations import InvertedFiles, Pivots
from reelkin.operators.matrices import (
    hash_sample,
    is_valid_vector,
    to_list_array,
    to_matrix,
    row_norms,
    normalize_rows,
)
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.tiles import compare_in_tiles
from reelkin.storage.scratch import materialize, materialize_with_metrics
from reelkin.storage.shipping import ship_library

SAMPLE_SIZE, CALIBRATION_QUERIES = 8_192, 256
CELL_SIZE = 6_000
# Lets a high-norm vector outrank low-norm ones even if it shares no pivot with the query.
_MIN_SIMILARITY = 0.02
_BLOCK_SIZE = 1024

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.98,
    num_pivots: int = 1024,
    prefix_length: int = 64,
    sample_size: int = SAMPLE_SIZE,
    calibration_queries: int = CALIBRATION_QUERIES,
    vector_col: Column | str = "embedding",
    id_col: Column | str = "vec_id",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact inner product. Ties go to the smaller id, and a query never matches its
    own id. Pivots are selected from ``sample_size`` candidates and the search depth is calibrated
    on ``calibration_queries`` queries, but every row is indexed and every query is searched.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. A query is compared only with candidates of the same dimension. Pivots are selected
    for the most common dimension; queries of any other dimension rerank all their candidates.
    Rows are deduplicated, distinct queries with the same id share one result list, and other
    columns are ignored.
    """
    spark = candidates.sparkSession
    valid_queries, corpus = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    corpus = materialize(corpus)
    dimension_counts = corpus.groupBy(F.size("vector").alias("dimension")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    has_index_dim = F.size("vector") == dimension
    valid_queries, metrics = materialize_with_metrics(
        valid_queries, n=F.count("*"), usual=F.count_if(has_index_dim)
    )
    if not metrics["n"] or not num_vectors:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    def sample_vectors(rows: DataFrame, row_count: int, max_rows: int) -> DataFrame:
        return hash_sample(
            rows.where(has_index_dim).select("id", "vector"), row_count, max_rows
        )

    sample = sample_vectors(corpus, num_vectors, sample_size).toArrow()["vector"]
    centre = np.median(to_matrix(sample), axis=0)
    num_cells = math.ceil(num_vectors / CELL_SIZE)
    pivots = Pivots.spread_over(
        normalize_rows(to_matrix(sample) - centre), num_pivots, prefix_length, num_cells
    )
    index = _with_descriptors(
        corpus, _Search(pivots, centre, k).describe_stored, "cell int"
    )
    # There is at most one cell per pivot.
    counts = dict(index.where(has_index_dim).groupBy("cell").count().collect())
    cell_sizes = np.array([counts.get(cell, 0) for cell in range(pivots.cells)])
    exact_search = _Search(pivots, centre, k, cell_sizes)

    query_sample = sample_vectors(valid_queries, metrics["usual"], calibration_queries)
    ground_truth = _search_index(
        index, query_sample.withColumn("node", F.xxhash64("id", "vector")), exact_search
    )
    # Split the allowed recall loss evenly between the two limits.
    percentiles = (F.percentile(name, (1 + recall) / 2) for name in ("reach", "depth"))
    reach, depth = (value or 0.0 for value in ground_truth.agg(*percentiles).first())
    _log.info(
        "Visiting %.1f%% of the rows and reranking %.1f%% of those",
        100 * reach,
        100 * depth,
    )
    neighbours = _search_index(
        index, valid_queries, replace(exact_search, reach=reach, depth=depth)
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_col: Column | str, vector_col: Column | str
) -> DataFrame:
    rows = df.select(as_column(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    valid_rows = rows.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return valid_rows.distinct().withColumn("node", F.monotonically_increasing_id())


def _with_descriptors(
    rows: DataFrame, descriptor_fn: Callable[[np.ndarray], dict], extra_field_ddl: str
) -> DataFrame:
    """Add ``dimension``, ``permutation`` and one extra descriptor column, then materialize."""
    ship_library(rows.sparkSession)
    broadcast_fn = rows.sparkSession.sparkContext.broadcast(descriptor_fn)

    def add_descriptors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks_by_dimension(batches, _BLOCK_SIZE):
            descriptors = broadcast_fn.value(to_matrix(block["vector"]))
            yield pa.record_batch(
                {**dict(zip(block.column_names, block.columns)), **descriptors}
            )

    schema = f"{rows.schema.toDDL()}, permutation array<smallint>, {extra_field_ddl}"
    return materialize(
        rows.mapInArrow(add_descriptors, schema).withColumn(
            "dimension", F.size("vector")
        )
    )


def _search_index(index: DataFrame, queries: DataFrame, search: "_Search") -> DataFrame:
    """Return each query's top candidates, with the ``reach`` and ``depth`` needed to find them."""
    routed_queries = _with_descriptors(
        queries, search.describe_queries, "cells array<int>"
    )
    probes = routed_queries.withColumn("cell", F.explode("cells")).drop("cells")
    broadcast_search = index.sparkSession.sparkContext.broadcast(search)
    tile_results = compare_in_tiles(
        index,
        probes,
        ["dimension", "cell"],
        lambda members, visitors: broadcast_search.value.search_tile(members, visitors),
        "query_id bigint, vec_id bigint, score double, reach double, depth double",
    )
    return top_k_per_group(
        tile_results, "query_id", [F.desc("score"), "vec_id"], search.k
    )


@dataclass(frozen=True)
class _Search:
    """Indexing and search steps that run on the executors.

    A query probes cells until it has scanned more than the fraction ``reach`` of all rows, and
    reranks the fraction ``depth`` of each tile. The search is exact when both are 1.
    """

    pivots: Pivots
    centre: np.ndarray
    k: int
    cell_sizes: np.ndarray | None = None
    reach: float = 1.0
    depth: float = 1.0

    def describe_stored(self, vectors: np.ndarray) -> dict:
        vectors = pad_or_truncate(vectors, len(self.centre)) - self.centre
        permutations = to_list_array(self.pivots.permutations(vectors))
        return {
            "permutation": permutations,
            "cell": self.pivots.cell_order(vectors)[:, 0],
        }

    def describe_queries(self, vectors: np.ndarray) -> dict:
        reach = self.reach if vectors.shape[1] == len(self.centre) else 1.0
        vectors = pad_or_truncate(vectors, len(self.centre))
        rows_scanned = self._rows_before(vectors)
        is_probed = (rows_scanned / self.cell_sizes.sum() <= reach) | (
            rows_scanned <= self.k
        )
        offsets = bounds_of(is_probed.sum(axis=1))
        cells = np.nonzero(is_probed)[1]
        return {
            "permutation": to_list_array(self.pivots.permutations(vectors)),
            "cells": pa.ListArray.from_arrays(
                offsets.astype(np.int32), cells.astype(np.int32)
            ),
        }

    def search_tile(self, members: pa.Table, visitors: pa.Table) -> pa.Table:
        candidates = to_matrix(members["vector"])
        queries = to_matrix(visitors["vector"])
        dimension = len(self.centre)
        ids = members["id"].to_numpy()
        norms = row_norms(pad_or_truncate(candidates, dimension) - self.centre)
        inverted_index = InvertedFiles(
            to_matrix(members["permutation"], np.int16), len(self.pivots.points)
        )
        rows_scanned = self._rows_before(pad_or_truncate(queries, dimension))[
            :, members["cell"][0].as_py()
        ]
        rerank_fraction = self.depth if candidates.shape[1] == dimension else 1.0
        cutoff = min(
            int(rerank_fraction * len(candidates)) + self.k, len(candidates) - 1
        )

        results = []
        permutations = to_matrix(visitors["permutation"], np.int64)
        for i, query_id in enumerate(visitors["id"].to_numpy()):
            # Footrule distance is a proxy for the angle; the norm is known exactly.
            similarity = (
                1 - inverted_index.footrule(permutations[i]) / inverted_index.farthest
            )
            distances = -(similarity + _MIN_SIMILARITY) * norms
            top_distances = np.sort(np.partition(distances, cutoff)[: cutoff + 1])
            shortlist = np.flatnonzero(
                (distances <= top_distances[-1]) & (ids != query_id)
            )
            scores = (candidates[shortlist] * queries[i]).sum(axis=1)
            top_k = np.lexsort((ids[shortlist], -scores))[: self.k]
            depth = np.searchsorted(top_distances, distances[shortlist[top_k]]) / len(
                candidates
            )
            results.append(
                (np.full(len(top_k), i), ids[shortlist[top_k]], scores[top_k], depth)
            )

        query_indices, vec_id, score, depth = map(np.hstack, zip(*results))
        reach = rows_scanned[query_indices] / self.cell_sizes.sum()
        columns = [visitors["id"].take(query_indices), vec_id, score, reach, depth]
        return pa.table(
            columns, names=["query_id", "vec_id", "score", "reach", "depth"]
        )

    def _rows_before(self, vectors: np.ndarray) -> np.ndarray:
        """For each query and cell, count the rows in all cells that are closer to the query."""
        order = self.pivots.cell_order(vectors)
        sizes = self.cell_sizes[order]
        preceding_rows = np.empty(order.shape, np.int64)
        np.put_along_axis(preceding_rows, order, sizes.cumsum(axis=1) - sizes, axis=1)
        return preceding_rows
