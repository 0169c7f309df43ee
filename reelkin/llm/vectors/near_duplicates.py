"""Near-duplicate detection for embeddings, using a product-quantised inverted index (IVF-PQ).

For unit vectors, a minimum cosine implies a maximum distance ``r``. Two bounds keep search exact:

- Probes. If two vectors within ``r`` are in different inverted lists, one is within ``r / 2`` of
  their boundary. So each vector probes its own list and any list whose boundary is that close.
- Candidates. Each vector's quantisation error is stored, so a true match has an asymmetric
  distance of at most ``r`` plus that error. Only these pairs are reranked by exact cosine.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelkin.llm.common.batches import as_column
from reelkin.llm.common.groups import UnionFind, with_component_ids
from reelkin.llm.common.ragged import Ragged, bounds_of
from reelkin.llm.vectors.dimensions import iter_blocks_by_dimension
from reelkin.llm.vectors.quantisation import ROUNDING_TOLERANCE, Quantiser
from reelkin.operators.joins import lookup_join
from reelkin.operators.matrices import (
    hash_sample,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from reelkin.operators.tiles import compare_in_tiles
from reelkin.storage.scratch import materialize
from reelkin.storage.shipping import ship_library

SAMPLE_SIZE = 16_384
# The number of lists scales with the largest group, capped by the samples needed per centroid.
LIST_LENGTH = 512
FEWEST_LISTS = 4
SAMPLES_PER_LIST = 8
_BLOCK_SIZE = 128


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    subspaces: int = 8,
    sample_size: int = SAMPLE_SIZE,
    group: Column | str = "label",
    vector: Column | str = "embedding",
    vec_id: Column | str = "vec_id",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same ``group`` and dimension are linked if their cosine similarity is at least
    ``min_cosine``. Each connected component is identified by its minimum ``vec_id``, which is the
    one kept. The quantiser is trained on at most ``sample_size`` vectors of the most common
    dimension; this affects performance but not the results.

    A row has no links if its id or group is null, or if its vector is null, zero or contains a
    null or non-finite element. Duplicate rows count as separate vectors and link to each other.
    Other columns are ignored.
    """
    input_df = embeddings.select(
        as_column(vec_id).alias("vec_id"),
        as_column(group).alias("group"),
        as_column(vector).alias("vector"),
    )
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("group") & is_valid_vector(F.col("vector"))
    )
    # Index exact duplicates only once, then join the results back on a 128-bit digest.
    hashes = (
        F.xxhash64(F.lit(salt), "group", "vector").alias(salt)
        for salt in ("high", "low")
    )
    hashed_df = input_df.withColumn("digest", F.when(is_valid, F.struct(*hashes)))
    nodes = materialize(
        hashed_df.where(F.col("digest").isNotNull())
        .groupBy("digest", "group", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    dimension_stats = _most_common_dimension(nodes)
    if dimension_stats:
        training_vectors = nodes.select("vector").where(
            F.size("vector") == dimension_stats.dimension
        )
        sample = hash_sample(
            training_vectors, dimension_stats.total, sample_size
        ).toArrow()["vector"]
        target_lists = max(dimension_stats.largest_group // LIST_LENGTH, FEWEST_LISTS)
        num_lists = min(target_lists, math.ceil(len(sample) / SAMPLES_PER_LIST))
        search = _Search(
            Quantiser.fit(normalize_rows(to_matrix(sample)), num_lists, subspaces),
            min_cosine,
        )
        edges = materialize(_search_inverted_lists(nodes, search))
    else:
        edges = nodes.select(
            "node", F.col("node").alias("other"), F.col("copies").alias("links")
        )

    components = with_component_ids(
        nodes.select("node", "digest", "first_id", "copies"),
        edges.where("node != other"),
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    node_results = components.join(link_counts, "node", "left").select(
        "digest", n_links, "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        hashed_df.select("vec_id", "digest"), node_results, "digest", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _most_common_dimension(nodes: DataFrame) -> Row | None:
    """Return the most common ``dimension`` with its ``total`` and ``largest_group`` node counts."""
    group_stats = nodes.groupBy(F.size("vector").alias("dimension"), "group").agg(
        F.count("*").alias("size"), F.sum("copies").alias("rows")
    )
    dimension_stats = group_stats.groupBy("dimension").agg(
        F.sum("size").alias("total"),
        F.max("size").alias("largest_group"),
        F.sum("rows").alias("rows"),
    )
    return dimension_stats.orderBy(F.desc("rows"), "dimension").first()


def _search_inverted_lists(nodes: DataFrame, search: "_Search") -> DataFrame:
    """Return the ``links`` count and local component root (``other``) per tile and ``node``."""
    ship_library(nodes.sparkSession)
    broadcast_search = nodes.sparkSession.sparkContext.broadcast(search)
    input_df = nodes.select(
        "node", "group", "vector", "copies", F.size("vector").alias("dimension")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            broadcast_search.value.encode,
            iter_blocks_by_dimension(batches, 8 * _BLOCK_SIZE),
        )

    index_fields = "home int, probes array<int>, codes binary, error double"
    index = materialize(
        input_df.mapInArrow(
            encode_partition, f"{input_df.schema.toDDL()}, {index_fields}"
        )
    )
    members = index.withColumnRenamed("home", "list")
    visitors = index.select(
        *input_df.columns, "home", F.explode("probes").alias("list")
    )
    return compare_in_tiles(
        members,
        visitors,
        ["group", "dimension", "list"],
        lambda members, visitors: broadcast_search.value.link(members, visitors),
        "node bigint, other bigint, links bigint",
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side logic for encoding a batch of vectors and searching a tile."""

    quantiser: Quantiser
    min_cosine: float

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = normalize_rows(to_matrix(batch["vector"]))
        list_ids, probe_mask = self.quantiser.assign(vectors, self.radius / 2)
        codes, error = self.quantiser.encode(vectors, list_ids)
        offsets = bounds_of(probe_mask.sum(axis=1))
        probes = np.nonzero(probe_mask)[1]
        index_columns = {
            "home": list_ids.astype(np.int32),
            "probes": pa.ListArray.from_arrays(
                offsets.astype(np.int32), probes.astype(np.int32)
            ),
            "codes": Ragged(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ).to_binary(),
            "error": error,
        }
        return pa.record_batch(
            {**dict(zip(batch.column_names, batch.columns)), **index_columns}
        )

    def link(self, members: pa.Table, visitors: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            side.select(["node", "copies"]) for side in (members, visitors)
        )
        nodes, node_idx = np.unique(combined["node"].to_numpy(), return_inverse=True)
        copies = combined["copies"].to_numpy()
        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for member_idx, query_idx, is_link in self._close_pairs(members, visitors):
            query_idx = query_idx + len(members)
            link_counts[node_idx[member_idx]] += is_link @ copies[query_idx]
            link_counts[node_idx[query_idx]] += copies[member_idx] @ is_link
            union_find.link_block(node_idx[member_idx], node_idx[query_idx], is_link)
        edges = pa.table(
            {"node": nodes, "other": nodes[union_find.roots], "links": link_counts}
        )
        return edges.filter(link_counts > 0)

    def _close_pairs(self, members: pa.Table, visitors: pa.Table) -> Iterator[tuple]:
        """Yield member indices, query indices and a deduplicated link mask per block of queries.

        ``members`` are the vectors in an inverted list and ``visitors`` are the queries probing it.
        """
        list_id = members["list"][0].as_py()
        member_vectors, queries = (
            normalize_rows(to_matrix(side["vector"])) for side in (members, visitors)
        )
        packed_codes = Ragged.from_binary(members["codes"].combine_chunks())
        codes = packed_codes.values.reshape(len(member_vectors), -1)
        thresholds = (
            (self.radius + members["error"].to_numpy()) ** 2 + ROUNDING_TOLERANCE
        ).astype(np.float32)
        member_ids = members["node"].to_numpy()
        query_ids = visitors["node"].to_numpy()
        query_list_ids = visitors["home"].to_numpy()
        probes = members["probes"].combine_chunks()
        probe_mask = np.zeros(
            (len(member_vectors), len(self.quantiser.centroids)), bool
        )
        probe_mask[
            pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
        ] = True

        for start in range(0, len(queries), _BLOCK_SIZE):
            query_idx = np.arange(start, min(start + _BLOCK_SIZE, len(queries)))
            distances = self.quantiser.asymmetric_distances(
                codes, queries[query_idx], list_id
            )
            is_candidate = distances <= thresholds[:, None]
            member_idx = np.flatnonzero(is_candidate.any(axis=1))
            is_link = is_candidate[member_idx] & (
                member_vectors[member_idx] @ queries[query_idx].T >= self.min_cosine
            )
            # Count a pair probed in both directions only once, where the query has the larger id.
            is_bidirectional = probe_mask[
                member_idx[:, None], query_list_ids[query_idx]
            ]
            is_link &= ~is_bidirectional | (
                member_ids[member_idx, None] < query_ids[query_idx]
            )
            yield member_idx, query_idx, is_link
