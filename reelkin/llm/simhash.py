"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` bytes. Each
distinct fingerprint is indexed by (position, byte). Candidate pairs from the same posting list are
filtered on that minimum number of matching bytes, then verified by Hamming distance. Two
optimisations apply, neither of which introduces false negatives:

- A pair that differs in at most ``d`` bytes matches in one of any ``d + 1``, so the rest need not
  be indexed. More generally, it matches in ``t`` of any ``d + t``. When the corpus is large enough
  that single-byte keys would give long posting lists, each key therefore combines ``t`` bytes.
- A posting list that is still skewed by many near-duplicates is split into tiles across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common.batches import as_column, apply_in_chunks, sanitize_text
from reelkin.llm.common.characters import is_ascii_space
from reelkin.llm.common.groups import UnionFind, with_component_ids
from reelkin.llm.common.ragged import Ragged, bounds_of, concat_ranges
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize, materialize_with_metrics
from reelkin.storage.shipping import ship_library

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
FINGERPRINT_BYTES = 8
# Maximum mean posting list length, and tile side length. Neither affects which documents match.
LIST_LENGTH, TILE_SIDE = 2048, 4096
# Broadcast up to this many keys of rows to drop, which avoids shuffling the texts.
BROADCAST_IDENTITIES = 500_000
_STRIP, _SAMPLED_PER_BLOCK = 64, 64


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: Column | str = "text",
    doc_id: Column | str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A connected
    component's id is its minimum ``doc_id``. Null and blank texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. A null id is linked as usual, but becomes
    the component id only if the component has no other id. Other columns are ignored.
    """
    fingerprint = apply_in_chunks(
        documents, SimHasher(shingle_words).fingerprints, "bigint", sanitize_text(text)
    )
    fingerprints_df = materialize(
        documents.select(as_column(doc_id).alias("doc_id"), fingerprint.alias("node"))
    )
    nodes_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        size=F.count("*"),
    )
    edges_df = link_similar_fingerprints(
        nodes_df.select("node"), metrics["size"], max_distance
    )
    components_df = with_component_ids(nodes_df, edges_df).select(
        "node", "component_id"
    )
    return lookup_join(fingerprints_df, components_df, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns.

    The lowest id is kept, with nulls ordered last. Ties are broken by a hash of the text. If
    several rows share both id and text, an arbitrary one is kept.
    """
    row_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    groups_df = find_near_duplicate_groups(
        documents, shingle_words, max_distance, text, row_key
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_keys, metrics = materialize_with_metrics(
        groups_df.groupBy(
            F.col("doc_id").alias("identity"), is_canonical.alias("stays")
        )
        .count()
        .where(~F.col("stays") | (F.col("count") > 1)),
        identities=F.count("*"),
        repeated_keepers=F.count_if("stays"),
    )

    keyed_df = documents.select(row_key.alias("identity"), F.struct("*").alias("row"))
    if metrics["identities"] <= BROADCAST_IDENTITIES:
        deduped_df = keyed_df.join(F.broadcast(duplicate_keys), "identity", "anti")
    else:
        deduped_df = lookup_join(keyed_df, duplicate_keys, "identity", "anti")
    if metrics["repeated_keepers"]:
        canonical_copies_df = lookup_join(
            keyed_df, duplicate_keys.where("stays"), "identity", "semi"
        )
        deduped_df = deduped_df.unionByName(
            canonical_copies_df.dropDuplicates(["identity"])
        )
    return deduped_df.select("row.*")


@dataclass(frozen=True)
class SimHasher:
    """Computes SimHash over word shingles, lowercasing A-Z and splitting on ASCII whitespace."""

    shingle_words: int

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's fingerprint: the bits set in more than half of its shingle hashes."""
        hashes = self._shingle_hashes(texts)
        hash_bytes = hashes.values.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
        )
        offsets = hashes.owners * 256
        num_bins = len(hashes) * 256
        bit_counts = [
            np.bincount(offsets + byte_values, minlength=num_bins).reshape(-1, 256)
            @ byte_to_bits
            for byte_values in hash_bytes.T
        ]
        majority = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )

    def _shingle_hashes(self, texts: pa.Array) -> Ragged:
        """Hash each text's shingles with XXH64. A text with too few words is a single shingle."""
        text_bytes = Ragged.from_binary(pc.ascii_lower(texts))
        words, bounds = text_bytes.runs(~is_ascii_space(text_bytes.values))
        joined_words = np.insert(words.values, words.bounds[1:], ord(" ")).tobytes()
        word_starts = words.bounds + np.arange(len(words.bounds))

        word_counts = np.diff(bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(bounds[:-1], shingle_counts)
        ends = np.minimum(
            starts + self.shingle_words, np.repeat(bounds[1:], shingle_counts)
        )
        spans = map(slice, word_starts[starts].data, (word_starts[ends] - 1).data)
        digests = map(
            xxhash.xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(SEED)
        )
        return Ragged(
            np.fromiter(digests, "<u8", len(starts)), bounds_of(shingle_counts)
        )


def link_similar_fingerprints(
    nodes_df: DataFrame, size: int, max_distance: int
) -> DataFrame:
    """Return (``node``, ``other``) edges connecting all matches among ``size`` fingerprints."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")
    postings_df = nodes_df.select(
        "node", F.explode(_posting_keys(size, max_distance)).alias("list")
    )
    # A sample is enough to detect skewed posting lists, since it only affects how they are split.
    sample_modulus = max(TILE_SIDE // _SAMPLED_PER_BLOCK, 1)
    skewed_lists_df = (
        postings_df.where(F.pmod(F.hash("node"), F.lit(sample_modulus)) == 0)
        .groupBy("list")
        .agg(F.ceil(F.count("*") * sample_modulus / TILE_SIDE).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    salted_df = lookup_join(postings_df, skewed_lists_df, "list", "left").select(
        "list",
        "node",
        F.pmod(F.xxhash64("node"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    is_row = F.col("own") <= F.col("partner")
    tiles_df = (
        salted_df.groupBy(
            "list", F.least("own", "partner"), F.greatest("own", "partner")
        )
        .agg(
            F.collect_list(F.when(is_row, F.col("node"))).alias("rows"),
            F.collect_list(F.when(~is_row, F.col("node"))).alias("columns"),
        )
        .where(F.size("rows") + F.size("columns") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                batch[side].to_numpy(zero_copy_only=False)
                for side in ("rows", "columns")
            )
            edges = [_tile_links(*tile, max_distance) for tile in zip(*sides)]
            yield pa.record_batch(list(np.hstack(edges)), names=["node", "other"])

    ship_library(nodes_df.sparkSession)
    return tiles_df.select("rows", "columns").mapInArrow(
        find_edges, "node bigint, other bigint"
    )


def _posting_keys(size: int, max_distance: int) -> Column:
    """Build a fingerprint's posting list keys by hashing byte positions with their values."""
    key_bytes = 1
    while (
        key_bytes < FINGERPRINT_BYTES - max_distance
        and size > LIST_LENGTH * 256**key_bytes
    ):
        key_bytes += 1
    keys = []
    for positions in combinations(range(max_distance + key_bytes), key_bytes):
        mask = bytes(
            0xFF * (position in positions) for position in range(FINGERPRINT_BYTES)
        )
        mask_col = F.lit(int.from_bytes(mask, "little", signed=True)).cast("bigint")
        keys.append(F.xxhash64(mask_col, F.col("node").bitwiseAND(mask_col)))
    return F.array(*keys)


def _tile_links(rows: np.ndarray, columns: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the edges of a spanning forest over row-column pairs within ``max_distance``.

    If ``columns`` is empty, the rows are compared with each other.
    """
    nodes = np.concatenate([rows, columns])
    forest = UnionFind(len(nodes))
    for row_start in range(0, len(rows), _STRIP):
        col_start = len(rows) if len(columns) else row_start + 1
        diff_bits = (
            rows[row_start : row_start + _STRIP, None] ^ nodes[None, col_start:]
        ).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        row_idx, col_idx = np.nonzero(
            matching_bytes >= FINGERPRINT_BYTES - max_distance
        )
        is_match = np.bitwise_count(diff_bits[row_idx, col_idx]) <= max_distance
        forest.link(row_idx[is_match] + row_start, col_idx[is_match] + col_start)
    return np.stack([nodes, nodes[forest.roots]])[
        :, forest.roots != np.arange(len(nodes))
    ]
