"""Byte-level BPE encoding and decoding.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers. Trainers read
this format directly, and it costs the JVM one copy per document rather than one per token.
Use ``unpack_ids`` to convert a packed column to an array.
"""

import base64
import heapq
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common.batches import (
    as_column,
    apply_in_chunks,
    to_struct_array,
    sanitize_text,
)
from reelkin.llm.common.ragged import Ragged, bounds_of
from reelkin.llm.tokens.merges import MergeTable
from reelkin.llm.tokens.pretokenizer import pre_tokenize
from reelkin.llm.tokens.vocabularies import read_vocabulary

PACKED_ID = np.dtype("<u4")
# Per-worker cache size. The cache retains the ids of the most frequently used pre-tokens.
CACHED_PRE_TOKENS = 32_768
# Pre-tokens longer than this many bytes are merged individually and are not cached.
MAX_SHORT_PRE_TOKEN_LENGTH = 48


class CachingEncoder(ABC):
    """Encodes text batches, merging each distinct pre-token once and caching the most frequent."""

    def __init__(self, table: MergeTable | None) -> None:
        self.table = table
        self.cached = self._cached_ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)

    @abstractmethod
    def merge(self, pre_token: bytes) -> list[int]:
        """Return the token ids for a single pre-token of any length."""

    def merge_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed token ids for each pre-token."""
        is_short = pc.binary_length(pre_tokens).to_numpy() <= MAX_SHORT_PRE_TOKEN_LENGTH
        short_ids = self.table.merge(
            Ragged.from_binary(pc.if_else(is_short, pre_tokens, b""))
        )
        long_ids = map(self.merge, pre_tokens.filter(~is_short).to_pylist())
        packed_ids = pa.array(
            [np.array(ids, PACKED_ID).tobytes() for ids in long_ids], pa.binary()
        )
        return pc.replace_with_mask(short_ids.to_binary(), ~is_short, packed_ids)

    def ids_of(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        pre_tokens, bounds = pre_tokenize(texts)
        # Cached pre-tokens come first in the dictionary, so the remaining entries are cache misses.
        num_cached = len(self.cached)
        encoded = pa.concat_arrays([self.cached, pre_tokens]).dictionary_encode()
        packed_ids = pa.concat_arrays(
            [self._cached_ids, self.merge_all(encoded.dictionary[num_cached:])]
        )
        indices = encoded.indices[num_cached:]
        self._remember(encoded.dictionary, packed_ids, indices.to_numpy())
        ids = Ragged.from_binary(packed_ids.take(indices), PACKED_ID)
        return Ragged(ids.values, ids.bounds[bounds])

    def _remember(
        self, pre_tokens: pa.Array, packed_ids: pa.Array, used_idx: np.ndarray
    ) -> None:
        counts = np.bincount(used_idx, minlength=len(pre_tokens))
        counts[: len(self._uses)] += self._uses
        cache_idx = np.flatnonzero(
            pc.binary_length(pre_tokens).to_numpy() <= MAX_SHORT_PRE_TOKEN_LENGTH
        )
        if len(cache_idx) > CACHED_PRE_TOKENS:
            cache_idx = cache_idx[
                np.argpartition(-counts[cache_idx], CACHED_PRE_TOKENS)[
                    :CACHED_PRE_TOKENS
                ]
            ]
        self.cached, self._cached_ids = pre_tokens.take(cache_idx), packed_ids.take(
            cache_idx
        )
        self._uses = counts[cache_idx]


class BytePairCodec(CachingEncoder):
    """A rank-based BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a rank for every single byte"
            )
        pair_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        super().__init__(
            MergeTable(byte_ids, pair_ranks, range(max(ranks.values()) + 1))
        )
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in read_vocabulary(path).splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-rank adjacent pair, leftmost first, until no mergeable pair remains.

        A heap of pairs keeps the runtime near linear, even for a multi-megabyte word.
        """
        get_rank, size = self.ranks.get, len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return [token_id]
        # ``ends[i]`` is the end of the token starting at byte ``i``, or 0 if none starts there.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pre_token[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = ends[end]
            if start and (rank := get_rank(pre_token[prev_start:end])) is not None:
                heapq.heappush(heap, (rank, prev_start, end))
            if next_end and (rank := get_rank(pre_token[start:next_end])) is not None:
                heapq.heappush(heap, (rank, start, next_end))
        return [get_rank(pre_token[start:end]) for start, end in enumerate(ends) if end]

    def merge_all(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's packed ids. An exact vocabulary match overrides the merges."""
        exact_ids = pc.index_in(pre_tokens, self._tokens).view(
            pa.binary(PACKED_ID.itemsize)
        )
        return pc.coalesce(exact_ids.cast(pa.binary()), super().merge_all(pre_tokens))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids and their packed starting byte offsets."""
        ids = self.ids_of(texts)
        starts = bounds_of(self._token_lengths[ids.values])
        offsets = (
            starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)
        ).astype(PACKED_ID)
        return to_struct_array(
            ids=ids.to_binary(), offsets=Ragged(offsets, ids.bounds).to_binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to bytes."""
        return self._spell(Ragged.from_binary(packed_ids, PACKED_ID)).to_binary()

    def decode_span(
        self, packed_ids: pa.Array, offsets: pa.Array, start: pa.Array, end: pa.Array
    ) -> pa.Array:
        """Decode only the tokens that start within ``[start, end)`` of each row's original text."""
        ids = Ragged.from_binary(packed_ids, PACKED_ID)
        token_starts = Ragged.from_binary(offsets, PACKED_ID)
        low, high = (np.repeat(bound.to_numpy(), ids.lengths) for bound in (start, end))
        return self._spell(
            ids.where((low <= token_starts.values) & (token_starts.values < high))
        ).to_binary()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids and the bytes decoded from them."""
        packed_ids = self.encode(texts).field("ids")
        return to_struct_array(ids=packed_ids, decoded=self.decode(packed_ids))

    def _spell(self, ids: Ragged) -> Ragged:
        tokens = self._tokens.take(np.minimum(ids.values, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary")
        token_bytes = Ragged.from_binary(tokens)
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()


def encode(
    documents: DataFrame,
    codec: BytePairCodec,
    text: Column | str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct column with each full text's packed ``ids`` and packed byte ``offsets``.

    No special tokens are used. Null and empty texts produce no ids. Rows, including duplicates, are
    encoded independently. Other columns pass through; an existing ``output`` column is replaced.
    """
    encoded = apply_in_chunks(
        documents, codec.encode, "ids binary, offsets binary", sanitize_text(text)
    )
    return documents.withColumn(output, encoded)


def decode(
    df: DataFrame,
    codec: BytePairCodec,
    tokens: Column | str = "tokens",
    span: tuple[Column, Column] | None = None,
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the bytes decoded from the ``ids`` field of the ``tokens`` struct.

    Null input decodes to empty bytes, and unknown ids raise an error. Given a ``span`` of byte
    positions in the original text, the stored ``offsets`` select the tokens that start within it.
    The result is binary because a partial text may not be valid UTF-8.
    """
    ids, offsets = (
        F.coalesce(as_column(tokens)[field], F.lit(b"")) for field in ("ids", "offsets")
    )
    if span is None:
        return df.withColumn(output, apply_in_chunks(df, codec.decode, "binary", ids))
    bounds = (F.coalesce(bound, F.lit(0)).cast("bigint") for bound in span)
    decoded = apply_in_chunks(df, codec.decode_span, "binary", ids, offsets, *bounds)
    return df.withColumn(output, decoded)


def round_trip(
    documents: DataFrame,
    codec: BytePairCodec,
    text: Column | str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct column with each text's packed ``ids`` and the bytes ``decoded`` from them.

    Runs ``encode`` followed by ``decode`` in one Python worker per task instead of two.
    """
    result_col = apply_in_chunks(
        documents, codec.round_trip, "ids binary, decoded binary", sanitize_text(text)
    )
    return documents.withColumn(output, result_col)


def id_count(packed_ids: Column | str) -> Column:
    """Return the number of token ids in each row of a packed column."""
    return (F.octet_length(packed_ids) / PACKED_ID.itemsize).cast("bigint")


def unpack_ids(packed_ids: Column | str) -> Column:
    """Convert a packed binary column to an array of integers."""

    def read_byte(position: Column) -> Column:
        return F.conv(F.hex(F.substring(packed_ids, position, 1)), 16, 10).cast(
            "bigint"
        )

    def read_id(_: Column, index: Column) -> Column:
        width = PACKED_ID.itemsize
        return sum(
            read_byte(width * index + byte_idx + 1) * 256**byte_idx
            for byte_idx in range(width)
        )

    return F.transform(
        F.array_repeat(F.lit(0), id_count(packed_ids).cast("int")), read_id
    )
