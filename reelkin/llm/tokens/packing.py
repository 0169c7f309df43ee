"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into sequences of the maximum length, and the remainder is split into powers
of two according to its binary representation. Sequences of equal length form a bucket. No training
sequence crosses a document boundary or needs padding.
"""

import codecs
import json
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelkin.llm.common.batches import as_column, iter_chunks, sanitize_text
from reelkin.llm.common.ragged import Ragged, bounds_of
from reelkin.llm.tokens.bpe import PACKED_ID, CachingEncoder
from reelkin.llm.tokens.merges import MergeTable
from reelkin.llm.tokens.vocabularies import read_vocabulary
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import with_running_total
from reelkin.storage.scratch import materialize
from reelkin.storage.shipping import ship_library

MAX_LENGTH = 1024
# Bytes that a byte-level ``tokenizer.json`` maps to themselves. The rest map to code points 256+.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class JsonTokenizer(CachingEncoder):
    """Encoder for a ``tokenizers`` JSON file. Special tokens in the input are treated as text.

    For plain byte-level BPE, each distinct pre-token is merged only once, which is several times
    faster. For any other tokenizer, the full texts are passed to the library.
    """

    def __init__(self, path: str) -> None:
        self.definition = read_vocabulary(path).decode()
        extra_code_points = iter(range(256, 512))
        code_points = (
            byte if byte in _PRINTABLE_BYTES else next(extra_code_points)
            for byte in range(256)
        )
        self._alphabet = "".join(map(chr, code_points))
        config = json.loads(self.definition)
        self.is_plain = _is_plain_byte_level(config, self._alphabet)
        super().__init__(
            _build_merge_table(config["model"], self._alphabet)
            if self.is_plain
            else None
        )

    def merge(self, pre_token: bytes) -> list[int]:
        """Encode one pre-token with the library's model and return its token ids."""
        decoded, _ = codecs.charmap_decode(pre_token, "strict", self._alphabet)
        return [token.id for token in self._tokenizer.model.tokenize(decoded)]

    def ids_of(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self.is_plain:
            return super().ids_of(texts)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        packed = [np.array(encoding.ids, PACKED_ID).tobytes() for encoding in encodings]
        return Ragged.from_binary(pa.array(packed, pa.binary()), PACKED_ID)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def pack(
    documents: DataFrame,
    encoder: CachingEncoder,
    end_id: int,
    max_length: int = MAX_LENGTH,
    text: Column | str = "text",
    doc_id: Column | str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into sequences, one per output row.

    The columns are ``doc_id``, ``start`` (token offset within the document), ``length`` (the
    bucket), the packed ``ids``, ``doc_tokens``, ``slot`` (zero-based index within the bucket) and
    ``sequence_id`` (consecutive from 0, longest bucket first). A null or empty text yields only
    ``end_id``. Every row is packed, including those with null or duplicate ids. Other columns are
    ignored. Each task numbers its own sequences and only the per-bucket counts are exchanged, so
    the tokens are not shuffled as long as those counts are small enough to broadcast.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    spark = documents.sparkSession
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = Counter()
        for chunk in iter_chunks(batches):
            encoded = broadcast_encoder.value.ids_of(chunk["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
            doc_lengths = encoded.lengths + 1
            seq_lengths = decompose_lengths(doc_lengths, max_length)
            doc_indices = seq_lengths.owners
            offsets = bounds_of(seq_lengths.values)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - bounds_of(doc_lengths)[doc_indices],
                    "length": seq_lengths.values,
                    "ids": Ragged(ids, offsets).to_binary(),
                    "doc_tokens": doc_lengths[doc_indices],
                    "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
                    "place": _assign_bucket_slots(seq_lengths.values, bucket_counts),
                }
            )

    texts = documents.select(
        as_column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, start bigint, length bigint, ids binary,"
        " doc_tokens bigint, task bigint, place bigint"
    )
    # Materialize the sequences so their numbering stays stable if tasks are rerun later.
    sequences = materialize(texts.mapInArrow(pack_partition, schema))
    return lookup_join(
        sequences, _compute_partition_offsets(sequences), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        (F.col("first_slot") + F.col("place")).alias("slot"),
        (F.col("first_id") + F.col("place")).alias("sequence_id"),
    )


def decompose_lengths(doc_lengths: np.ndarray, max_length: int) -> Ragged:
    """Decompose each document length into power-of-two sequence lengths, longest first."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    seq_lengths = np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())
    return Ragged(seq_lengths, bounds_of(counts.sum(axis=1)))


def write_buckets(sequences: DataFrame, path: str, batch_tokens: int = 1 << 19) -> None:
    """Write the output of ``pack`` as Parquet partitioned by length, failing if the path exists.

    ``batch`` groups the sequences of a bucket into training steps of ``batch_tokens`` tokens.
    """
    batch = F.expr(f"slot * length div {batch_tokens:d}")
    sequences.withColumn("batch", batch).write.partitionBy("length").parquet(path)


def _is_plain_byte_level(config: dict, alphabet: str) -> bool:
    """Check whether a ``tokenizer.json`` uses only the standard regex split and byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(char in model["vocab"] for char in alphabet)
    )


def _build_merge_table(model: dict, alphabet: str) -> MergeTable:
    vocab = model["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = {
        (vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(merges)
    }
    merged_ids = [vocab[left + right] for left, right in merges]
    return MergeTable([vocab[char] for char in alphabet], ranks, merged_ids)


def _assign_bucket_slots(lengths: np.ndarray, bucket_counts: Counter) -> np.ndarray:
    """Number the sequences within each bucket, continuing from and updating ``bucket_counts``."""
    slots = np.empty(len(lengths), np.int64)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        slots[indices] = bucket_counts[length] + np.arange(len(indices))
        bucket_counts[length] += len(indices)
    return slots


def _compute_partition_offsets(sequences: DataFrame) -> DataFrame:
    """Compute the first sequence id and first slot for each partition in each bucket."""
    counts = sequences.groupBy("length", "task").count()
    running_totals = with_running_total(
        counts, F.col("count"), [F.desc("length"), "task"]
    )
    offsets = materialize(
        running_totals.withColumn("first_id", F.col("running") - F.col("count"))
    )
    # Safe to broadcast: there is only one bucket per bit of the maximum length.
    bucket_starts = F.broadcast(
        offsets.groupBy("length").agg(F.min("first_id").alias("bucket_start"))
    )
    first_slot = (F.col("first_id") - F.col("bucket_start")).alias("first_slot")
    return offsets.join(bucket_starts, "length").select(
        "length", "task", "first_id", first_slot
    )
