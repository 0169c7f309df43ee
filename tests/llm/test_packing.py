"""Test sequence packing by reconstructing each document's token IDs."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import stages
from reelkin.llm.tokens.packing import (
    JsonTokenizer,
    decompose_lengths,
    pack,
    write_buckets,
)
from reelkin.llm.tokens.vocabularies import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import rows_of, read_stored_rows


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def encoder():
    return JsonTokenizer(resolve_tokenizer_path(stages.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(stages.TOKENIZER_FILE))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("aehnt -=é漢0", max_size=30) | st.text("a-", min_size=45), max_size=5
    )
)
def test_batched_merges_match_reference_tokenizer(encoder, library, texts):
    ids = encoder.ids_of(pa.array(texts, pa.string()))
    actual = [
        ids.values[start:end].tolist() for start, end in zip(ids.bounds, ids.bounds[1:])
    ]
    assert encoder.is_plain
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 5000), max_size=5), st.sampled_from([1, 8, 1024]))
def test_lengths_decompose_into_full_chunks_then_powers_of_two(lengths, max_length):
    chunk_lengths = decompose_lengths(np.array(lengths, np.int64), max_length)
    for length, start, end in zip(
        lengths, chunk_lengths.bounds, chunk_lengths.bounds[1:]
    ):
        powers = [
            1 << bit for bit in reversed(range(11)) if length % max_length & 1 << bit
        ]
        assert (
            chunk_lengths.values[start:end].tolist()
            == [max_length] * (length // max_length) + powers
        )


def test_packs_each_token_exactly_once_without_padding(spark, tiny_data):
    texts = [*EDGE_CASE_TEXTS, " the" * 1023, " the" * 1024]
    texts += [row["text"] for row in read_stored_rows(tiny_data, "documents")]
    chunks = stages.pack_sequences(
        spark, make_documents(spark, texts), tiny_data
    ).collect()

    ids_by_doc = defaultdict(list)
    slots_by_length = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(ids_by_doc[chunk.doc_id]) and chunk.offset == 0
        assert (
            chunk.length == len(chunk.ids) // 4 <= 1024
            and chunk.length.bit_count() == 1
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        slots_by_length[chunk.length].append(chunk.slot)
    expected = encode_with_reference_tokenizer(
        resolve_tokenizer_path(stages.TOKENIZER_FILE), texts
    )
    assert list(ids_by_doc.values()) == [[*ids, 0] for ids in expected]
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_length.values()
    )
    sorted_chunks = sorted(chunks, key=lambda chunk: (-chunk.length, chunk.slot))
    assert [chunk.sequence_id for chunk in sorted_chunks] == list(range(len(chunks)))


def test_other_tokenizer_types_fall_back_to_tokenizers_library(tmp_path):
    definition = json.loads(
        JsonTokenizer(resolve_tokenizer_path(stages.TOKENIZER_FILE)).definition
    )
    definition["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "lower.json").write_text(json.dumps(definition))
    texts = ["Hello,  World", "", "It's <|endoftext|>"]
    for path in (
        str(tmp_path / "lower.json"),
        resolve_tokenizer_path("word_bpe_49k.json"),
    ):
        ids = JsonTokenizer(path).ids_of(pa.array(texts))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids.values, ids.bounds[1:-1])
        ]
        assert actual == encode_with_reference_tokenizer(path, texts)


def test_writes_buckets_in_fixed_size_batches(spark, draw, encoder, out):
    docs_df = make_documents(
        spark, [prose(draw, draw.randint(1, 60)) for _ in range(50)]
    )
    write_buckets(pack(docs_df, encoder, end_id=0, max_length=16), out, batch_tokens=64)
    batch_sizes = rows_of(
        spark.read.parquet(f"{out}/length=16").groupBy("batch").count()
    )
    assert len(batch_sizes) > 5 and all(count == 4 for _, count in batch_sizes[:-1])


def test_max_length_must_be_power_of_two(spark, encoder):
    with pytest.raises(ValueError, match="power of two"):
        pack(make_documents(spark, ["text"]), encoder, end_id=0, max_length=1000)
