"""Test pre-tokenisation against the reference regex and BPE encoding against tiktoken."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.llm import jobs
from reelkin.llm.tokens import bpe
from reelkin.llm.tokens.pretokenizer import pre_tokenize
from reelkin.llm.tokens.vocabularies import resolve_tokenizer_path
from reelkin.storage.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of, read_stored_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("'''strevlmdS   \n\t　\x1c7½!é漢́", max_size=14), max_size=8
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(resolve_tokenizer_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )


def ids_of(codec, texts):
    ids = codec.ids_of(pa.array(texts, pa.string()))
    return [
        ids.values[start:end].tolist() for start, end in zip(ids.bounds, ids.bounds[1:])
    ]


@settings(max_examples=1000, deadline=None)
@given(TRICKY_TEXTS)
def test_pre_tokenize_matches_reference_regex(texts):
    slices, bounds = pre_tokenize(pa.array(texts, pa.string()))
    pre_tokens = [pre_token.decode() for pre_token in slices.to_pylist()]
    actual = [pre_tokens[start:end] for start, end in zip(bounds, bounds[1:])]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text(max_size=30), max_size=5) | TRICKY_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    assert ids_of(codec, texts) == [library.encode_ordinary(text) for text in texts]
    packed_ids = codec.encode(pa.array(texts, pa.string())).field("ids")
    assert codec.decode(packed_ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken_across_unicode_planes(codec, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 11) if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert ids_of(codec, [text]) == [library.encode_ordinary(text)]


def test_full_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PRE_TOKENS", 3)
    new_codec = bpe.BytePairCodec(codec.ranks)
    text = "one two three four five six one two"
    assert (
        ids_of(new_codec, [text])
        == ids_of(new_codec, [text])
        == [library.encode_ordinary(text)]
    )


def test_cache_retains_most_frequent_short_pre_tokens(codec, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PRE_TOKENS", 2)
    new_codec = bpe.BytePairCodec(codec.ranks)
    ids_of(new_codec, [" one one one two two three"])
    ids_of(new_codec, [" two two four four", *["x" * 100] * 9])
    assert sorted(new_codec.cached.to_pylist()) == [b" one", b" two"]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(
        st.text("ab", max_size=12) | st.text("ab", min_size=45, max_size=55), max_size=6
    ),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*texts, *tokens]
    assert ids_of(bpe.BytePairCodec(ranks), texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_document_digests_match_reference(spark, library, tiny_data):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_stored_rows(tiny_data, "documents")),
    ]

    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        payloads = (ids.tobytes(), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    digests_df = jobs.encoding_digests(
        spark, {"documents": make_documents(spark, texts)}
    )
    assert rows_of(digests_df) == [build_expected_row(*row) for row in enumerate(texts)]


def test_materialized_ids_decode_to_original_text(spark, codec):
    encoded_df = materialize(
        bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), codec).drop("text")
    )
    decoded = rows_of(bpe.decode(encoded_df, codec), "doc_id", "decoded")
    assert decoded == list(enumerate((text or "").encode() for text in EDGE_CASE_TEXTS))


def test_byte_offsets_locate_tokens_and_support_span_decoding(spark, codec, library):
    text = "Grüße aus the old town"
    encoded_df = bpe.encode(make_documents(spark, [None, text]), codec)
    span = (F.lit(len("Grüße aus".encode())), F.lit(len("Grüße aus the old".encode())))
    array_cols = [bpe.unpack_ids(f"tokens.{field}") for field in ("ids", "offsets")]
    actual = sorted(
        bpe.decode(encoded_df, codec, span=span)
        .select(*array_cols, "decoded")
        .collect()
    )
    ids = library.encode_ordinary(text)
    offsets = [len(library.decode_bytes(ids[:count])) for count in range(len(ids))]
    assert actual == [([], [], b""), (ids, offsets, b" the old")]


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([(10**6).to_bytes(4, "little")]))
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BytePairCodec({b"a": 0})
