"""Test the array helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.common import batches
from reelkin.llm.common.characters import to_code_points
from reelkin.llm.common.groups import UnionFind
from reelkin.llm.common.ragged import Ragged
from tests.llm.samples import label_connected_components


@given(st.lists(st.text("ab é", max_size=6), max_size=6), st.integers(0, 2))
def test_runs_do_not_cross_text_boundaries(texts, offset):
    text_bytes = Ragged.from_binary(pa.array(texts, pa.string())[offset:])
    runs, bounds = text_bytes.runs(text_bytes.values != ord(" "))
    words = runs.to_binary().to_pylist()
    actual = [words[start:end] for start, end in zip(bounds, bounds[1:])]
    assert actual == [re.findall(b"[^ ]+", text.encode()) for text in texts[offset:]]


@given(st.lists(st.text(max_size=5), max_size=5))
def test_sums_code_points_per_text(texts):
    code_points = to_code_points(pa.array(texts, pa.string()))
    assert code_points.sums(code_points.values).tolist() == [
        sum(map(ord, text)) for text in texts
    ]


def test_chunks_cover_each_row_once_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    texts = ["", "abc", "x" * 50, "", "abcdef", "abcdef", "a"]
    chunks = [texts[row_slice] for row_slice in batches.chunk_slices(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert len(chunks) > 2 and all(chunks)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_root_is_minimum_node_in_component(edges):
    union_find = UnionFind(20)
    for edge_batch in (edges[::2], edges[1::2]):
        union_find.link(*np.array(edge_batch, np.int64).reshape(-1, 2).T)
    assert union_find.roots.tolist() == label_connected_components(20, edges)
