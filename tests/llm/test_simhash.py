"""Test SimHash clusters against reference fingerprints and brute-force Hamming distances."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelkin.llm import jobs, simhash
from reelkin.llm.simhash import drop_near_duplicates, link_similar_fingerprints
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    label_connected_components,
    prose,
    with_clashing_columns,
)
from tests.support import rows_of


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicate_texts(rng):
    texts = []
    for _ in range(25):
        words = prose(rng, 400).split()
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    return [
        *texts,
        texts[0].upper(),
        texts[3].replace(" ", " \n"),
        "one two",
        *EDGE_CASE_TEXTS,
    ]


def make_clustered_fingerprints(rng):
    """Generate one dense cluster of fingerprints, plus chains that flip a few bits per step."""

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    fingerprints = {flip_random_bits(centre, rng.randint(0, 3)) for _ in range(300)}
    for _ in range(60):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_random_bits(value, rng.randint(2, 7)) for _ in range(8)
        }
    return sorted(value - 2**63 for value in fingerprints)


def test_fingerprints_and_components_match_brute_force(spark, draw):
    texts = make_near_duplicate_texts(draw)
    fingerprints = list(map(fingerprint, texts))
    component_ids = label_connected_components(
        len(texts), find_near_duplicate_pairs(fingerprints, 4)
    )
    actual = rows_of(
        jobs.duplicate_documents(spark, {"documents": make_documents(spark, texts)})
    )
    assert actual == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in range(len(texts))
    ]
    assert 25 < len(set(component_ids)) < len(set(fingerprints))


@pytest.mark.parametrize(
    "distance, size", [(4, 1), (4, 10**7), (4, 10**11), (2, 10**9), (7, 1)]
)
def test_components_match_brute_force_at_any_index_depth(
    spark, draw, small_tiles, distance, size
):
    fingerprints = make_clustered_fingerprints(draw)
    nodes_df = spark.createDataFrame(zip(fingerprints), "node bigint")
    node_index = {value: index for index, value in enumerate(fingerprints)}
    edges = [
        (node_index[a], node_index[b])
        for a, b in link_similar_fingerprints(nodes_df, size, distance).collect()
    ]
    expected = label_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )
    assert label_connected_components(len(fingerprints), edges) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplication_keeps_one_row_per_cluster(
    spark, draw, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(simhash, "BROADCAST_IDENTITIES", broadcast_limit)
    a, b, c, d = (prose(draw, 100) for _ in range(4))
    rows = [
        (7, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (9, b.upper()),
        (None, c),
        (None, c),
    ]
    rows += [(5, d), (5, d + " "), (11, None), (12, "")]
    ids, texts = map(list, zip(*rows))
    docs_df = with_clashing_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, row.text and row.text.strip()) for row in deduplicated_df.collect()
    ]
    assert len(actual) == 5 and set(actual) == {
        (3, a),
        (3, b),
        (None, c),
        (5, d),
        (11, None),
    }


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_similar_fingerprints(spark.range(1).toDF("node"), 1, 8)
