"""Test embedding deduplication and search against brute-force NumPy results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkin.llm import jobs
from reelkin.llm.vectors import near_duplicates, nearest
from reelkin.llm.vectors.near_duplicates import find_near_duplicate_vectors
from reelkin.llm.vectors.permutations import InvertedFiles
from reelkin.llm.vectors.quantisation import Quantiser
from reelkin.operators.matrices import normalize_rows
from reelkin.operators.tiles import compare_in_tiles
from tests.llm.samples import make_embeddings, label_connected_components
from tests.support import get_max_task_share, rows_of

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, NAN],
    [INF, 1.0],
    [1.0, -INF],
]
# Valid vectors that have no other vector of the same dimension to match.
MISMATCHED_DIMENSION_VECTORS = [[1.0], [1.0, 0.0, 0.0]]


@pytest.fixture
def generator():
    return np.random.default_rng(3)


def make_clustered_vectors(generator, num_clusters, size, noise, dimension=24):
    centroids = normalize_rows(generator.normal(size=(num_clusters, dimension)))
    points = centroids[generator.integers(num_clusters, size=size)]
    return points + generator.normal(scale=noise / dimension**0.5, size=points.shape)


def round_to_float32(vectors):
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("min_cosine", [0.98, 0.6])
def test_duplicate_counts_and_components_match_brute_force(
    spark, generator, small_tiles, monkeypatch, min_cosine
):
    monkeypatch.setattr(near_duplicates, "LIST_LENGTH", 25)
    vectors = np.vstack(
        [
            make_clustered_vectors(generator, 80, 600, 0.14),
            make_clustered_vectors(generator, 1, 300, 0.15),
        ]
    )
    vectors = round_to_float32(
        vectors * generator.uniform(0.1, 9, size=(len(vectors), 1))
    )
    vectors = np.vstack([vectors, vectors[::9], vectors[[700] * 50]])
    labels = generator.choice(2, size=len(vectors), p=[0.8, 0.2])
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = label_connected_components(len(vectors), np.argwhere(adjacency))

    embeddings_df = make_embeddings(spark, vectors.tolist(), labels.tolist())
    actual = rows_of(
        find_near_duplicate_vectors(embeddings_df, min_cosine, sample_size=200)
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_asymmetric_distances_bound_true_distance_and_prune_most_pairs(generator):
    vectors = normalize_rows(generator.normal(size=(3000, 32)))
    quantiser = Quantiser.fit(vectors[:1500], lists=8, subspaces=8)
    list_ids, probed = quantiser.assign(vectors, 0.1)
    members = vectors[list_ids == 0]
    codes, error = quantiser.encode(members, list_ids[list_ids == 0])
    approx_distances = np.sqrt(quantiser.asymmetric_distances(codes, vectors, 0))
    true_distances = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (np.abs(approx_distances - true_distances) <= error[:, None] + 1e-4).all()
    assert np.mean(approx_distances <= 0.2 + error[:, None]) < 0.01
    assert probed.mean() < 0.5


def test_invalid_rows_are_unmatched_and_duplicate_rows_match(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [3e38, 1e30], 0),
        (3, [1e-44, 0.0], 0),
    ]
    rows += [
        (n, [1.0, 0.0], label) for n, label in [(4, None), (5, None), (6, 1), (None, 0)]
    ]
    rows += [
        (10 + index, vector, 0)
        for index, vector in enumerate(
            INVALID_VECTORS * 2 + MISMATCHED_DIMENSION_VECTORS
        )
    ]
    ids, vectors, labels = map(list, zip(*rows))
    actual = rows_of(
        find_near_duplicate_vectors(make_embeddings(spark, vectors, labels, ids))
    )
    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in ids[4:] if vec_id]
    assert actual == [(None, 0, None, True), *duplicates, *singletons]


@pytest.fixture
def mixed(generator):
    """Return (vectors, first id) pairs for three models with different embedding dimensions."""
    shapes = [(300, 24), (90, 6), (120, 40)]
    vector_sets = [
        round_to_float32(make_clustered_vectors(generator, 12, size, 0.14, dim))
        for size, dim in shapes
    ]
    return list(zip(vector_sets, [0, 300, 390]))


def test_deduplicates_vectors_within_each_dimension(spark, mixed, small_tiles):
    expected = []
    for vectors, first_id in mixed:
        adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98
        component_ids = label_connected_components(len(vectors), np.argwhere(adjacency))
        assert adjacency.sum() > 2 * len(vectors)
        expected += [
            (first_id + n, row.sum() - 1, first_id + component_ids[n])
            for n, row in enumerate(adjacency)
        ]
    embeddings_df = make_embeddings(
        spark, [row for vectors, _ in mixed for row in vectors.tolist()]
    )
    assert rows_of(find_near_duplicate_vectors(embeddings_df).drop("kept")) == expected


def test_queries_with_less_common_dimensions_get_exact_neighbours(
    spark, mixed, monkeypatch
):
    monkeypatch.setattr(nearest, "CELL_SIZE", 30)
    embeddings_df = make_embeddings(
        spark, [row for vectors, _ in mixed for row in vectors.tolist()]
    )
    actual = rows_of(
        nearest.find_nearest_neighbours(embeddings_df, embeddings_df, 3).drop("score")
    )
    expected = []
    for vectors, first_id in mixed[1:]:
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        top_k = np.ndenumerate(np.argsort(-scores)[:, :3])
        expected += [
            (first_id + query, rank + 1, first_id + neighbour)
            for (query, rank), neighbour in top_k
        ]
    assert actual[3 * 300 :] == expected


def test_skewed_cell_is_split_across_tasks(spark, small_tiles):
    skewed_df = spark.range(600).select(
        F.col("id").alias("node"), F.lit(0).alias("cell")
    )

    def count_tile_rows(members, queries):
        return pa.table({"members": [len(members)], "visitors": [len(queries)]})

    tiles_df = compare_in_tiles(
        skewed_df,
        skewed_df,
        ["cell"],
        count_tile_rows,
        "members bigint, visitors bigint",
    )
    tile_sizes = tiles_df.collect()
    assert (
        sum(num_members * num_queries for num_members, num_queries in tile_sizes)
        == 600 * 600
    )
    assert max(map(max, tile_sizes)) < 100
    assert get_max_task_share(tiles_df) < 0.2


def test_inverted_files_compute_spearman_footrule(generator):
    permutations = np.array([generator.permutation(12)[:5] for _ in range(40)])

    def get_pivot_ranks(permutation):
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    expected = [
        abs(get_pivot_ranks(other) - get_pivot_ranks(permutations[0])).sum()
        for other in permutations
    ]
    assert (
        InvertedFiles(permutations, 12).footrule(permutations[0]).tolist() == expected
    )


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "off centre", "clustered"])
def test_recall_and_exact_scores(spark, generator, monkeypatch, caplog, shape):
    monkeypatch.setattr(nearest, "CELL_SIZE", 400)
    caplog.set_level("INFO", logger=nearest.__name__)
    vectors = normalize_rows(generator.normal(size=(4000, 32)))
    if shape == "uneven lengths":
        vectors *= generator.lognormal(sigma=0.7, size=(4000, 1))
    if shape == "off centre":
        vectors += 0.5
    if shape == "clustered":
        vectors = make_clustered_vectors(generator, 60, 4000, 0.3)
    vectors = round_to_float32(vectors)
    embeddings_df = make_embeddings(spark, vectors.tolist())
    actual = rows_of(jobs.similar_embeddings(spark, {"embeddings": embeddings_df}))

    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 4000, 20) for r in range(1, 21)
    ]
    hits = 0
    for start in range(0, len(actual), 20):
        query, (_, _, ids, scores) = actual[start][0], zip(*actual[start : start + 20])
        exact_scores = vectors @ vectors[query]
        exact_scores[query] = -np.inf
        assert list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:20]))
    assert hits >= 0.95 * len(actual)
    probe_pct, rerank_pct = caplog.records[-1].args
    assert probe_pct * rerank_pct / 100 < (5 if shape == "clustered" else 40)


def test_breaks_ties_by_smallest_id_across_tiles(spark, small_tiles):
    embeddings_df = make_embeddings(spark, [[0.1, 0.7]] * 200)
    actual = rows_of(
        nearest.find_nearest_neighbours(
            embeddings_df.where("vec_id IN (1, 150)"), embeddings_df, 3
        )
    )
    assert [row[2] for row in actual] == [0, 2, 3, 0, 1, 2]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.5, 9.0]),
        (2, [0.5, 9.0]),
    ]
    rows += [
        (20 * n, vector)
        for n, vector in enumerate(
            INVALID_VECTORS + MISMATCHED_DIMENSION_VECTORS, start=1
        )
    ]
    rows += [(None, [1.0, 0.0])]
    ids, vectors = map(list, zip(*rows))
    result_df = jobs.similar_embeddings(
        spark, {"embeddings": make_embeddings(spark, vectors, ids=ids)}
    )
    assert rows_of(result_df) == [(0, 1, 2, 0.5), (0, 2, 1, -2.0)]
