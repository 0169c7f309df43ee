"""Test that pair sums from packed user histories match the baseline without shuffling pairs."""

import math

import numpy as np
import pytest

from reelkin.operators import corating, histories
from reelkin.operators.similarity import cosine_terms, materialize_rating_stats
from reelkin.plans import similarity
from tests.support import (
    assert_same_rows,
    counted_jobs,
    get_io_bytes,
    rows_of,
    make_tables,
)


def test_pair_sums_from_histories_match_baseline(spark, monkeypatch):
    rng = np.random.default_rng(0)
    movies = [-(2**63), 2**63 - 1, *range(-150, 150), *[-7, 3, 2**40] * 40]
    samples = rng.integers([60, len(movies), 900], size=(2_000, 3)).tolist()
    ratings = [
        (user, movies[index], value / 64 - 1, 0) for user, index, value in samples
    ]
    ratings += [
        (-1, 1_000, 4.0, 0),
        (-2, 3, 4.0, 0),
        (-3, 1_001, 0.0, 0),
        (-3, 1_002, -1.0, 0),
    ]
    rating_stats_df = materialize_rating_stats(
        make_tables(spark, ratings=ratings)["ratings"]
    )
    expected = rows_of(corating.compute_pair_sums(rating_stats_df, cosine_terms()))

    monkeypatch.setattr(corating, "WORTH_PACKING", 0)
    monkeypatch.setattr(histories, "PAIRS_AT_ONCE", 300)
    assert sorted(histories.find_hot_movies(rating_stats_df, 8)) == [-7, 3, 2**40]
    assert_same_rows(
        rows_of(corating.compute_pair_sums(rating_stats_df, cosine_terms())), expected
    )


@pytest.mark.parametrize("users", [0, 100])
def test_histories_without_pairs_return_no_rows(spark, monkeypatch, users):
    monkeypatch.setattr(corating, "WORTH_PACKING", 0)
    data = make_tables(spark, ratings=[(user, user, 4.0, 0) for user in range(users)])
    assert rows_of(similarity.item_cosine(spark, data)) == []


def test_pairs_from_long_histories_are_not_shuffled(spark):
    ratings_df = spark.range(9_000).selectExpr(
        "id % 3 AS user_id",
        "id AS movie_id",
        "(1 + pmod(xxhash64(id), 10)) / 2 AS rating",
    )
    with counted_jobs(spark) as job_ids:
        pair_count = similarity.item_cosine(spark, {"ratings": ratings_df}).count()
    assert pair_count == 3 * math.comb(3_000, 2)
    assert get_io_bytes(spark, job_ids) < 50 * 9_000
