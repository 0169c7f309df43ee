"""Test that approximate jobs stay within their documented error bounds."""

from collections import Counter
from itertools import combinations

import pytest

from reelkin.operators import pairs
from reelkin.plans import estimates
from reelkin.plans.inputs_sql import DATED_RATINGS, GENRES
from reelkin.plans.purchases import approx_spend_quantiles
from reelkin.plans.similarity_sql import ITEM_COSINE
from tests.support import rows_of, run_sql, make_tables

GENRE_YEARS = f"""
WITH {DATED_RATINGS}, {GENRES}
SELECT genre, year(rating_day) AS year, user_id FROM dated JOIN movie_genres USING (movie_id)
WHERE user_id IS NOT NULL
"""


def assert_counts_are_close(df, query, data_dir):
    exact = {row[:-1]: row[-1] for row in run_sql(query, data_dir).fetchall()}
    actual = {row[:-1]: row[-1] for row in rows_of(df)}
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )


def assert_heavy_hitters(df, counts):
    total, rows = counts.total(), rows_of(df)
    assert {row[0] for row in rows} >= {
        movie for movie in counts if counts[movie] > 0.005 * total
    }
    for movie, estimate, total_rows in rows:
        assert counts[movie] >= 0.004 * total
        assert abs(estimate - counts[movie]) <= 0.001 * total
        assert total_rows == total


def test_popular_items_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id_expr = "CASE WHEN id % 199 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS movie_id"
    ratings_df = spark.range(200_000).selectExpr(movie_id_expr)
    counts = Counter(ratings_df.toArrow()["movie_id"].to_pylist())
    assert_heavy_hitters(
        estimates.approx_popular_items(spark, {"ratings": ratings_df}), counts
    )


def test_quantiles_preserve_decimal_precision(spark):
    data = make_tables(spark, purchase_lines=["1,a,999999999999.9999"] * 101)
    actual = {
        str(row.estimate) for row in approx_spend_quantiles(spark, data).collect()
    }
    assert actual == {"999999999999.9999", "100999999999999.9899"}


@pytest.mark.parametrize("busy_from", [1_000, 1], ids=["paired in full", "sampled"])
def test_duplicate_ratings_cause_no_false_positives_or_negatives(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", busy_from)
    dissimilar = [(0, 1, 4.0), (0, 2, 4.0)] * 8
    dissimilar += [
        (user, *rating) for user in range(1, 41) for rating in [(1, 5.0), (2, 0.5)]
    ]
    similar = [(100, 3, 4.0), *[(100, 4, 4.0)] * 20]
    similar += [(user, movie, 4.0) for user in range(101, 150) for movie in (3, 4, 4)]
    data = make_tables(spark, ratings=[(*row, None) for row in dissimilar + similar])
    assert rows_of(estimates.approx_item_cosine(spark, data)) == [
        (3, 4, pytest.approx(1), 118)
    ]


def test_finds_pairs_rated_only_by_sampled_users(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 30)
    ratings = [(user, movie, 4.0, None) for user in range(101) for movie in range(40)]
    actual = rows_of(
        estimates.approx_item_cosine(spark, make_tables(spark, ratings=ratings))
    )
    assert len(actual) >= 0.98 * 40 * 39 / 2
    assert {row[3] for row in actual} == {101}


def find_similar_pairs(user_movies):
    active_users = sorted(
        user for user, movies in user_movies.items() if len(movies) >= 20
    )
    overlaps = [
        (a, b, len(user_movies[a] & user_movies[b]))
        for a, b in combinations(active_users, 2)
    ]
    scored = [
        (a, b, shared, shared / len(user_movies[a] | user_movies[b]))
        for a, b, shared in overlaps
    ]
    return {row for row in scored if row[-1] >= 0.8}


def test_finds_lookalikes_within_and_across_groups_of_identical_users(spark):
    user_movies = {
        user: set(range(user % 4 * 3, 27 + user % 4 * 3)) for user in range(60)
    }
    user_movies[99] = set(range(19))
    ratings = [
        (user, movie, None, None)
        for user, movies in user_movies.items()
        for movie in movies
    ]
    result_df = estimates.approx_lookalike_users(
        spark, make_tables(spark, ratings=ratings * 2)
    )
    assert rows_of(result_df) == sorted(find_similar_pairs(user_movies))
