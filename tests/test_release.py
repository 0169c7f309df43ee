"""Check the published dataset against reference SQL, and its exported files against its rows."""

import csv

import numpy as np

from reelkin.plans.release import dataset_release
from tests.support import rows_of, make_tables

FILES = {
    "ratings": (
        "userId,movieId,rating,timestamp",
        ["public_id", "movie_id", "rating", "rated_at"],
    ),
    "tags": (
        "userId,movieId,tag,timestamp",
        ["public_id", "movie_id", "tag", "tagged_at"],
    ),
    "movies": ("movieId,title,genres", ["movie_id", "title", "genres"]),
}


def test_public_ids_are_a_permutation_keyed_by_the_secret(spark):
    ratings = [(user, 1, 4.0, 0) for user in range(200)]
    data = make_tables(spark, ratings=ratings, movie_tags=[], movies=[])

    def get_public_ids(secret):
        released_df = dataset_release(spark, data, 1, secret).where(
            "dataset = 'ratings'"
        )
        return [
            public_id for _, public_id in rows_of(released_df, "user_id", "public_id")
        ]

    # Dummy secrets for testing only.
    first_ids = get_public_ids("one")
    second_ids = get_public_ids("two")
    assert (
        sorted(first_ids) == sorted(second_ids) == list(range(1, 201))
        and first_ids != second_ids
    )
    assert abs(np.corrcoef(first_ids, range(200))[0, 1]) < 0.3
