"""Find users with near-duplicate movie sets using MinHash LSH and exact verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.pairs import expand_class_pairs, generate_pairs_by_group
from reelkin.operators.ratings import get_user_movie_pairs
from reelkin.storage.scratch import materialize

MIN_JACCARD = 0.8
# A pair at MIN_JACCARD collides in some band with probability 1 - (1 - 0.8^5)^16 > 0.998.
BANDS = 16
HASHES_PER_BAND = 5


def find_similar_user_pairs(ratings: DataFrame, min_movies: int) -> DataFrame:
    """Find pairs ``user_a < user_b`` with a Jaccard index of at least ``MIN_JACCARD``.

    The returned ``shared`` and ``jaccard`` values are exact. Users with identical movie sets form
    an equivalence class, which is hashed and compared once regardless of its size. Signatures are
    plain aggregates, so a user's movies are never collected in one place.
    """
    active_users = (
        ratings.groupBy("user_id").count().where(F.col("count") >= min_movies)
    )
    user_movies = materialize(
        get_user_movie_pairs(lookup_join(ratings, active_users, "user_id", "semi"))
    )

    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "movie_id")).alias(seed) for seed in "uv"
    ]
    users = user_movies.groupBy("user_id").agg(F.count("*").alias("size"), *digests)
    users = materialize(users.where(F.col("size") >= min_movies))
    fingerprint_cols = ["size", "u", "v"]
    classes = users.groupBy(fingerprint_cols).agg(F.min("user_id").alias("set_id"))
    members = materialize(
        lookup_join(users, classes, fingerprint_cols).select(
            "set_id", "user_id", "size"
        )
    )
    representatives = members.where(F.col("user_id") == F.col("set_id"))
    movie_sets = materialize(
        lookup_join(user_movies, representatives, "user_id").select(
            "set_id", "size", "movie_id"
        )
    )

    set_items = movie_sets.drop("size")
    probes = tiled_join(
        set_items.toDF("a", "movie_id"), _lsh_candidate_pairs(movie_sets), "a"
    )
    jaccard = F.count("*") / (F.col("sizes") - F.count("*"))
    similar_pairs = (
        probes.join(set_items.toDF("b", "movie_id"), ["b", "movie_id"])
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"), jaccard.alias("jaccard"))
        .where(F.col("jaccard") >= MIN_JACCARD)
        .drop("sizes")
        .union(representatives.select("set_id", "set_id", "size", F.lit(1.0)))
    )
    return expand_class_pairs(
        similar_pairs, members.drop("size"), "set_id", "user_id"
    ).select(
        F.col("a.user_id").alias("user_a"),
        F.col("b.user_id").alias("user_b"),
        "shared",
        "jaccard",
    )


def _lsh_candidate_pairs(movie_sets: DataFrame) -> DataFrame:
    """Return distinct set pairs ``a < b`` that collide in a band, with their summed ``sizes``."""
    hashes = [
        F.xxhash64("band", F.lit(seed), "movie_id") for seed in range(HASHES_PER_BAND)
    ]
    buckets = (
        movie_sets.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64(*map(F.min, hashes)).alias("bucket"))
        .drop("band")
    )
    candidates = generate_pairs_by_group(buckets, "bucket", "set_id")
    size_sum = F.col("a.size") + F.col("b.size")
    return (
        candidates.select("a.set_id", "b.set_id", size_sum)
        .toDF("a", "b", "sizes")
        .distinct()
    )
