"""Base views of the ratings and tags tables, shared by the other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.catalog import parse_genres
from reelkin.functions.numbers import is_finite
from reelkin.functions.times import is_valid_timestamp
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize

USER_MOVIE = ["user_id", "movie_id"]
STAR_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
MIN_LIKED_RATING = 4.0
MIN_RATINGS_FOR_HOLDOUT = 5


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Return whether a row has both ids and a finite rating. The result is never null."""
    return has_ids() & is_finite(F.col("rating"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings without deduplicating them."""
    return ratings.where(is_valid_rating())


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a valid ``rated_at`` timestamp."""
    return ratings.where(is_valid_timestamp(F.col("rated_at")))


def recency_key() -> Column:
    """Return the sort key for versions of a rating: timestamp (nulls first), then value."""
    return F.struct("rated_at", "rating")


def latest(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and movie."""
    deduplicated = (
        filter_valid_ratings(ratings)
        .groupBy(USER_MOVIE)
        .agg(F.max(recency_key()).alias("newest"))
    )
    return deduplicated.select(*USER_MOVIE, "newest.rating", "newest.rated_at")


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that were ever rated four stars or more."""
    return (
        filter_valid_ratings(ratings)
        .where(F.col("rating") >= MIN_LIKED_RATING)
        .select(USER_MOVIE)
        .distinct()
    )


def get_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs, regardless of the rating value."""
    return ratings.where(has_ids()).select(USER_MOVIE).distinct()


def split_leave_last_out(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the latest ratings into training and test sets. The test label column is ``actual``.

    The test set is the last rating of every user with at least ``MIN_RATINGS_FOR_HOLDOUT`` ratings.
    """
    latest_ratings = materialize(latest(ratings))
    last_rating = F.max(F.struct("rated_at", "movie_id", "rating")).alias("last")
    holdout = materialize(
        latest_ratings.groupBy("user_id")
        .agg(last_rating, F.count("*").alias("movies"))
        .where(F.col("movies") >= MIN_RATINGS_FOR_HOLDOUT)
        .select("user_id", "last.movie_id", F.col("last.rating").alias("actual"))
    )
    return latest_ratings.join(holdout, USER_MOVIE, "anti"), holdout


def with_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``genres`` array, or null if the movie is not in the catalog."""
    catalog = movies.select("movie_id", parse_genres(F.col("genres")).alias("genres"))
    return lookup_join(df, catalog, "movie_id", "left")


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per ``genre`` of its movie."""
    return with_genres(df, movies).select(
        *df.columns, F.explode("genres").alias("genre")
    )


def tag_counts(tags: DataFrame) -> DataFrame:
    """Count distinct users as ``user_count`` per movie and trimmed, lowercased ``tag``."""
    normalized = tags.where(has_ids()).withColumn("tag", F.lower(F.trim("tag")))
    return (
        normalized.where(F.col("tag") != "")
        .groupBy("movie_id", "tag")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
