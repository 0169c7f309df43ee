"""Jobs for the movie catalog and user-assigned tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.catalog import (
    parse_genres,
    extract_title_name,
    extract_title_year,
)
from reelkin.operators.joins import lookup_join
from reelkin.operators.labels import attach_labels
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import tag_counts
from reelkin.operators.similarity import find_similar_movies_by_tags
from reelkin.sources.tables import Data, load


def catalog_normalize(spark: SparkSession, data: Data) -> DataFrame:
    """Split titles into name and year, parse genres, and map duplicates to their ``first_id``."""
    title = F.col("title")
    movies = load(spark, data, "movies").withColumns(
        {"name": extract_title_name(title), "release_year": extract_title_year(title)}
    )
    # Use a struct as the join key so that rows also match when both years are null.
    movies = movies.withColumn("work", F.struct(F.lower("name"), "release_year"))
    first_ids = (
        movies.where(title.isNotNull())
        .groupBy("work")
        .agg(F.min("movie_id").alias("first"))
    )
    return lookup_join(movies, first_ids, "work", "left").select(
        "movie_id",
        "name",
        "release_year",
        parse_genres(F.col("genres")).alias("genre_list"),
        F.coalesce("first", "movie_id").alias("first_id"),
    )


def top_tags_per_movie(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags for each movie by user count."""
    counts = tag_counts(load(spark, data, "movie_tags"))
    top_tags = top_k_per_group(counts, "movie_id", [F.desc("user_count"), "tag"], k)
    return top_tags.select("movie_id", "rank", "tag", "user_count")


def similar_items_by_tags(
    spark: SparkSession, data: Data, movie_id: int = 1
) -> DataFrame:
    """Return the ten movies most similar to ``movie_id`` by tags. Useful when ratings are sparse."""
    similar_movies = find_similar_movies_by_tags(
        tag_counts(load(spark, data, "movie_tags")), movie_id
    )
    with_titles = attach_labels(
        similar_movies, load(spark, data, "movies"), "movie_id"
    ).orderBy("rank")
    return with_titles.select("rank", "movie_id", "title", "score", "shared_tags")
