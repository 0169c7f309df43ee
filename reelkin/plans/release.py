"""Publish the ratings, tags and catalogue as a dataset for external use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import with_global_rank
from reelkin.operators.ratings import STAR_SCALE, latest
from reelkin.sources.csv_files import write_csv
from reelkin.sources.layouts import MOVIES, RATINGS, TAGS
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize

FILE_FIELDS = {"ratings": RATINGS, "tags": TAGS, "movies": MOVIES}


def dataset_release(
    spark: SparkSession,
    data: Data,
    min_movies: int = 20,
    secret: str = "",
    out: str | None = None,
) -> DataFrame:
    """Publish active users' latest ratings, their tags and the referenced movies as CSV files.

    The three directories are committed atomically. Users are pseudonymised with a sequential
    ``public_id`` starting at 1, ordered by a hash salted with ``secret``; use a secret that the
    recipients do not know. The returned rows, labelled by ``dataset``, still contain the original
    user ids and must not be published.
    """
    latest_ratings = materialize(
        latest(load(spark, data, "ratings").where(F.col("rating").isin(STAR_SCALE)))
    )
    active_users = (
        latest_ratings.groupBy("user_id")
        .count()
        .where(F.col("count") >= min_movies)
        .select("user_id")
    )
    ranked_by_hash = with_global_rank(
        active_users, [F.sha2(F.concat_ws(":", F.lit(secret), "user_id"), 256)]
    )
    id_mapping = materialize(ranked_by_hash.withColumnRenamed("rank", "public_id"))

    valid_tags = load(spark, data, "movie_tags").where(
        F.isnotnull("movie_id") & (F.col("tag") != "")
    )
    ratings, tags = (
        materialize(lookup_join(df, id_mapping, "user_id"))
        for df in (latest_ratings, valid_tags.distinct())
    )
    referenced_movie_ids = (
        ratings.select("movie_id").union(tags.select("movie_id")).distinct()
    )
    movies = materialize(
        referenced_movie_ids.join(load(spark, data, "movies"), "movie_id", "left")
    )

    tables = {"ratings": ratings, "tags": tags, "movies": movies}
    with Output(spark, out).table("release").new_version() as path:
        for name, df in tables.items():
            write_csv(_format_for_release(df, name), f"{path}/{name}")
    combined = union_by_name(
        df.withColumn("dataset", F.lit(name)) for name, df in tables.items()
    )
    keys = ["dataset", "user_id", "public_id", "movie_id"]
    return combined.select(*keys, *combined.drop(*keys).columns)


def _format_for_release(rows: DataFrame, name: str) -> DataFrame:
    """Replace user ids with public ids, sort the rows and rename columns to their CSV headers."""
    pseudonymised = rows.drop("user_id").withColumnRenamed("public_id", "user_id")
    headers = {field.name: field.header or field.name for field in FILE_FIELDS[name]}
    return pseudonymised.select(*headers).orderBy(*headers).toDF(*headers.values())
