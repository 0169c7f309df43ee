"""Rating counts, rankings and summary reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions.catalog import parse_genres
from reelkin.functions.numbers import desc_rounded, snap_to_zero
from reelkin.functions.times import utc_date, utc_year
from reelkin.operators.joins import lookup_join
from reelkin.operators.labels import attach_labels
from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import (
    median_by_group,
    with_global_rank,
    top_k,
    top_k_per_group,
)
from reelkin.operators.ratings import (
    explode_genres,
    filter_dated_ratings,
    latest,
    filter_valid_ratings,
    with_genres,
)
from reelkin.sources.delimited import Field, extract_fields_by_header, parse_with_header
from reelkin.sources.layouts import MOVIES
from reelkin.sources.lines import (
    select_accepted,
    select_rejected,
    materialize_aggregates,
)
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output, format_schema
from reelkin.storage.scratch import materialize

# The heading and line format of the popularity report.
POPULARITY_HEADING = "   id | movie"
POPULARITY_LINE = "%5d | %s"


def rating_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count ratings per catalogue movie, omitting unrated movies.

    Aggregating before the join reduces each hot key to one row. If a malformed value caused the
    ids to be inferred as strings, non-integer ids are cast to null and dropped by the join.
    """
    movie_id = F.col("movie_id").try_cast("bigint")
    ratings, movies = (
        load(spark, data, name).withColumn("movie_id", movie_id)
        for name in ("ratings", "movies")
    )
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    return counts.join(movies, "movie_id").select("movie_id", "title", "rating_count")


def most_rated(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated catalogue movies, breaking ties by lowest id."""
    top_movies = top_k(
        rating_counts(spark, data), [F.desc("rating_count"), "movie_id"], k
    )
    return top_movies.select("rank", "movie_id", "title", "rating_count")


def popular_items(
    spark: SparkSession, data: Data, k: int = 10, out: str | None = None
) -> DataFrame:
    """Write a report of the most-rated catalogue movies."""
    output = Output(spark, out)
    tables = {name: load(spark, data, name) for name in ("ratings", "movies")}
    output.report(
        "schemas", (line for item in tables.items() for line in format_schema(*item))
    )
    return _write_popularity_report(
        most_rated(spark, tables, k), k, output, "popular_items"
    )


def popular_from_deliveries(
    spark: SparkSession,
    data: Data,
    k: int = 10,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a report of the most-rated movies directly from raw rating and catalogue files.

    Only well-formed lines with a movie id are counted. Each movie's title comes from its last line.
    """
    output, (movie_id_field, title_field, _) = Output(spark, out, strict), MOVIES

    def parse_and_aggregate(
        name: str, fields: list[Field], agg_expr: Column
    ) -> DataFrame:
        parsed = parse_with_header(load(spark, data, name), fields)
        summary = materialize_aggregates(parsed, "movie_id", agg_expr)
        output.quarantine(name, select_rejected(summary))
        return select_accepted(summary)

    counts = parse_and_aggregate(
        "rating_lines", [movie_id_field], F.count("*").alias("rating_count")
    )
    last_title = F.nullif(F.max_by("title", "line_no"), F.lit("")).alias("title")
    titles = parse_and_aggregate(
        "movie_lines", [movie_id_field, title_field], last_title
    )
    top_movies = top_k(
        counts.join(titles, "movie_id"), [F.desc("rating_count"), "movie_id"], k
    )
    ranking = top_movies.select("rank", "movie_id", "title", "rating_count")
    return _write_popularity_report(ranking, k, output, "popular_from_deliveries").drop(
        "report_line"
    )


def rating_text_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count each rating string in the raw files. ``4`` and ``4.0`` are distinct values."""
    return _count_rating_texts(_load_raw_ratings(spark, data))


def sorted_rating_text_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return counts per raw rating string in lexicographic order (``10`` before ``2``)."""
    return rating_text_counts(spark, data).orderBy("rating")


def rating_histogram(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Count each raw rating string and publish the histogram in lexicographic order."""
    output = Output(spark, out, strict)
    count = F.count("*").alias("rating_count")
    summary = materialize_aggregates(_load_raw_ratings(spark, data), "rating", count)
    output.quarantine("rating_lines", select_rejected(summary))
    histogram = with_global_rank(select_accepted(summary).dropna(), ["rating"])
    return output.table("rating_histogram").publish(
        histogram.select(F.col("rank").cast("int"), "rating", "rating_count")
    )


def movie_rating_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Compute rating statistics per movie, including unrated and uncatalogued movies."""
    ratings = filter_valid_ratings(load(spark, data, "ratings"))
    summary = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    # A separate distinct count keeps the other partial aggregates per movie, not per (movie, user).
    user_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("user_count")
    )
    return (
        summary.join(user_counts, "movie_id")
        .join(median_by_group(ratings, "movie_id", "rating"), "movie_id")
        .join(load(spark, data, "movies"), "movie_id", "full")
        .fillna(0, ["rating_count", "user_count"])
        .select(
            "movie_id",
            "title",
            "rating_count",
            "user_count",
            "mean_rating",
            "stddev_rating",
            F.col("median").alias("median_rating"),
            "first_rated_at",
            "last_rated_at",
        )
    )


def top_rated_by_genre(
    spark: SparkSession, data: Data, count_threshold: int = 50, k: int = 10
) -> DataFrame:
    """Return each genre's ``k`` top-rated movies with more than ``count_threshold`` ratings."""
    eligible_movies = (
        filter_valid_ratings(load(spark, data, "ratings"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating"))
        .where(F.col("rating_count") > count_threshold)
        .join(load(spark, data, "movies"), "movie_id")
        .withColumn("genre", F.explode(parse_genres(F.col("genres"))))
    )
    order = [desc_rounded("mean_rating"), F.desc("rating_count"), "movie_id"]
    top_movies = top_k_per_group(eligible_movies, "genre", order, k)
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "rating_count", "mean_rating"
    )


def popular_by_month(spark: SparkSession, data: Data, k: int = 10) -> DataFrame:
    """Return each month's most-rated catalogue movies with their previous-month count and rank."""
    movies = load(spark, data, "movies")
    counts = materialize(
        filter_dated_ratings(load(spark, data, "ratings"))
        .groupBy(
            F.trunc(utc_date(F.col("rated_at")), "month").alias("month"), "movie_id"
        )
        .agg(F.count("*").alias("rating_count"))
        .join(movies, "movie_id", "semi")
    )
    previous_counts = counts.select(
        F.add_months("month", 1).alias("month"),
        "movie_id",
        F.col("rating_count").alias("previous_count"),
    )
    top_movies = top_k_per_group(
        counts, "month", [F.desc("rating_count"), "movie_id"], k
    )
    top_movies = materialize(
        attach_labels(top_movies, previous_counts, "month", "movie_id")
    )

    # Avoid a sort by computing each rank as the number of movies ranked at or above it.
    count_diff = F.col("count") - F.col("previous_count")
    ranks_at_or_above = (count_diff > 0) | (
        (count_diff == 0) & (F.col("rival") <= F.col("movie_id"))
    )
    previous_ranks = (
        lookup_join(
            previous_counts.toDF("month", "rival", "count"),
            top_movies.dropna(),
            "month",
        )
        .where(ranks_at_or_above)
        .groupBy("month", "movie_id")
        .agg(F.count("*").alias("previous_rank"))
    )
    ranking = top_movies.join(previous_ranks, ["month", "movie_id"], "left")
    return ranking.join(movies, "movie_id").select(
        F.col("month").cast("string").substr(1, len("YYYY-MM")).alias("month"),
        "rank",
        "movie_id",
        "title",
        "rating_count",
        F.coalesce("previous_count", F.lit(0)).alias("previous_count"),
        "previous_rank",
    )


def genre_year_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate ratings by genre and year, with subtotals that count multi-genre movies once."""
    ratings = filter_dated_ratings(filter_valid_ratings(load(spark, data, "ratings")))
    ratings_with_genres = with_genres(ratings, load(spark, data, "movies"))
    # Every rating also counts once under a null genre, which represents the all-genres subtotal.
    genres = F.array_append(F.coalesce("genres", F.array()), F.lit(None).cast("string"))
    genre, year = F.col("genre"), F.col("rating_year")
    level = (
        F.when(genre.isNotNull() & year.isNotNull(), "genre_year")
        .when(genre.isNotNull(), "genre")
        .when(year.isNotNull(), "year")
        .otherwise("total")
    )
    # Count distinct users exactly with bitmaps (64 consecutive ids per row) to reduce shuffle size.
    block = F.shiftright("user_id", 6).alias("block")
    bitmask = F.expr("shiftleft(1L, user_id & 63)")
    yearly = (
        ratings_with_genres.withColumn("rating_year", utc_year(F.col("rated_at")))
        .withColumn("genre", F.explode(genres))
        .groupBy("genre", "rating_year", block)
        .agg(
            F.count("*").alias("ratings"),
            F.sum("rating").alias("stars"),
            F.bit_or(bitmask).alias("users"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("ratings", "stars")]
    overall = yearly.groupBy("genre", "block").agg(
        *sums, F.bit_or("users").alias("users")
    )
    return (
        union_by_name([yearly, overall])
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.sum(F.bit_count("users")).alias("user_count"),
            (F.sum("stars") / F.sum("ratings")).alias("mean_rating"),
        )
        .select(level.alias("level"), "*")
    )


def user_rating_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each user's rating count, mean, bias relative to movie means and most-rated genre."""
    latest_ratings = materialize(latest(load(spark, data, "ratings")).drop("rated_at"))
    movie_means = latest_ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("movie_mean")
    )
    user_stats = (
        lookup_join(latest_ratings, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("rating").alias("mean_rating"),
            snap_to_zero(F.avg(F.col("rating") - F.col("movie_mean"))).alias(
                "generosity"
            ),
        )
    )
    genre_counts = (
        explode_genres(latest_ratings, load(spark, data, "movies"))
        .groupBy("user_id", "genre")
        .count()
    )
    top_genres = top_k_per_group(genre_counts, "user_id", [F.desc("count"), "genre"], 1)
    top_genres = top_genres.select("user_id", F.col("genre").alias("top_genre"))
    return user_stats.join(top_genres, "user_id", "left")


def rater_retention(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly cohort retention, grouping users by the month of their first rating."""
    rating_date = utc_date(F.col("rated_at"))
    ratings = filter_dated_ratings(load(spark, data, "ratings")).dropna(
        subset="user_id"
    )
    # The number of calendar months bounds each user's set and each cohort's window partition.
    active_months = F.collect_set(
        12 * F.year(rating_date) + F.month(rating_date) - 1
    ).alias("months")
    first_month = F.col("first")
    active_users = F.col("active_users")
    cohort_size = F.max(active_users).over(Window.partitionBy(first_month))
    return (
        ratings.groupBy("user_id")
        .agg(active_months)
        .select(
            F.array_min("months").alias("first"), F.explode("months").alias("month")
        )
        .groupBy("first", "month")
        .agg(F.count("*").alias("active_users"))
        .select(
            F.format_string(
                "%04d-%02d", F.floor(first_month / 12), first_month % 12 + 1
            ).alias("cohort"),
            (F.col("month") - first_month).alias("months_since"),
            cohort_size.alias("cohort_size"),
            active_users,
            (active_users / cohort_size).alias("retention"),
        )
    )


def _load_raw_ratings(spark: SparkSession, data: Data) -> DataFrame:
    return extract_fields_by_header(
        load(spark, data, "rating_lines"), [Field("rating")]
    )


def _write_popularity_report(
    ranking: DataFrame, k: int, output: Output, name: str
) -> DataFrame:
    """Write the top ``k`` movies as a report and return them with a ``report_line`` column."""
    line = F.format_string(POPULARITY_LINE, "movie_id", "title")
    ranking = materialize(ranking.withColumn("report_line", line))
    output.report(
        name,
        [POPULARITY_HEADING, *(row.report_line for row in sorted(ranking.take(k)))],
    )
    return ranking


def _count_rating_texts(cells: DataFrame) -> DataFrame:
    return (
        select_accepted(cells)
        .dropna()
        .groupBy("rating")
        .agg(F.count("*").alias("rating_count"))
    )
