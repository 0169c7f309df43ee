"""Streaming jobs that incrementally update tables from rating files.

Each job processes the files that arrived since its last run with the same ``out`` directory, and
returns the cumulative result. Results do not depend on row order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.numbers import is_finite
from reelkin.functions.times import SECONDS_PER_WEEK, utc_date
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import (
    filter_dated_ratings,
    is_valid_rating,
    filter_valid_ratings,
)
from reelkin.operators.sessions import half_hour_spans, sittings
from reelkin.operators.similarity import is_similar, rating_cells, cosine_sums_for_movie
from reelkin.sources.csv_files import parse_typed_rows
from reelkin.sources.layouts import RATINGS
from reelkin.sources.lines import number_lines
from reelkin.sources.tables import Data, load, load_stream
from reelkin.storage import layouts
from reelkin.storage.layouts import TableLayout, Transform
from reelkin.storage.output import Output
from reelkin.storage.running import RunningTable
from reelkin.storage.scratch import materialize
from reelkin.streaming.batches import process_available_batches, filter_new_rows

WINDOW_WEEKS = 4


def stream_rating_histogram(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Maintain a daily histogram of rating values."""

    def summarise(batch_df: DataFrame) -> DataFrame:
        day = utc_date(F.col("rated_at")).alias("rating_day")
        finite_ratings = filter_dated_ratings(batch_df).where(
            is_finite(F.col("rating"))
        )
        return finite_ratings.groupBy(day, "rating").agg(
            F.count("*").alias("rating_count")
        )

    counts = _update_running_table(spark, data, out, layouts.DAILY_RATINGS, summarise)
    daily_totals = counts.groupBy("rating_day").agg(
        F.sum("rating_count").alias("day_count")
    )
    return lookup_join(counts, daily_totals, "rating_day")


def stream_trending_items(
    spark: SparkSession, data: Data, k: int = 10, out: str | None = None
) -> DataFrame:
    """Track the ``k`` most-rated catalogued movies over four-week windows that slide weekly."""

    def summarise(batch_df: DataFrame) -> DataFrame:
        week_start = F.col("rated_at") - F.col("rated_at") % SECONDS_PER_WEEK
        window_starts = F.array(
            *(week_start - offset * SECONDS_PER_WEEK for offset in range(WINDOW_WEEKS))
        )
        return (
            filter_dated_ratings(batch_df)
            .dropna(subset="movie_id")
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "movie_id")
            .agg(F.count("*").alias("rating_count"))
        )

    counts = _update_running_table(spark, data, out, layouts.WINDOW_COUNTS, summarise)
    movies = load(spark, data, "movies")
    catalogued_counts = counts.join(movies, "movie_id", "semi")
    top_movies = top_k_per_group(
        catalogued_counts, "window_start", [F.desc("rating_count"), "movie_id"], k
    )
    with_titles = top_movies.join(movies, "movie_id")
    return with_titles.select(
        "window_start", "rank", "movie_id", "title", "rating_count"
    )


def stream_latest_ratings(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Maintain each user's latest rating of each movie, and count its distinct versions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.quarantine(
            f"ratings/batch-{batch_id}", batch_df.where(~is_valid_rating())
        )
        new_ratings = materialize(
            filter_new_rows(filter_valid_ratings(batch_df).distinct(), history)
        )
        versions = new_ratings.withColumn("version_count", F.lit(1))
        # Commit the history last, so that a replayed batch detects the same new rows.
        latest_ratings.add(batch_id, layouts.LATEST_RATINGS.merge(versions))
        history.add(batch_id, new_ratings)

    output = Output(spark, out, strict)
    history = RunningTable(output.table("rating_versions"), layouts.RATING_VERSIONS)
    latest_ratings = RunningTable(
        output.table("latest_ratings"), layouts.LATEST_RATINGS
    )
    _process_rating_batches(data, output, "latest_ratings", process_batch)
    return latest_ratings.read()


def stream_similar_items(
    spark: SparkSession, data: Data, movie_id: int = 1, out: str | None = None
) -> DataFrame:
    """Maintain the cosine similarity between ``movie_id`` and every other movie."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_stats = materialize(rating_cells(batch_df))
        users = new_stats.select("user_id").distinct()
        old_stats = materialize(
            lookup_join(history.parts(touching=users), users, "user_id", "semi")
        )
        increments = [
            cosine_sums_for_movie(
                new_stats, new_stats.unionByName(old_stats), movie_id
            ),
            cosine_sums_for_movie(old_stats, new_stats, movie_id),
        ]
        # Commit the history last, so that a replayed batch does not read back its own rows.
        scores.add(batch_id, layouts.MOVIE_SCORES.merge(union_by_name(increments)))
        history.add(batch_id, new_stats)

    output = Output(spark, out)
    name = f"similar_to_{movie_id}"
    history = RunningTable(output.table(f"{name}_ratings"), layouts.RATING_CELLS)
    scores = RunningTable(output.table(name), layouts.MOVIE_SCORES)
    _process_rating_batches(data, output, name, process_batch)
    return scores.read().select(
        "movie_id", "score", "strength", is_similar().alias("recommended")
    )


def stream_rating_sessions(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Group each user's ratings into sessions, split by more than 30 minutes of inactivity."""

    def summarise(batch_df: DataFrame) -> DataFrame:
        return sittings(half_hour_spans(batch_df))

    sessions = _update_running_table(
        spark, data, out, layouts.RATING_SESSIONS, summarise
    )
    mean_rating = F.try_divide("stars", "starred").alias("mean_rating")
    return sessions.select(
        "user_id", "started_at", "ended_at", "rating_count", mean_rating
    )


def _update_running_table(
    spark: SparkSession,
    data: Data,
    out: str | None,
    layout: TableLayout,
    summarise: Transform,
) -> DataFrame:
    """Aggregate each pending batch of ratings into a running table, and return its contents."""
    output = Output(spark, out)
    table = RunningTable(output.table(layout.name), layout)
    _process_rating_batches(
        data,
        output,
        layout.name,
        lambda batch_df, batch_id: table.add(batch_id, summarise(batch_df)),
    )
    return table.read()


def _process_rating_batches(
    data: Data,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process each pending batch, first parsing any raw CSV lines using their file's header."""

    def parse_and_process(batch_df: DataFrame, batch_id: int) -> None:
        is_text = "line" in batch_df.columns
        process_batch(
            parse_typed_rows(number_lines(batch_df), RATINGS) if is_text else batch_df,
            batch_id,
        )

    process_available_batches(
        load_stream(output.spark, data, "ratings"), output, name, parse_and_process
    )
