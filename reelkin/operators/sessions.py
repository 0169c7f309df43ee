"""Sessionization of each user's ratings.

A *span* is an interval of one user's ratings with no inactivity gap over ``SESSION_GAP_SECONDS``.
It has ``started_at``, ``ended_at`` and the rating aggregates listed in ``SUM_COLUMNS``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.numbers import is_finite
from reelkin.functions.times import SECONDS_PER_WEEK
from reelkin.operators.ratings import filter_dated_ratings

SESSION_GAP_SECONDS = 1_800
# Count of all ratings, sum of finite ratings, and count of finite ratings.
SUM_COLUMNS = ["rating_count", "stars", "starred"]


def half_hour_spans(ratings: DataFrame) -> DataFrame:
    """Build one span per user and half-hour tumbling window, which cannot contain a session gap."""
    rated_at = F.col("rated_at")
    finite_rating = F.when(is_finite(F.col("rating")), F.col("rating"))
    return (
        filter_dated_ratings(ratings)
        .dropna(subset="user_id")
        .groupBy("user_id", F.floor(rated_at / SESSION_GAP_SECONDS).alias("half_hour"))
        .agg(
            F.min(rated_at).alias("started_at"),
            F.max(rated_at).alias("ended_at"),
            F.count("*").alias("rating_count"),
            F.sum(finite_rating).alias("stars"),
            F.count(finite_rating).alias("starred"),
        )
        .drop("half_hour")
    )


def sittings(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most ``SESSION_GAP_SECONDS`` apart into sessions.

    Spans are first merged per user and week. Only those at week boundaries, at most two per week,
    are then sorted per user, so no single task receives all the rows of a heavy user.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    week = F.col("week")
    weeks = F.sequence(start - start % SECONDS_PER_WEEK, end, F.lit(SECONDS_PER_WEEK))
    weekly_spans = spans.withColumn("week", F.explode(weeks)).select(
        "user_id",
        "week",
        F.greatest(start, week).alias("started_at"),
        F.least(end, week + SECONDS_PER_WEEK - 1).alias("ended_at"),
        *(F.when(start >= week, F.col(name)).alias(name) for name in SUM_COLUMNS),
    )
    weekly_sessions = _merge_spans(weekly_spans, "user_id", "week")
    at_boundary = (start < week + SESSION_GAP_SECONDS) | (
        end >= week + SECONDS_PER_WEEK - SESSION_GAP_SECONDS
    )
    interior_sessions = weekly_sessions.where(~at_boundary).drop("week")
    return interior_sessions.unionByName(
        _merge_spans(weekly_sessions.where(at_boundary), "user_id")
    )


def _merge_spans(spans: DataFrame, *group_keys: str) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.col("started_at") > max_previous_end + SESSION_GAP_SECONDS
        )
        .withColumn("sitting", F.count_if("opens").over(window))
        .groupBy(*group_keys, "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
        .drop("sitting")
    )
