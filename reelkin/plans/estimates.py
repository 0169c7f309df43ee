"""Approximate ratings queries for cases where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import utc_year
from reelkin.operators.minhash import find_similar_user_pairs
from reelkin.operators.ratings import explode_genres, filter_dated_ratings, has_ids
from reelkin.operators.sampled_similarity import estimated_similar_pairs
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output

# HyperLogLog sketches with 2^13 registers have a standard error of about 1%.
AUDIENCE_SKETCH_BITS = 13
# Frequent-item sketches are merged in two stages so that no single task has to merge them all.
SKETCH_GROUPS = 256


def approx_distinct_raters(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre, by year and across all years.

    Stores one sketch per genre and year, which ``audience_between`` can merge for any year range.
    """
    ratings = filter_dated_ratings(load(spark, data, "ratings")).where(has_ids())
    ratings_with_year = ratings.select(
        "user_id", "movie_id", utc_year(F.col("rated_at")).alias("year")
    )
    sketches = (
        explode_genres(ratings_with_year, load(spark, data, "movies"))
        .groupBy("genre", "year")
        .agg(F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users"))
    )
    published = Output(spark, out).table("audience_sketches").publish(sketches)
    periods = F.array(F.col("year").cast("string"), F.lit("all"))
    return _estimate_audiences(
        published.withColumn("period", F.explode(periods)), "genre", "period"
    )


def audience_between(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Estimate distinct raters per genre over a year range, using only the stored sketches."""
    return _estimate_audiences(
        sketches.where(F.col("year").between(first_year, last_year)), "genre"
    )


def approx_popular_items(
    spark: SparkSession, data: Data, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the movies with more than ``share`` of all ratings, in one pass with bounded memory.

    There are no false negatives, and no movie below ``share - error`` is reported.
    """
    # Sketch error is at most 3.5 / max_tracked of the row count; this size keeps it below error / 2.
    max_tracked = F.lit(int(8 / error))
    top_k = F.lit(int(1 / (share - error)) + 1)
    sketch = F.call_function("approx_top_k_accumulate", F.col("movie_id"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        load(spark, data, "ratings")
        .where(F.col("movie_id").isNotNull())
        .select("movie_id", (F.spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_rows",
        )
        .toDF("movie_id", "count_estimate", "total_rows")
        .where(F.col("count_estimate") > (share - error / 2) * F.col("total_rows"))
    )


def approx_item_cosine(spark: SparkSession, data: Data) -> DataFrame:
    """Find movie pairs with high cosine similarity from a sample of the rating pairs."""
    pairs = estimated_similar_pairs(load(spark, data, "ratings"))
    return pairs.withColumnsRenamed(
        {"score": "score_estimate", "strength": "strength_estimate"}
    )


def approx_lookalike_users(
    spark: SparkSession, data: Data, min_movies: int = 20
) -> DataFrame:
    """Find pairs of active users who rated nearly the same movies, such as duplicate accounts."""
    return find_similar_user_pairs(load(spark, data, "ratings"), min_movies)


def _estimate_audiences(sketches: DataFrame, *keys: str) -> DataFrame:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return sketches.groupBy(*keys).agg(estimate.alias("user_estimate"))
