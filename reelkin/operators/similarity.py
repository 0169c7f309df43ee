"""Item-item and user-user similarity based on ratings.

The cosine similarity of two movies uses only their common raters, without mean-centering. It
therefore differs from MLlib's ``columnSimilarities``, which divides by whole-column norms.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import desc_rounded, cosine_similarity, snap_to_zero
from reelkin.operators.corating import (
    PAIR_KEYS,
    ProductTerms,
    sum_by_pair,
    compute_pair_terms,
    symmetrize_pairs,
    compute_pair_sums,
    compute_strong_pair_sums,
)
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import repartition_across_cores, union_by_name
from reelkin.operators.pairs import GroupSizes, to_entry_structs, canonicalize_pairs
from reelkin.operators.parcels import should_pack, sum_clustered_by_key
from reelkin.operators.ranking import top_k, top_k_per_group
from reelkin.operators.ratings import (
    USER_MOVIE,
    is_valid_rating,
    latest,
    filter_valid_ratings,
)
from reelkin.storage.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
)

# Two movies count as similar if their score and strength are both strictly above these thresholds.
SCORE_THRESHOLD = 0.97
STRENGTH_THRESHOLD = 50
TOP_K = 10

RATING_STAT_COLUMNS = ["copies", "total", "squares"]
COSINE_SUM_COLUMNS = ["strength", "xy", "xx", "yy"]


def rating_cells(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the rating count, sum, sum of squares and any ``extra_aggs`` per user and movie."""
    return (
        repartition_across_cores(filter_valid_ratings(ratings), *USER_MOVIE)
        .groupBy(USER_MOVIE)
        .agg(*_rating_stat_aggregates(), *extra_aggs)
    )


def per_row_rating_stats(ratings: DataFrame) -> DataFrame:
    """Convert each valid rating to its own row of rating stats, without a shuffle."""
    rating = F.col("rating")
    stats = filter_valid_ratings(ratings).select(
        *USER_MOVIE, F.lit(1), rating, rating * rating
    )
    return stats.toDF(*USER_MOVIE, *RATING_STAT_COLUMNS)


def materialize_rating_stats(ratings: DataFrame) -> DataFrame:
    """Materialize ``rating_cells`` as a scratch table, clustered by user if large."""
    if not should_pack(ratings):
        return materialize(rating_cells(ratings))
    return materialize(
        sum_clustered_by_key(per_row_rating_stats(ratings), USER_MOVIE),
        COMPACT_WRITE_OPTIONS,
    )


def cosine_terms() -> ProductTerms:
    """Return the terms two rating stats rows add to the cosine sums, over all their rating pairs."""
    return ProductTerms(
        strength=("copies", "copies"),
        xy=("total", "total"),
        xx=("squares", "copies"),
        yy=("copies", "squares"),
    )


def with_score(sums: DataFrame) -> DataFrame:
    """Add the cosine similarity ``score``, computed from ``xy``, ``xx`` and ``yy``."""
    return sums.withColumn(
        "score", cosine_similarity(F.col("xy"), F.col("xx"), F.col("yy"))
    )


def is_similar(
    score_threshold: float = SCORE_THRESHOLD,
    strength_threshold: float = STRENGTH_THRESHOLD,
) -> Column:
    """Return whether a pair's ``score`` and ``strength`` are above the thresholds."""
    return (F.col("score") > score_threshold) & (
        F.col("strength") > math.floor(strength_threshold)
    )


def cosine_similarities(stats: DataFrame, by_strength: bool = False) -> DataFrame:
    """Compute ``score`` and ``strength`` for all co-rated pairs from materialized rating stats."""
    sums = compute_pair_sums(
        stats, cosine_terms(), GroupSizes.of(stats, "user_id"), by_strength
    )
    return with_score(sums).select(*PAIR_KEYS, "score", "strength")


def materialize_and_audit_stats(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rating stats and count invalid ratings, in a single pass for small tables."""
    if should_pack(ratings):
        return (
            materialize_rating_stats(ratings),
            ratings.where(~is_valid_rating()).count(),
        )
    masked = ratings.withColumns(
        {key: F.when(is_valid_rating(), F.col(key)) for key in USER_MOVIE}
    )
    stats, metrics = materialize_with_metrics(
        repartition_across_cores(masked, *USER_MOVIE)
        .groupBy(USER_MOVIE)
        .agg(*_rating_stat_aggregates()),
        unusable=F.zeroifnull(F.sum(F.when(F.isnull("user_id"), F.col("copies")))),
    )
    return stats.dropna(subset="user_id"), metrics["unusable"]


def similar_pairs(stats: DataFrame) -> DataFrame:
    """Find pairs above both thresholds from materialized rating stats, without scoring every pair."""
    sums = compute_strong_pair_sums(stats, cosine_terms(), STRENGTH_THRESHOLD + 1)
    return with_score(sums).where(is_similar()).select(*PAIR_KEYS, "score", "strength")


def filter_pairs_for_movie(similarities: DataFrame, movie_id: int) -> DataFrame:
    """Return the pairs containing a movie on either side, with the other movie as ``movie_id``."""
    is_first = F.col("item_a") == movie_id
    is_second = F.col("item_b") == movie_id
    other_id = F.when(is_first, F.col("item_b")).otherwise(F.col("item_a"))
    return similarities.where(is_first | is_second).select(
        other_id.alias("movie_id"), "score", "strength"
    )


def cosine_sums_for_movie(
    target_stats: DataFrame, other_stats: DataFrame, movie_id: int
) -> DataFrame:
    """Compute cosine sums between one movie in ``target_stats`` and the rest in ``other_stats``."""
    is_target = F.col("movie_id") == movie_id
    stats_struct = F.struct(*RATING_STAT_COLUMNS)
    target = target_stats.where(is_target).select("user_id", stats_struct.alias("a"))
    pairs = lookup_join(
        other_stats.where(~is_target).withColumn("b", stats_struct), target, "user_id"
    )
    sums = [F.sum(term).alias(name) for name, term in cosine_terms().items()]
    return pairs.groupBy("movie_id").agg(*sums)


def similarities_for_movie(ratings: DataFrame, movie_id: int) -> DataFrame:
    """Compute the ``filter_pairs_for_movie`` result directly from the ratings, in linear time."""
    # The sums are linear in the other movies' stats, so their duplicates need no pre-aggregation.
    sums = cosine_sums_for_movie(
        rating_cells(ratings), per_row_rating_stats(ratings), movie_id
    )
    return with_score(sums).select("movie_id", "score", "strength")


def similarity_order(id_column: str) -> list[Column]:
    """Return the recommendation sort order: descending score and strength, then ascending id."""
    return [F.desc("score"), F.desc("strength"), F.asc(id_column)]


def nearest_neighbors(stats: DataFrame) -> DataFrame:
    """Return each movie's ten most similar movies, as ``similar_id`` with a ``rank``."""
    directed_pairs = symmetrize_pairs(similar_pairs(stats), "similar_id")
    return top_k_per_group(
        directed_pairs, "movie_id", similarity_order("similar_id"), TOP_K
    )


def cosine_increments(existing_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Compute the cosine sum deltas for ``new_stats``, given the same users' ``existing_stats``.

    Each new rating is paired with its user's other ratings, so the cost scales with the batch size.
    """
    all_entries = union_by_name(
        to_entry_structs(stats, "user_id")
        .toDF("user_id", "y")
        .withColumn("is_new", F.lit(is_new))
        for stats, is_new in [(new_stats, True), (existing_stats, False)]
    )
    joined = tiled_join(
        all_entries,
        to_entry_structs(new_stats, "user_id").toDF("user_id", "x"),
        "user_id",
    )
    x, y = F.col("x.movie_id"), F.col("y.movie_id")
    # Two new ratings match in both directions, so keep only one to avoid double counting.
    dedup_condition = F.when(F.col("is_new"), x < y).otherwise(x != y)
    return sum_by_pair(
        compute_pair_terms(
            canonicalize_pairs(joined.where(dedup_condition), "movie_id"),
            cosine_terms(),
        )
    )


def pearson_correlations(ratings: DataFrame) -> DataFrame:
    """Compute Pearson correlations of the latest ratings for pairs above the strength threshold."""
    # Sums of squares lose precision far from zero, so center the ratings on an approximate median.
    approx_median = F.percentile_approx("rating", 0.5, accuracy=10)
    latest_ratings, metrics = materialize_with_metrics(
        latest(ratings), rating=approx_median
    )
    center = metrics["rating"] or 0.0
    offset = (F.col("rating") - center).alias("offset")
    centered = latest_ratings.select(*USER_MOVIE, F.lit(1).alias("copies"), offset)

    a, b = F.col("a.offset"), F.col("b.offset")
    terms = {"x": a, "y": b, "xy": a * b, "xx": a * a, "yy": b * b}
    n, x, y, xy, xx, yy = map(F.col, ["strength", *terms])
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    has_variance = (scaled_var_x > 1e-12 * n * xx) & (scaled_var_y > 1e-12 * n * yy)
    correlation = F.when(
        has_variance,
        snap_to_zero(cosine_similarity(n * xy - x * y, scaled_var_x, scaled_var_y)),
    )
    return compute_strong_pair_sums(centered, terms, STRENGTH_THRESHOLD + 1).select(
        *PAIR_KEYS,
        "strength",
        (center + x / n).alias("mean_a"),
        (center + y / n).alias("mean_b"),
        correlation.alias("correlation"),
    )


def find_similar_users(
    latest_ratings: DataFrame, target_users: DataFrame, min_strength: int
) -> DataFrame:
    """Find the ten most similar users by latest ratings for each of a small set of target users."""
    target_ratings = lookup_join(
        latest_ratings, target_users, "user_id", "semi"
    ).select(*USER_MOVIE, F.col("rating").alias("x"))
    other_ratings = latest_ratings.select(
        F.col("user_id").alias("similar_id"), "movie_id", "rating"
    )
    x, y = F.col("x"), F.col("rating")
    scored = (
        lookup_join(other_ratings, target_ratings, "movie_id")
        .where(F.col("user_id") != F.col("similar_id"))
        .groupBy("user_id", "similar_id")
        .agg(
            cosine_similarity(F.sum(x * y), F.sum(x * x), F.sum(y * y)).alias("score"),
            F.count("*").alias("strength"),
        )
        .where(F.col("strength") >= min_strength)
    )
    order = [desc_rounded("score"), F.desc("strength"), "similar_id"]
    return top_k_per_group(scored, "user_id", order, TOP_K)


def find_similar_movies_by_tags(counts: DataFrame, movie_id: int) -> DataFrame:
    """Find the ten movies closest to a given movie by cosine similarity of their ``tag_counts``."""
    counts = materialize(counts)
    target_tags = counts.where(F.col("movie_id") == movie_id).select(
        "tag", F.col("user_count").cast("double").alias("x")
    )
    x = F.col("x")
    y = F.col("user_count").cast("double")
    sums = (
        lookup_join(
            counts.where(F.col("movie_id") != movie_id), target_tags, "tag", "left"
        )
        .groupBy("movie_id")
        .agg(
            F.sum(x * y).alias("xy"),
            F.sum(y * y).alias("yy"),
            F.count(x).alias("shared_tags"),
        )
        .where(F.col("shared_tags") > 0)
        .withColumn("xx", target_tags.agg(F.sum(x * x)).scalar())
    )
    return top_k(
        with_score(sums),
        [desc_rounded("score"), F.desc("shared_tags"), "movie_id"],
        TOP_K,
    )


def _rating_stat_aggregates() -> list[Column]:
    rating = F.col("rating")
    aggregates = [F.count("*"), F.sum(rating), F.sum(rating * rating)]
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, RATING_STAT_COLUMNS)
    ]
