"""Compute, store and query cosine similarities between movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import unquote
from reelkin.operators.corating import PAIR_KEYS
from reelkin.operators.labels import attach_labels
from reelkin.operators.layout import create_literal_df
from reelkin.operators.pairs import (
    EXPLODE_CHUNK_SIZE,
    explode_range,
    generate_pairs_by_group,
)
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import USER_MOVIE, filter_valid_ratings
from reelkin.operators.similarity import (
    SCORE_THRESHOLD,
    STRENGTH_THRESHOLD,
    TOP_K,
    materialize_and_audit_stats,
    cosine_similarities,
    is_similar,
    similarity_order,
    filter_pairs_for_movie,
    similarities_for_movie,
    materialize_rating_stats,
)
from reelkin.sources.similarity_text import read_similarity_text, write_similarity_text
from reelkin.sources.tables import Data, load
from reelkin.storage.layouts import PAIRS_WRITE_OPTIONS
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize_with_metrics
from reelkin.storage.similarity_store import SimilarityStore

# Line format of the similarity report: id, title, score as a percentage, strength.
REPORT_LINE = "%5d %-40s    score: %.6f%%    strength: %d"
SIMILAR_COLUMNS = (
    "rank int, movie_id bigint, title string, score double, strength bigint"
)
# 1 October 2024, UTC.
NEW_RATINGS_CUTOFF = 1_727_740_800


def similar_items(
    spark: SparkSession,
    data: Data,
    movie_id: int = 1,
    score_threshold: float = SCORE_THRESHOLD,
    strength_threshold: float = STRENGTH_THRESHOLD,
    out: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Return the ten movies most similar to ``movie_id`` and write them as a report.

    The first run persists all pairwise scores in ``out``. Later runs reuse them for any movie and
    thresholds without reading the ratings.
    """
    similarities, _ = load_or_compute_similarities(spark, data, out, refresh)
    candidates = filter_pairs_for_movie(similarities, movie_id)
    similar_movies = candidates.where(is_similar(score_threshold, strength_threshold))
    top_rows = similar_movies.orderBy(similarity_order("movie_id")).take(TOP_K)
    movie_filter = F.col("movie_id").isin(movie_id, *(row.movie_id for row in top_rows))
    titles = dict(_load_titles(spark, data).where(movie_filter).collect())
    rows = [
        (rank, row.movie_id, titles.get(row.movie_id), row.score, row.strength)
        for rank, row in enumerate(top_rows, start=1)
    ]
    top_movies = create_literal_df(spark, SIMILAR_COLUMNS, rows)

    title = titles.get(movie_id)
    heading = f"Top {TOP_K} similar movies for {movie_id if title is None else title}"
    lines = [row.report_line for row in _format_report_lines(top_movies).take(TOP_K)]
    Output(spark, out).report("similar_items", [heading, *lines])
    return top_movies


def load_or_compute_similarities(
    spark: SparkSession, data: Data, out: str | None = None, refresh: bool = False
) -> tuple[DataFrame, bool]:
    """Return the similarity table in ``out`` and whether it was reused rather than computed."""
    output = Output(spark, out)

    def compute() -> DataFrame:
        rating_stats, invalid_count = materialize_and_audit_stats(
            load(spark, data, "ratings")
        )
        output.report(
            "unusable_ratings",
            [f"{invalid_count} ratings lack an id or a finite value"],
        )
        # Cluster the few high-strength pairs together so lookups can skip most of each file.
        return cosine_similarities(rating_stats, by_strength=True)

    return output.table("similarities", PAIRS_WRITE_OPTIONS).load_or_compute(
        compute, refresh
    )


def similarity_store_summary(
    spark: SparkSession, data: Data, out: str | None = None, refresh: bool = False
) -> DataFrame:
    """Ensure ``out`` contains a complete similarity table and return its summary statistics."""
    similarities, reused = load_or_compute_similarities(spark, data, out, refresh)
    return similarities.agg(
        F.lit("reused" if reused else "computed").alias("action"),
        F.count("*").alias("pair_count"),
        F.coalesce(F.sum("strength"), F.lit(0)).alias("strength_sum"),
        F.avg("score").alias("mean_score"),
    )


def movies_above_thresholds(
    spark: SparkSession,
    data: Data,
    movie_id: int = 1,
    score_threshold: float = SCORE_THRESHOLD,
    strength_threshold: float = STRENGTH_THRESHOLD,
) -> DataFrame:
    """Return all movies similar to ``movie_id``. Cheaper than building a store for one query."""
    candidates = similarities_for_movie(load(spark, data, "ratings"), movie_id)
    return candidates.where(is_similar(score_threshold, strength_threshold))


def closest_movies(
    spark: SparkSession, data: Data, movie_id: int = 1, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` movies most similar to ``movie_id``, ranked by score and then strength."""
    return top_k(
        movies_above_thresholds(spark, data, movie_id), similarity_order("movie_id"), k
    )


def closest_movie_lines(
    spark: SparkSession, data: Data, movie_id: int = 1
) -> DataFrame:
    """Return the fixed-width similarity report lines for one movie, computed without a store."""
    return _format_report_lines(
        _with_titles(closest_movies(spark, data, movie_id), _load_titles(spark, data))
    )


def item_cosine(
    spark: SparkSession, data: Data, by_strength: bool = False
) -> DataFrame:
    """Compute cosine similarity over co-ratings for every pair of movies with a common rater."""
    return cosine_similarities(
        materialize_rating_stats(load(spark, data, "ratings")), by_strength
    )


def co_rating_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Return all pairs of each user's ratings of different movies, as input for other metrics."""
    distinct_ratings, metrics = materialize_with_metrics(
        filter_valid_ratings(load(spark, data, "ratings"))
        .groupBy(*USER_MOVIE, "rating")
        .count(),
        copies=F.max("count"),
    )
    pairs = generate_pairs_by_group(distinct_ratings, "user_id", "movie_id")
    has_hot_rows = (metrics["copies"] or 0) ** 2 > EXPLODE_CHUNK_SIZE
    return explode_range(
        pairs, F.col("a.count") * F.col("b.count"), "copy", has_hot_rows
    ).select(
        "user_id",
        F.col("a.movie_id").alias("item_a"),
        F.col("b.movie_id").alias("item_b"),
        F.col("a.rating").alias("rating_a"),
        F.col("b.rating").alias("rating_b"),
    )


def similarities_text_roundtrip(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Export the similarity table as tuple-formatted text and read it back."""
    with Output(spark, out).table("similarities_text").new_version() as path:
        write_similarity_text(item_cosine(spark, data, by_strength=True), path)
    return read_similarity_text(spark, path)


def import_similarity_text(
    spark: SparkSession, path: str, out: str | None = None
) -> DataFrame:
    """Import tuple-formatted text files as the similarity table that ``similar_items`` uses."""
    similarities = read_similarity_text(spark, path).drop("line")
    return (
        Output(spark, out)
        .table("similarities", PAIRS_WRITE_OPTIONS)
        .publish(similarities)
    )


def similarity_refresh(
    spark: SparkSession,
    data: Data,
    since: int = NEW_RATINGS_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """Incrementally merge new ratings into the similarity store and return the changed pairs.

    A missing store is first bootstrapped from ratings that are undated or earlier than ``since``
    (epoch seconds). After that, any rating not yet ingested is new, regardless of its timestamp.
    Pairs are recomputed only for users with new ratings, and only changed pairs are written. If
    there are no new ratings, nothing is written and the previous changes are returned.
    """
    ratings = load(spark, data, "ratings")
    store = SimilarityStore(Output(spark, out))
    is_first_run = not store.exists()
    if is_first_run:
        store.merge(ratings.where(F.isnull("rated_at") | (F.col("rated_at") < since)))
    # A freshly bootstrapped store already contains every rating before the cutoff.
    store.merge(ratings, since if is_first_run else None)
    return store.last_changes().select(
        *PAIR_KEYS, "old_score", "old_strength", "score", "strength"
    )


def refreshed_closest_movies(
    spark: SparkSession, movie_id: int = 1, k: int = TOP_K, out: str | None = None
) -> DataFrame:
    """Return the ``k`` movies most similar to ``movie_id`` in the ``similarity_refresh`` store."""
    candidates = filter_pairs_for_movie(
        SimilarityStore(Output(spark, out)).read(), movie_id
    )
    return top_k(candidates.where(is_similar()), similarity_order("movie_id"), k)


def _load_titles(spark: SparkSession, data: Data) -> DataFrame:
    return load(spark, data, "movies").select(
        "movie_id", unquote(F.col("title")).alias("title")
    )


def _with_titles(top_movies: DataFrame, titles: DataFrame) -> DataFrame:
    movies_with_titles = (
        attach_labels(top_movies, titles, "movie_id").orderBy("rank").limit(TOP_K)
    )
    return movies_with_titles.select("rank", "movie_id", "title", "score", "strength")


def _format_report_lines(top_movies: DataFrame) -> DataFrame:
    line = F.format_string(
        REPORT_LINE, "movie_id", "title", F.col("score") * 100, "strength"
    )
    return top_movies.select("rank", line.alias("report_line"))
