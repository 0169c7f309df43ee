"""Predict a movie's genre from its tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import desc_rounded
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import top_k_per_group
from reelkin.storage.scratch import materialize

# Pseudo-count of movies used to smooth each tag's genre rates towards the base rates.
SHRINKAGE = 2


def compute_genre_rates(labels: DataFrame) -> DataFrame:
    """Compute each genre's base ``rate`` from labelled movies (``movie_id``, ``genres``)."""
    counts = labels.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    return materialize(
        counts.select("genre", (F.col("count") / labels.count()).alias("rate"))
    )


def most_common_genre(rates: DataFrame) -> str | None:
    """Return the most frequent genre, the fallback prediction for movies with no known tags."""
    top_row = rates.orderBy(F.desc("rate"), "genre").first()
    return top_row and top_row.genre


def fit_tag_lifts(
    tag_counts: DataFrame, labels: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the ``lift`` over the base rate of each ``genre`` among movies with each ``tag``.

    Only co-occurring pairs get a row, so the model stays sparse for any vocabulary size.
    """
    labelled_tags = materialize(
        lookup_join(tag_counts, labels, "movie_id").select("tag", "genres")
    )
    tag_totals = labelled_tags.groupBy("tag").agg(F.count("*").alias("uses"))
    cooccurrences = (
        labelled_tags.select("tag", F.explode("genres").alias("genre"))
        .groupBy("tag", "genre")
        .count()
    )
    stats = lookup_join(lookup_join(cooccurrences, tag_totals, "tag"), rates, "genre")
    lift = (F.col("count") - F.col("uses") * F.col("rate")) / (
        F.col("uses") + SHRINKAGE
    )
    return stats.select("tag", "genre", "rate", lift.alias("lift"))


def predict_genres(
    tag_counts: DataFrame, lifts: DataFrame, fallback: str | None
) -> DataFrame:
    """Return each tagged movie's ``predicted_genre``, or ``fallback`` if it has no known tags."""
    score = F.max("rate") + F.sum(F.col("lift") * F.sqrt("user_count"))
    scored = lookup_join(tag_counts, lifts, "tag", "left").groupBy("movie_id", "genre")
    scored = scored.agg(score.alias("score"))
    top_genres = top_k_per_group(
        scored, "movie_id", [desc_rounded("score"), "genre"], 1
    )
    return top_genres.select(
        "movie_id", F.coalesce("genre", F.lit(fallback)).alias("predicted_genre")
    )
