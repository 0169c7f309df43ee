"""Approximate search for similar movie pairs that avoids a full self-join for heavy users.

Movies that cannot reach the strength threshold are pruned using an exact bound. All pairs are then
generated for regular users. Heavy users, who account for most pairs, have their movies hashed into
buckets and paired only within each bucket. That sample is used only for candidate generation: every
candidate is scored exactly, so the only possible error is a false negative near the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.corating import (
    PAIR_KEYS,
    sum_by_pair,
    flag_rare_movies,
    compute_pair_sums,
    compute_sums_for_pairs,
)
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import union_by_name
from reelkin.operators.pairs import GroupSizes
from reelkin.operators.ratings import USER_MOVIE
from reelkin.operators.similarity import (
    STRENGTH_THRESHOLD,
    cosine_terms,
    is_similar,
    rating_cells,
    with_score,
)
from reelkin.storage.scratch import materialize

# A pair at twice the threshold becomes a candidate with over 99% probability.
HANDS = 8
NOMINATING_STRENGTH = 0.8 * STRENGTH_THRESHOLD


def estimated_similar_pairs(ratings: DataFrame) -> DataFrame:
    """Return nearly all pairs above both thresholds, with exact ``score`` and ``strength``."""
    stats = materialize(rating_cells(ratings))
    user_sizes = GroupSizes.of(stats, "user_id")
    terms = cosine_terms()
    rare_movies = flag_rare_movies(stats, STRENGTH_THRESHOLD + 1).where("is_rare")
    stats = lookup_join(stats, rare_movies, "movie_id", "anti")
    if user_sizes.large_pairs:
        heavy_user_stats = materialize(
            lookup_join(stats, user_sizes.large, "user_id", "semi")
        )
        # Passing the terms as a plain dict keeps partitions small enough to fit in memory next step.
        regular_sums = compute_pair_sums(
            lookup_join(stats, user_sizes.large, "user_id", "anti"),
            dict(terms),
            user_sizes,
        )
        estimates = sum_by_pair(
            union_by_name([regular_sums, _estimate_strengths(heavy_user_stats)])
        )
        estimated_strength = F.zeroifnull("strength") + F.zeroifnull("guess")
        candidates = materialize(
            estimates.where(estimated_strength >= NOMINATING_STRENGTH).drop("guess")
        )
        sums = sum_by_pair(
            candidates.unionByName(
                compute_sums_for_pairs(candidates, heavy_user_stats, terms)
            )
        )
    else:
        sums = compute_pair_sums(stats, terms, user_sizes)
    return with_score(sums).where(is_similar()).select(*PAIR_KEYS, "score", "strength")


def _estimate_strengths(stats: DataFrame) -> DataFrame:
    """Estimate the strength that ``stats`` adds to each pair, as ``guess``, from same-bucket pairs.

    A duplicated rating could push a pair over the threshold by itself, so it is replicated to
    every bucket.
    """
    hash_bucket = F.pmod(F.xxhash64(*USER_MOVIE), F.lit(HANDS))
    buckets = F.when(F.col("copies") > 1, F.lit(list(range(HANDS)))).otherwise(
        F.array(hash_bucket)
    )
    bucketed = stats.withColumn("hand", F.explode(buckets)).select(
        F.struct("user_id", "hand").alias("user_id"), "movie_id", "copies"
    )
    a, b = F.col("a.copies"), F.col("b.copies")
    # Two single ratings share a bucket with probability 1 / HANDS; two duplicated ones share all.
    weight = F.pow(F.lit(HANDS), 1 - (a > 1).cast("int") - (b > 1).cast("int"))
    return compute_pair_sums(bucketed, {"guess": a * b * weight}).drop("strength")
