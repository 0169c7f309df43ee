"""Association rule and frequent itemset mining over liked movies.

Both take ``likes``, a DataFrame of distinct ``(user_id, movie_id)`` pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.corating import symmetrize_pairs, compute_strong_pair_sums
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import union_by_name
from reelkin.operators.pairs import generate_pairs_by_group
from reelkin.storage.scratch import (
    delete_scratch_tables,
    materialize,
    materialize_with_metrics,
)


def find_frequent_pairs(likes: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs in both directions, with ``support`` and each movie's like count."""
    pairs = compute_strong_pair_sums(
        likes.withColumn("copies", F.lit(1)), {}, min_support
    )
    directed = symmetrize_pairs(materialize(pairs), "also_id")
    like_counts = likes.groupBy("movie_id").count()
    with_counts = lookup_join(
        directed, like_counts.toDF("movie_id", "fans"), "movie_id"
    )
    with_counts = lookup_join(
        with_counts, like_counts.toDF("also_id", "also_fans"), "also_id"
    )
    return with_counts.withColumnRenamed("strength", "support")


def mine_association_rules(likes: DataFrame, min_support: int) -> DataFrame:
    """Return ``movie_id -> also_id`` rules with support, confidence, lift and Jaccard index."""
    likes = materialize(likes)
    num_users = likes.agg(F.count_distinct("user_id")).scalar()
    support = F.col("support")
    antecedent_count = F.col("fans")
    consequent_count = F.col("also_fans")
    return find_frequent_pairs(likes, min_support).select(
        "movie_id",
        "also_id",
        "support",
        (support / antecedent_count).alias("confidence"),
        (support / antecedent_count / (consequent_count / num_users)).alias("lift"),
        (support / (antecedent_count + consequent_count - support)).alias("jaccard"),
    )


def find_frequent_itemsets(likes: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more ``movie_ids`` with ``support >= min_support``.

    Itemsets are extended in order of increasing movie frequency (Zaki, 2000). Each intermediate
    row records that a user likes the frequent itemset made of ``prefix`` and one ``last`` movie.
    Two rows with the same user and prefix produce a candidate of the next size. Pairing is tiled,
    so baskets are never collected and the work for a heavy user is spread across tasks.
    """
    likes = materialize(likes)
    first = F.struct("fans", "movie_id")
    last = F.struct("also_fans", "also_id")
    pairs = materialize(find_frequent_pairs(likes, min_support).where(first < last))
    levels = [
        pairs.select(F.array("movie_id", "also_id").alias("movie_ids"), "support")
    ]
    first_item_likes = tiled_join(
        likes, pairs.select("movie_id", "also_id", "also_fans"), "movie_id"
    )
    user_itemsets = first_item_likes.join(
        likes.toDF("user_id", "also_id"), ["user_id", "also_id"], "semi"
    )
    user_itemsets = user_itemsets.select(
        "user_id", F.array("movie_id").alias("prefix"), last.alias("last")
    )

    scratch_tables = []
    while True:
        scratch_tables.append(candidates := materialize(extend_itemsets(user_itemsets)))
        level, metrics = materialize_with_metrics(
            candidates.groupBy("prefix", "last")
            .agg(F.count("*").alias("support"))
            .where(F.col("support") >= min_support),
            sets=F.count("*"),
        )
        itemset = F.array_append("prefix", F.col("last.also_id")).alias("movie_ids")
        levels.append(level.select(itemset, "support"))
        # Stop if a larger itemset would need more frequent subsets of this size than were found.
        if metrics["sets"] <= len(levels) + 1:
            delete_scratch_tables(*scratch_tables)
            return union_by_name(levels).select(
                F.sort_array("movie_ids").alias("movie_ids"), "support"
            )
        user_itemsets = lookup_join(candidates, level, ["prefix", "last"], "semi")


def extend_itemsets(user_itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of a user's itemsets that differ only in ``last``."""
    keyed_by_prefix = user_itemsets.select(
        F.struct("user_id", "prefix").alias("family"), "last"
    )
    return generate_pairs_by_group(keyed_by_prefix, "family", "last").select(
        "family.user_id",
        F.array_append("family.prefix", F.col("a.last.also_id")).alias("prefix"),
        "b.last",
    )
