"""Co-rating aggregates: sums over the users who rated both movies of a pair.

The input is a table of rating matrix *cells*: one row per ``user_id`` and ``movie_id``, with the
rating count in ``copies`` and any other columns to sum. Duplicate ratings therefore add no cost.
A movie pair's ``strength`` is the number of rating pairs that contribute to it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.operators.histories import find_hot_movies, sum_from_histories
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.layout import num_partitions_for_work
from reelkin.operators.pairs import (
    GroupSizes,
    to_entry_structs,
    canonicalize_pairs,
    generate_pairs_by_group,
)
from reelkin.operators.parcels import (
    ROWS_PER_LOT,
    Census,
    assign_buckets,
    sum_in_parcels,
    version_in_parcels,
)
from reelkin.storage.scratch import materialize, materialize_with_metrics

PAIR_KEYS = ["item_a", "item_b"]
MAX_DEFERRED_USERS = 100
# Prune rare movies only if that removes at least this fraction of the ratings.
MIN_PRUNE_FRACTION = 0.05
# Below this many pairs, a plain shuffle is faster than starting Python workers to pack them.
WORTH_PACKING = 2_000_000
# A task holds the user histories for this many pairs, but only a few of the pairs at a time.
PAIRS_PER_BUCKET = 32_000_000

# Maps each sum's name to a non-null expression over one user's cells ``a`` and ``b``.
Terms = Mapping[str, Column]


class ProductTerms(dict[str, Column]):
    """Terms that each multiply a column of cell ``a`` by a column of cell ``b``."""

    def __init__(self, **columns: tuple[str, str]):
        super().__init__(
            {name: F.col("a")[x] * F.col("b")[y] for name, (x, y) in columns.items()}
        )
        self.columns = columns


def compute_pair_sums(
    cells: DataFrame,
    terms: Terms,
    user_sizes: GroupSizes | None = None,
    by_strength: bool = False,
    cell_count: int | None = None,
) -> DataFrame:
    """Compute the strength and sums of every co-rated movie pair, with ``item_a < item_b``.

    Large inputs are much cheaper to aggregate if the terms are ``ProductTerms``. With
    ``by_strength``, rows are returned in long runs sorted by ascending strength. If ``user_sizes``
    was computed on a superset of ``cells``, passing ``cell_count`` saves a scan.
    """
    if user_sizes is None:
        cells = materialize(cells)
        user_sizes = GroupSizes.of(cells, "user_id")
    pair_count = _estimate_pair_count(cells, user_sizes)
    if pair_count < WORTH_PACKING or not isinstance(terms, ProductTerms):
        return _sum_via_shuffle(cells, terms, user_sizes, pair_count, by_strength)

    num_buckets = num_partitions_for_work(cells, pair_count, PAIRS_PER_BUCKET)
    if cell_count is None:
        cell_count = (
            user_sizes.member_count if cells is user_sizes.members else cells.count()
        )
    hot_movies = find_hot_movies(cells, num_buckets, cell_count)
    products = {"strength": ("copies", "copies"), **terms.columns}
    sums = sum_from_histories(cells, products, num_buckets, hot_movies, cell_count)
    if len(hot_movies) < 2:
        return sums
    # There are few pairs of two hot movies, so most of their terms are aggregated map-side.
    cells = cells.where(F.col("movie_id").isin(hot_movies))
    user_sizes = GroupSizes.of(cells, "user_id")
    pair_count = user_sizes.small_pairs + user_sizes.large_pairs
    return sums.unionByName(
        materialize(_sum_via_shuffle(cells, terms, user_sizes, pair_count, by_strength))
    )


def compute_strong_pair_sums(
    cells: DataFrame, terms: Terms, min_strength: int
) -> DataFrame:
    """Return exactly the rows of ``compute_pair_sums`` with a strength of ``min_strength`` or more.

    Two bounds reduce the work. Movies with too few ratings to reach the threshold are pruned.
    The heaviest users are deferred, as long as together they add at most half the threshold to any
    pair. The other users generate the candidate pairs within that margin, and only those are looked
    up in the heavy users' cells. ``cells`` is read several times, so it should be materialized.
    """
    cells = _prune_rare_movies(cells, min_strength)
    user_sizes = GroupSizes.of(
        cells, "user_id", F.pow(F.max("copies"), 2).alias("most")
    )
    heavy_users, slack = _select_heavy_users(user_sizes, min_strength // 2)
    if not heavy_users:
        return compute_pair_sums(cells, terms, user_sizes).where(
            F.col("strength") >= min_strength
        )

    is_heavy = F.col("user_id").isin(*heavy_users)
    light_count = user_sizes.member_count - sum(heavy_users.values())
    light_sums = compute_pair_sums(
        cells.where(~is_heavy), terms, user_sizes, cell_count=light_count
    )
    candidates = materialize(
        light_sums.where(F.col("strength") >= min_strength - slack)
    )
    heavy_sums = compute_sums_for_pairs(
        candidates, materialize(cells.where(is_heavy)), terms
    )
    return sum_by_pair(candidates.unionByName(heavy_sums)).where(
        F.col("strength") >= min_strength
    )


def compute_sums_for_pairs(
    listed: DataFrame, cells: DataFrame, terms: Terms
) -> DataFrame:
    """Return the ``compute_pair_sums`` rows for ``listed``, joining on each pair's rarer movie.

    ``cells`` is read several times, so it should be filtered to the relevant rows and materialized.
    """
    rater_counts = materialize(cells.groupBy("movie_id").count())
    with_counts = lookup_join(
        listed.select(PAIR_KEYS), rater_counts.toDF("item_a", "raters_a"), "item_a"
    )
    with_counts = lookup_join(
        with_counts, rater_counts.toDF("item_b", "raters_b"), "item_b"
    )
    a_is_rarer = F.col("raters_a") <= F.col("raters_b")
    target_pairs = materialize(
        with_counts.select(
            F.when(a_is_rarer, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("rare"),
            F.when(a_is_rarer, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("common"),
        )
    )

    entries = to_entry_structs(cells, "user_id").select(
        "user_id", "entry.movie_id", "entry"
    )
    rare_movies = target_pairs.select("rare").distinct()
    rare_entries = lookup_join(
        entries.toDF("user_id", "rare", "x"), rare_movies, "rare", "semi"
    )
    probes = materialize(tiled_join(rare_entries, target_pairs, "rare"))
    matches = probes.join(entries.toDF("user_id", "common", "y"), ["user_id", "common"])
    return sum_by_pair(
        compute_pair_terms(canonicalize_pairs(matches, "movie_id"), terms)
    )


def with_previous_sums(sums: DataFrame, batch: int, row_count: int) -> DataFrame:
    """Return the pair sums for ``batch``, with each pair's previous sums as ``old_*`` (0 if none).

    ``sums`` has ``row_count`` rows, at most one per pair and batch, and is read once.
    """
    num_buckets = num_partitions_for_work(sums, row_count, ROWS_PER_LOT)
    bucketed = assign_buckets(sums, PAIR_KEYS, census=None, lots=num_buckets)
    return version_in_parcels(bucketed, [*PAIR_KEYS, "batch"], num_buckets, batch)


def compute_pair_terms(cell_pairs: DataFrame, terms: Terms) -> DataFrame:
    """Compute the contribution of each pair of cells ``a`` and ``b`` to its movie pair's sums."""
    terms = {"strength": F.col("a.copies") * F.col("b.copies"), **terms}
    return cell_pairs.select(
        F.col("a.movie_id").alias("item_a"),
        F.col("b.movie_id").alias("item_b"),
        *(term.alias(name) for name, term in terms.items()),
    )


def sum_by_pair(parts: DataFrame) -> DataFrame:
    """Group by movie pair and sum all other columns."""
    return parts.groupBy(PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in parts.drop(*PAIR_KEYS).columns)
    )


def symmetrize_pairs(pair_table: DataFrame, other: str) -> DataFrame:
    """Emit each pair in both directions, as ``movie_id`` and ``other``, in a single pass."""
    directions = [
        F.struct(F.col(src).alias("movie_id"), F.col(dst).alias(other))
        for src, dst in (PAIR_KEYS, reversed(PAIR_KEYS))
    ]
    return pair_table.select(
        F.inline(F.array(*directions)), *pair_table.drop(*PAIR_KEYS).columns
    )


def flag_rare_movies(cells: DataFrame, min_strength: int) -> DataFrame:
    """Count each movie's ``cells`` and set ``is_rare`` if its pairs cannot reach ``min_strength``.

    A user adds to a pair at most the movie's copies times their maximum copies of any movie.
    """
    repeats_by_user = cells.where(F.col("copies") > 1).groupBy("user_id")
    with_max_copies = lookup_join(
        cells, repeats_by_user.agg(F.max("copies").alias("most")), "user_id", "left"
    )
    max_strength = F.sum(F.col("copies") * F.coalesce("most", F.lit(1.0)))
    return with_max_copies.groupBy("movie_id").agg(
        (max_strength < min_strength).alias("is_rare"), F.count("*").alias("cells")
    )


def _sum_via_shuffle(
    cells: DataFrame,
    terms: Terms,
    user_sizes: GroupSizes,
    pairs: float,
    by_strength: bool,
) -> DataFrame:
    """Generate each user's pair terms in tiles, then shuffle and sum them by movie pair."""
    pair_terms = compute_pair_terms(
        generate_pairs_by_group(cells, "user_id", "movie_id", user_sizes), terms
    )
    if pairs < WORTH_PACKING:
        sums = sum_by_pair(pair_terms)
    else:
        num_buckets = num_partitions_for_work(cells, pairs, ROWS_PER_LOT)
        sums = sum_in_parcels(
            assign_buckets(
                pair_terms, PAIR_KEYS, Census.of(cells, "movie_id"), num_buckets
            ),
            PAIR_KEYS,
            num_buckets,
        )
    return sums.sortWithinPartitions("strength") if by_strength else sums


def _estimate_pair_count(cells: DataFrame, user_sizes: GroupSizes) -> float:
    """Estimate the pair count for ``cells``, which may omit some large users in ``user_sizes``."""
    if cells is user_sizes.members or user_sizes.large_pairs < max(
        user_sizes.small_pairs, WORTH_PACKING
    ):
        return user_sizes.small_pairs + user_sizes.large_pairs
    large_user_cells = lookup_join(cells, user_sizes.large, "user_id", "semi")
    return (
        user_sizes.small_pairs + GroupSizes.of(large_user_cells, "user_id").large_pairs
    )


def _prune_rare_movies(cells: DataFrame, min_strength: int) -> DataFrame:
    """Drop movies that cannot reach ``min_strength``, if the saving justifies a rewrite."""
    movies, metrics = materialize_with_metrics(
        flag_rare_movies(cells, min_strength),
        cells=F.sum("cells"),
        rare=F.sum(F.when(F.col("is_rare"), F.col("cells"))),
    )
    if not metrics["rare"] or metrics["rare"] < MIN_PRUNE_FRACTION * metrics["cells"]:
        return cells
    return materialize(lookup_join(cells, movies.where("is_rare"), "movie_id", "anti"))


def _select_heavy_users(
    user_sizes: GroupSizes, budget: int
) -> tuple[dict[int, int], int]:
    """Return the heavy users to defer, with their sizes, and the most strength they add to a pair."""
    heavy_users, slack = {}, 0
    if user_sizes.large_pairs and budget > 0:
        eligible_users = user_sizes.large.where(F.col("most") <= budget)
        for user in eligible_users.orderBy(F.desc("count"), "user_id").take(
            min(budget, MAX_DEFERRED_USERS)
        ):
            if slack + user.most <= budget:
                heavy_users[user.user_id] = user["count"]
                slack += int(user.most)
    return heavy_users, slack
