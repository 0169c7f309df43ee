"""Schemas and merge functions for tables that are stored as multiple parts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.corating import PAIR_KEYS
from reelkin.operators.ratings import USER_MOVIE, recency_key
from reelkin.operators.sessions import sittings
from reelkin.operators.similarity import COSINE_SUM_COLUMNS, with_score
from reelkin.sources.layouts import MONEY
from reelkin.sources.tables import SCHEMAS

Transform = Callable[[DataFrame], DataFrame]

# Parquet options for pair tables. Large ones are sorted, so ``item_b`` uses delta encoding.
PAIRS_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#item_b": "false",
}


@dataclass(frozen=True)
class TableLayout:
    """Storage definition of a multi-part table.

    ``merge`` combines the rows of any number of parts into one part with the same ``schema``.
    If ``key`` is set, large parts are hash-bucketed by it so that lookups can prune buckets.
    If ``is_counted`` is set, the manifest records each part's row count.
    """

    name: str
    schema: str
    merge: Transform = lambda parts: parts
    key: str | None = None
    is_counted: bool = False


def make_sum_merge(*keys: str) -> Transform:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in parts.drop(*keys).columns)
        )

    return merge


def _merge_latest_ratings(parts: DataFrame) -> DataFrame:
    latest = F.max(recency_key())
    return parts.groupBy(USER_MOVIE).agg(
        latest["rating"].alias("rating"),
        latest["rated_at"].alias("rated_at"),
        F.sum("version_count").alias("version_count"),
    )


def _merge_movie_scores(parts: DataFrame) -> DataFrame:
    return with_score(
        make_sum_merge("movie_id")(parts.select("movie_id", *COSINE_SUM_COLUMNS))
    )


def _merge_latest_pairs(parts: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, "batch").alias(name) for name in parts.drop(*PAIR_KEYS).columns
    ]
    return parts.groupBy(PAIR_KEYS).agg(*latest_values)


_SCORED_SUMS_SCHEMA = "strength bigint, xy double, xx double, yy double, score double"

DAILY_RATINGS = TableLayout(
    "daily_ratings",
    "rating_day date, rating double, rating_count bigint",
    make_sum_merge("rating_day", "rating"),
)
WINDOW_COUNTS = TableLayout(
    "window_counts",
    "window_start bigint, movie_id bigint, rating_count bigint",
    make_sum_merge("window_start", "movie_id"),
)
LATEST_RATINGS = TableLayout(
    "latest_ratings",
    f"{SCHEMAS['ratings']}, version_count bigint",
    _merge_latest_ratings,
)
RATING_VERSIONS = TableLayout("rating_versions", SCHEMAS["ratings"], key="user_id")
RATING_CELLS = TableLayout(
    "rating_cells",
    "user_id bigint, movie_id bigint, copies bigint, total double, squares double",
    make_sum_merge(*USER_MOVIE),
    key="user_id",
)
MOVIE_SCORES = TableLayout(
    "movie_scores", f"movie_id bigint, {_SCORED_SUMS_SCHEMA}", _merge_movie_scores
)
RATING_SESSIONS = TableLayout(
    "rating_sessions",
    "user_id bigint, started_at bigint, ended_at bigint, rating_count bigint, stars double,"
    " starred bigint",
    sittings,
)
CUSTOMER_SPEND = TableLayout(
    "customer_spend",
    f"customer_id bigint, total {MONEY}, purchase_count bigint, refund_total {MONEY}",
    make_sum_merge("customer_id"),
)
DISTINCT_EDGES = TableLayout("distinct_edges", "src bigint, dst bigint", key="src")
DEGREES = TableLayout(
    "degrees",
    "vertex bigint, out_degree bigint, in_degree bigint, distinct_out bigint",
    make_sum_merge("vertex"),
)
APPLIED_RATINGS = TableLayout(
    "applied_ratings",
    f"{SCHEMAS['ratings']}, copies bigint, batch bigint",
    key="user_id",
)
SIMILARITY_SUMS = TableLayout(
    "similarity_sums",
    f"item_a bigint, item_b bigint, {_SCORED_SUMS_SCHEMA}, old_score double, old_strength bigint,"
    " batch bigint",
    _merge_latest_pairs,
    is_counted=True,
)

LAYOUTS = {
    value.name: value
    for value in list(globals().values())
    if isinstance(value, TableLayout)
}
