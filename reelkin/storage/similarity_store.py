"""Movie pair similarities, updated incrementally by merging in unprocessed ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.numbers import cosine_similarity
from reelkin.operators.corating import PAIR_KEYS, with_previous_sums, compute_pair_sums
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import fits_broadcast, union_by_name
from reelkin.operators.parcels import should_pack, sum_clustered_by_key
from reelkin.operators.ratings import USER_MOVIE, filter_valid_ratings
from reelkin.operators.similarity import (
    RATING_STAT_COLUMNS,
    COSINE_SUM_COLUMNS,
    cosine_increments,
    cosine_terms,
    with_score,
)
from reelkin.storage.layouts import (
    APPLIED_RATINGS,
    PAIRS_WRITE_OPTIONS,
    SIMILARITY_SUMS,
    make_sum_merge,
)
from reelkin.storage.output import Output
from reelkin.storage.running import RunningTable
from reelkin.storage.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
)

_RATING_COLUMNS = [*USER_MOVIE, "rating", "rated_at"]


class SimilarityStore:
    """Cosine sums for every movie pair, plus a write-ahead log of the applied ratings.

    A batch consists of the input ratings missing from the log, regardless of event time, so
    late-arriving rows are merged like any other. Batches get sequential IDs as they are logged.
    Each is logged before its sums are written, so a run interrupted in between can be recovered.
    """

    def __init__(self, output: Output):
        log_table = output.table(APPLIED_RATINGS.name, COMPACT_WRITE_OPTIONS)
        sums_table = output.table(SIMILARITY_SUMS.name, PAIRS_WRITE_OPTIONS)
        self._log = RunningTable(log_table, APPLIED_RATINGS)
        self._sums = RunningTable(sums_table, SIMILARITY_SUMS)

    def exists(self) -> bool:
        """Return whether any batch has been logged."""
        return self._log.last_batch() is not None

    def merge(self, ratings: DataFrame, since: int | None = None) -> None:
        """Merge the valid ratings missing from the log, including extra duplicates of logged rows.

        If the log is known to contain all rows with a null timestamp or one before ``since``
        (epoch seconds), pass ``since`` to skip comparing those rows.
        """
        self._finish()
        incoming = filter_valid_ratings(ratings).select(
            *_RATING_COLUMNS, F.lit(1).cast("bigint").alias("copies")
        )
        # A timestamp filter skips log files by their statistics, with no pass to find the buckets.
        logged = self._log.parts(touching=incoming if since is None else None)
        signed_counts = incoming.unionByName(
            logged.select(*_RATING_COLUMNS, (-F.col("copies")).alias("copies"))
        )
        if since is not None:
            signed_counts = materialize(
                signed_counts.where(F.col("rated_at") >= since), COMPACT_WRITE_OPTIONS
            )
        new_ratings = _sum_copies(signed_counts).where(F.col("copies") > 0)
        batch_id = self._log.last_batch() + 1 if self.exists() else 0
        batch_df, metrics = materialize_with_metrics(
            _with_batch_id(new_ratings, batch_id),
            COMPACT_WRITE_OPTIONS,
            rows=F.count("*"),
        )
        if metrics["rows"] or not batch_id:
            self._log.add(batch_id, batch_df)
            self._finish()

    def read(self) -> DataFrame:
        """Return every pair with its sums and ``score``."""
        return self._sums.read()

    def last_changes(self) -> DataFrame:
        """Return the pairs changed by the latest batch, or no rows if it was the initial load."""
        is_latest_batch = F.col("batch") == self._sums.last_batch()
        return self._sums.parts().where(is_latest_batch & (F.col("batch") > 0))

    def _finish(self) -> None:
        """Write the sums of the latest logged batch, if they are missing."""
        batch_id = self._log.last_batch()
        if batch_id is None or self._sums.has(batch_id):
            return
        batch_cells = _to_rating_cells(
            self._log.parts().where(F.col("batch") == batch_id)
        )
        sum_by_user_movie = make_sum_merge(*USER_MOVIE)
        is_bulk_load = not batch_id and should_pack(batch_cells)
        summed = (
            sum_clustered_by_key(batch_cells, USER_MOVIE)
            if is_bulk_load
            else sum_by_user_movie(batch_cells)
        )
        new_stats = materialize(summed, COMPACT_WRITE_OPTIONS)
        if batch_id:
            prior_ratings = self._log.parts(touching=new_stats).where(
                F.col("batch") < batch_id
            )
            user_history = lookup_join(
                prior_ratings, new_stats.select("user_id").distinct(), "user_id", "semi"
            )
            pairs = self._increased(
                cosine_increments(
                    sum_by_user_movie(_to_rating_cells(user_history)), new_stats
                ),
                batch_id,
            )
        else:
            pairs = union_by_name(
                [self._sums.parts(), compute_pair_sums(new_stats, cosine_terms())]
            )
        self._sums.add(batch_id, _with_batch_id(with_score(pairs), batch_id))

    def _increased(self, increments: DataFrame, batch_id: int) -> DataFrame:
        old_sums = {name: F.zeroifnull(f"old_{name}") for name in COSINE_SUM_COLUMNS}
        return self._beside_stored(increments, batch_id).select(
            *PAIR_KEYS,
            *(
                (F.col(name) + old_sums[name]).alias(name)
                for name in COSINE_SUM_COLUMNS
            ),
            F.when(
                old_sums["strength"] > 0,
                cosine_similarity(old_sums["xy"], old_sums["xx"], old_sums["yy"]),
            ).alias("old_score"),
            old_sums["strength"].alias("old_strength"),
        )

    def _beside_stored(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Add each pair's stored sums as ``old_*``, avoiding a row-level shuffle of the store."""
        increments, metrics = materialize_with_metrics(
            increments, COMPACT_WRITE_OPTIONS, rows=F.count("*")
        )
        parts = self._sums.parts().select(*PAIR_KEYS, *COSINE_SUM_COLUMNS, "batch")
        if not fits_broadcast(increments) or should_pack(increments):
            sums = parts.unionByName(_with_batch_id(increments, batch_id))
            return with_previous_sums(
                sums, batch_id, self._sums.row_count() + metrics["rows"]
            )
        # Filter to the changed pairs before merging, so a small batch only scans the stored parts.
        stored = SIMILARITY_SUMS.merge(
            lookup_join(parts, increments.select(PAIR_KEYS), PAIR_KEYS, "semi")
        )
        old_sums = stored.select(
            *PAIR_KEYS,
            *(F.col(name).alias(f"old_{name}") for name in COSINE_SUM_COLUMNS),
        )
        return increments.join(old_sums, PAIR_KEYS, "left")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))


def _sum_copies(df: DataFrame) -> DataFrame:
    """Sum ``copies`` for each distinct rating record."""
    if not should_pack(df):
        return make_sum_merge(*_RATING_COLUMNS)(df)
    # Packed rows cannot contain nulls, so track null timestamps in a separate key column.
    has_time = F.isnotnull("rated_at").cast("bigint")
    filled = df.withColumns(
        {"rated_at": F.zeroifnull("rated_at"), "has_time": has_time}
    )
    summed = sum_clustered_by_key(filled, [*_RATING_COLUMNS, "has_time"])
    rated_at = F.when(F.col("has_time") == 1, F.col("rated_at"))
    return summed.withColumn("rated_at", rated_at).drop("has_time")


def _to_rating_cells(log_df: DataFrame) -> DataFrame:
    copies, rating = F.col("copies"), F.col("rating")
    cells = log_df.select(
        *USER_MOVIE, copies, copies * rating, copies * rating * rating
    )
    return cells.toDF(*USER_MOVIE, *RATING_STAT_COLUMNS)
