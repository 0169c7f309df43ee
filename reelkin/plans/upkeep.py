"""Audit, upsert and archive jobs for the ratings and movies tables.

An upsert uses the table stored in ``out`` as its target if one exists, and otherwise the input
table. New versions are published atomically, so it is safe to interrupt or rerun.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.times import utc_year
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import (
    fits_broadcast,
    union_by_name,
    num_partitions_for_memory,
)
from reelkin.operators.ratings import (
    STAR_SCALE,
    USER_MOVIE,
    has_ids,
    recency_key,
    filter_valid_ratings,
)
from reelkin.sources.delimited import parse_with_header
from reelkin.sources.layouts import MOVIES, RATINGS
from reelkin.sources.lines import select_accepted, materialize_parsed, select_rejected
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize_with_metrics

RATING_COLUMNS = [field.name for field in RATINGS]
UNDATED_PERIOD = "unknown"


def ratings_audit(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Count violations of each data quality rule and write the invalid rows with their failed rules.

    The output table is deduplicated, with each row's occurrence count in ``copies``. Among a
    user's distinct rows for one movie, all but the earliest are flagged ``rated_again``.
    """
    ratings = load(spark, data, "ratings")
    movies = load(spark, data, "movies")
    distinct_ratings, metrics = materialize_with_metrics(
        ratings.groupBy(RATING_COLUMNS).agg(F.count("*").alias("copies")),
        total=F.sum("copies"),
    )
    rerated_keys = (
        distinct_ratings.where(has_ids())
        .groupBy(USER_MOVIE)
        .agg(F.min(recency_key()).alias("earliest"), F.count("*").alias("versions"))
        .where(F.col("versions") > 1)
    )
    distinct_ratings = lookup_join(distinct_ratings, rerated_keys, USER_MOVIE, "left")
    known_movies = movies.select("movie_id", F.lit(True).alias("listed"))
    distinct_ratings = lookup_join(distinct_ratings, known_movies, "movie_id", "left")

    rules = {
        "null_user": F.col("user_id").isNull(),
        "null_movie": F.col("movie_id").isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_time": F.col("rated_at").isNull(),
        "off_scale": ~F.col("rating").isin(STAR_SCALE),
        "unknown_movie": F.col("movie_id").isNotNull() & F.col("listed").isNull(),
        "repeated_row": F.col("copies") > 1,
        "rated_again": recency_key() > F.col("earliest"),
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    violations = distinct_ratings.where(reduce(or_, rules.values()))
    violations = violations.select(
        *RATING_COLUMNS, "copies", failed_rules.alias("rules")
    )
    violations = Output(spark, out).table("rating_offenders").publish(violations)

    # Exclude the first occurrence from the duplicate count, and count each re-rating only once.
    weights = {"repeated_row": F.col("copies") - 1, "rated_again": F.lit(1)}

    def count_violations(rule: str) -> Column:
        weight = weights.get(rule, F.col("copies"))
        return F.zeroifnull(F.sum(F.when(F.array_contains("rules", rule), weight)))

    return (
        violations.agg(*(count_violations(rule).alias(rule) for rule in rules))
        .unpivot([], list(rules), "rule", "bad_rows")
        .withColumn("total_rows", F.lit(metrics["total"] or 0).cast("bigint"))
    )


def ratings_upsert(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert incoming rating files, keeping the latest rating for each user and movie."""
    output = Output(spark, out, strict)
    parsed = materialize_parsed(
        parse_with_header(load(spark, data, "rating_lines"), RATINGS)
    )
    output.quarantine("rating_lines", select_rejected(parsed))

    table = output.table("ratings")
    existing = filter_valid_ratings(
        table.read() if table.latest() else load(spark, data, "ratings")
    )
    versions = union_by_name(
        df.select(*RATING_COLUMNS, F.lit(is_stored).alias("stored"))
        for df, is_stored in [(existing, True), (select_accepted(parsed), False)]
    )
    # Break ties in favour of the stored version, so a resent rating is a no-op.
    latest = F.max(F.struct(recency_key().alias("version"), "stored"))
    change_type = (
        F.when(latest["stored"], "kept")
        .when(F.max("stored"), "updated")
        .otherwise("inserted")
    )
    merged = versions.groupBy(USER_MOVIE).agg(
        latest["version"]["rating"].alias("rating"),
        latest["version"]["rated_at"].alias("rated_at"),
        change_type.alias("change"),
    )
    return table.publish(merged)


def movies_upsert(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert incoming movie files, keeping the last line for each movie."""
    output = Output(spark, out, strict)
    parsed = materialize_parsed(
        parse_with_header(load(spark, data, "movie_lines"), MOVIES)
    )
    output.quarantine("movie_lines", select_rejected(parsed))

    value_columns = ["title", "genres"]
    record = F.struct(
        *(F.nullif(name, F.lit("")).alias(name) for name in value_columns)
    )
    incoming = (
        select_accepted(parsed, "line_no")
        .groupBy("movie_id")
        .agg(
            F.max_by(record, "line_no").alias("new"),
            F.max("line_no").alias("source_line_no"),
        )
    )
    table = output.table("movies")
    existing = table.read() if table.latest() else load(spark, data, "movies")
    existing = existing.select("movie_id", F.struct(*value_columns).alias("old"))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    merged = existing.join(incoming, "movie_id", "full").select(
        "movie_id",
        *(F.coalesce(new, old)[name].alias(name) for name in value_columns),
        "source_line_no",
        change_type.alias("change"),
    )
    return table.publish(merged)


def ratings_archive(
    spark: SparkSession, data: Data, period: str | None = None, out: str | None = None
) -> DataFrame:
    """Archive deduplicated ratings with their titles, partitioned by year.

    If ``period`` is given, only that partition is overwritten. Returns reconciliation statistics
    read back from the archive.
    """
    year = F.coalesce(utc_year(F.col("rated_at")).cast("string"), F.lit(UNDATED_PERIOD))
    ratings = load(spark, data, "ratings").select(RATING_COLUMNS)
    if period is not None:
        ratings = ratings.where(year == period)
    # Each task buffers its rows in memory to deduplicate, and again to sort for the partitioned write.
    movies = load(spark, data, "movies")
    num_partitions = num_partitions_for_memory(ratings)
    distinct_ratings = ratings.repartition(
        num_partitions, *USER_MOVIE, "rated_at"
    ).distinct()
    enriched = lookup_join(distinct_ratings, movies, "movie_id", "left")
    if not fits_broadcast(movies):
        enriched = enriched.repartition(num_partitions, *USER_MOVIE, "rated_at")
    archive_rows = enriched.select(
        *RATING_COLUMNS, "title", "genres", year.alias("period")
    )

    archive = Output(spark, out).table("ratings_archive")
    archive.publish_partitions(archive_rows, "period", only=period)
    return (
        archive.read()
        .groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("movie_id").alias("movie_count"),
            F.count_if(F.col("title").isNull()).alias("untitled_count"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
