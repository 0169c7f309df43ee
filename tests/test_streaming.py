"""Streaming jobs must match the batch result regardless of arrival order, batching or restarts."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelkin.functions.times import SECONDS_PER_WEEK
from reelkin.operators.sessions import half_hour_spans, sittings
from reelkin.sources import tables
from reelkin.storage import files, running
from reelkin.storage.tables import MARKER, VersionedTable
from reelkin.streaming import deliveries, deliveries_sql, ratings, ratings_sql
from tests.support import assert_matches_sql, assert_same_rows, rows_of

STREAMS = {
    ratings.stream_rating_histogram: ("ratings", ratings_sql.DAILY_HISTOGRAM),
    ratings.stream_trending_items: ("ratings", ratings_sql.TRENDING_ITEMS),
    ratings.stream_latest_ratings: ("ratings", ratings_sql.LATEST_RATINGS),
    ratings.stream_similar_items: ("ratings", ratings_sql.WATCHED_MOVIE_SIMILARITIES),
    ratings.stream_rating_sessions: ("ratings", ratings_sql.RATING_SESSIONS),
    deliveries.stream_spend_by_customer: (
        "purchase_lines",
        deliveries_sql.CUSTOMER_SPEND,
    ),
    deliveries.stream_vertex_degree: ("graph_lines", deliveries_sql.DIRECTED_DEGREES),
}

OUTPUT_TABLE_NAMES = {
    ratings.stream_rating_histogram: "daily_ratings",
    ratings.stream_trending_items: "window_counts",
    ratings.stream_latest_ratings: "latest_ratings",
    ratings.stream_similar_items: "similar_to_1",
    ratings.stream_rating_sessions: "rating_sessions",
    deliveries.stream_spend_by_customer: "customer_spend",
    deliveries.stream_vertex_degree: "degrees",
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


class Inbox:
    """A streaming input directory that receives one table as randomly split batches."""

    def __init__(self, source_dir, folder, name, portions):
        self.folder = str(folder)
        self.arrivals = folder / f"{name}.parquet"
        self.arrivals.mkdir(parents=True)
        pq.write_table(
            pq.read_table(f"{source_dir}/movies.parquet"), folder / "movies.parquet"
        )
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch_ids = random.Random(1).choices(range(portions), k=len(table))
        self.waiting = [
            table.filter([batch_id == n for batch_id in batch_ids])
            for n in range(portions)
        ]

    def deliver(self, portions):
        for _ in range(portions):
            pq.write_table(
                self.waiting.pop(), self.arrivals / f"{len(self.waiting)}.parquet"
            )


@parametrize_streams
def test_micro_batches_across_restarts_match_batch_result(
    spark, awkward_data, tmp_path, out, monkeypatch, job
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(running, "MAX_PARTS", 2)
    monkeypatch.setattr(running, "BUCKET_BYTES", 20_000)
    table_name, reference_sql = STREAMS[job]
    inbox = Inbox(awkward_data, tmp_path / "in", table_name, portions=4)

    assert job(spark, inbox.folder, out=out).count() == 0
    inbox.deliver(1)
    assert job(spark, inbox.folder, out=out).count() > 0
    inbox.deliver(3)
    assert_matches_sql(job(spark, inbox.folder, out=out), reference_sql, awkward_data)
    result_df = job(spark, inbox.folder, out=out)
    assert_matches_sql(result_df, reference_sql, awkward_data)

    table = VersionedTable(spark, f"{out}/{OUTPUT_TABLE_NAMES[job]}")
    assert len(table.manifest().parts) > 1
    stored_df = table.read()
    if job is ratings.stream_trending_items:
        stored_df = stored_df.join(result_df, ["window_start", "movie_id"], "semi")
    common_columns = [name for name in stored_df.columns if name in result_df.columns]
    assert_same_rows(
        rows_of(stored_df, *common_columns), rows_of(result_df, *common_columns)
    )


@parametrize_streams
def test_recovers_from_failure_before_and_after_each_commit(
    spark, awkward_data, tmp_path, out, monkeypatch, job
):
    table_name, reference_sql = STREAMS[job]
    inbox = Inbox(awkward_data, tmp_path / "in", table_name, portions=2)
    inbox.deliver(1)
    job(spark, inbox.folder, out=out)
    inbox.deliver(1)

    original_create = files.create
    commit_counter = count()

    def fail_on_commit(session, path, content=""):
        is_commit = path.endswith(MARKER) and "quarantine" not in path
        if not is_commit or next(commit_counter) % 2:
            original_create(session, path, content)
        if is_commit:
            raise InterruptedError

    monkeypatch.setattr(files, "create", fail_on_commit)
    for failure_count in range(5):
        try:
            result_df = job(spark, inbox.folder, out=out)
            break
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
    assert failure_count >= 2
    assert_matches_sql(result_df, reference_sql, awkward_data)


def test_late_rating_merges_two_sessions(spark, tmp_path, out):
    def ingest_ratings(*timestamps):
        batch_df = spark.createDataFrame(
            [(1, 1, 4.0, t) for t in timestamps], tables.SCHEMAS["ratings"]
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/ratings.parquet")
        sessions_df = ratings.stream_rating_sessions(spark, str(tmp_path), out)
        return rows_of(sessions_df, "started_at", "ended_at", "rating_count")

    assert ingest_ratings(0, 3_600, 5_401) == [
        (0, 0, 1),
        (3_600, 3_600, 1),
        (5_401, 5_401, 1),
    ]
    assert ingest_ratings(1_800) == [(0, 3_600, 3), (5_401, 5_401, 1)]


def test_sessions_span_week_boundaries(spark):
    def make_spans(timestamps):
        rows = [(1, 1, 4.0, time) for time in timestamps]
        return half_hour_spans(spark.createDataFrame(rows, tables.SCHEMAS["ratings"]))

    long_session = range(SECONDS_PER_WEEK - 9_000, 3 * SECONDS_PER_WEEK + 9_001, 1_800)
    boundary_times = [
        5 * SECONDS_PER_WEEK - 1_800,
        5 * SECONDS_PER_WEEK,
        6 * SECONDS_PER_WEEK - 1,
        6 * SECONDS_PER_WEEK + 1_799,
        7 * SECONDS_PER_WEEK - 1,
    ]
    late_df = make_spans([2 * SECONDS_PER_WEEK + 100_000, 7 * SECONDS_PER_WEEK + 1_800])
    merged_df = sittings(
        sittings(make_spans([*long_session, *boundary_times])).unionByName(late_df)
    )
    assert rows_of(merged_df, "started_at", "ended_at", "rating_count") == [
        (long_session[0], long_session[-1], len(long_session) + 1),
        (5 * SECONDS_PER_WEEK - 1_800, 5 * SECONDS_PER_WEEK, 2),
        (6 * SECONDS_PER_WEEK - 1, 6 * SECONDS_PER_WEEK + 1_799, 2),
        (7 * SECONDS_PER_WEEK - 1, 7 * SECONDS_PER_WEEK - 1, 1),
        (7 * SECONDS_PER_WEEK + 1_800, 7 * SECONDS_PER_WEEK + 1_800, 1),
    ]


def test_bad_purchase_lines_are_quarantined_per_batch(spark, awkward_data, out):
    totals = deliveries.stream_spend_by_customer(spark, awkward_data, out).collect()
    (quarantine_path,) = Path(out).glob("quarantine/purchase_lines/batch-0/*")
    lines = pq.read_table(f"{awkward_data}/purchase_lines.parquet")
    assert len(pq.read_table(quarantine_path)) + sum(
        row.purchase_count for row in totals
    ) == len(lines)
