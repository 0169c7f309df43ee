"""Similarity jobs must scan their large tables only a few times, regardless of the input data."""

import math
import shutil

import pyarrow.parquet as pq
import pytest

from reelkin.operators import corating, pairs, parcels
from reelkin.plans import similarity, similarity_sql
from reelkin.storage.layouts import TableLayout
from reelkin.storage.output import Output
from reelkin.storage.running import RunningTable
from reelkin.storage.similarity_store import SimilarityStore
from reelkin.storage.tables import VersionedTable
from tests.support import (
    assert_matches_sql,
    counted_jobs,
    get_max_task_share,
    rows_of,
    count_rows_read,
    make_tables,
)

NEW = similarity.NEW_RATINGS_CUTOFF
# Synthetic data: null IDs and values, duplicate rows, extreme IDs and timestamps around the cutoff.
EDGE_CASE_RATINGS = [
    (user, movie, rating, time)
    for user in (None, -1, 2**63 - 1)
    for movie, ratings in [
        (None, [4.0]),
        (-(2**63), [4.0, 4.0, None]),
        (1, [4.5, float("nan")]),
        (2, [-1.0, float("inf")]),
        (2**63 - 1, [0.0, -0.0]),
    ]
    for rating in ratings
    for time in (None, NEW - 1, NEW, NEW, NEW + 1)
]


@pytest.fixture
def folder_of(spark, empty_data, tmp_path_factory):
    """Return a factory for data directories with the given ratings and all other tables empty."""

    def create_data_dir(ratings):
        data_dir = shutil.copytree(
            empty_data, tmp_path_factory.mktemp("ratings") / "data"
        )
        table = make_tables(spark, ratings=ratings)["ratings"].toArrow()
        pq.write_table(table, data_dir / "ratings.parquet")
        return str(data_dir)

    return create_data_dir


@pytest.fixture
def in_parcels(configure, monkeypatch):
    """Force small tables through the packed aggregation and merge paths used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(parcels, "WORTH_PACKING_BYTES", 0)
    monkeypatch.setattr(corating, "WORTH_PACKING", 0)


def test_batch_too_large_to_broadcast_scans_store_once(
    spark, folder_of, out, configure
):
    ratings = [(1, movie, 4.0, 0) for movie in range(300)]
    similarity.similarity_refresh(spark, folder_of(ratings), out=out)
    data = folder_of([*ratings, (2, 1, 4.0, 0), (2, 2, 4.0, 0)])
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with counted_jobs(spark) as jobs:
        changes_df = similarity.similarity_refresh(spark, data, out=out)
    assert 1 <= count_rows_read(spark, jobs) / math.comb(300, 2) < 1.5
    assert rows_of(changes_df, "item_a", "item_b", "old_strength", "strength") == [
        (1, 2, 1, 2)
    ]


def test_new_store_is_not_diffed_against_its_source_ratings(spark, folder_of):
    data = folder_of([(user, 1, 4.0, user or None) for user in range(2_000)])
    with counted_jobs(spark) as build_jobs:
        SimilarityStore(Output(spark)).merge(
            spark.read.parquet(f"{data}/ratings.parquet")
        )
    with counted_jobs(spark) as refresh_jobs:
        similarity.similarity_refresh(spark, data)
    assert (
        count_rows_read(spark, refresh_jobs) - count_rows_read(spark, build_jobs)
        <= 2_000
    )


@pytest.mark.parametrize("ratings", [EDGE_CASE_RATINGS, []], ids=["odd", "empty"])
def test_packed_refresh_handles_edge_cases(spark, folder_of, in_parcels, ratings):
    data = folder_of(ratings)
    changes_df = similarity.similarity_refresh(spark, data)
    assert bool(
        assert_matches_sql(changes_df, similarity_sql.REFRESHED_PAIRS, data)
    ) == bool(ratings)


def test_hot_movie_pair_merge_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RANGE_BITS", 5)
    sums_df = spark.range(8_000).selectExpr(
        "0L AS item_a",
        "1 + id div 2 AS item_b",
        "1 + id AS strength",
        "id % 2 AS batch",
    )
    merged_df = corating.with_previous_sums(sums_df, 1, 8_000)
    assert rows_of(merged_df, "old_strength", "strength") == [
        (n, n + 1) for n in range(1, 8_000, 2)
    ]
    assert get_max_task_share(merged_df) < 0.25


def test_row_count_scans_only_parts_without_a_stored_count(spark, out):
    RunningTable(VersionedTable(spark, out), TableLayout("ids", "id bigint")).add(
        0, spark.range(30)
    )
    table = RunningTable(
        VersionedTable(spark, out), TableLayout("ids", "id bigint", is_counted=True)
    )
    table.add(1, spark.range(500))
    table.add(2, spark.range(0))
    with counted_jobs(spark) as jobs:
        assert table.row_count() == 530
    assert count_rows_read(spark, jobs) == 30


@pytest.mark.parametrize(
    "block_size", [1_000, 12], ids=["short histories", "long histories"]
)
def test_text_export_avoids_count_only_scans(
    spark, folder_of, in_parcels, monkeypatch, block_size
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", block_size)
    data = folder_of([(n // 20, n % 100, 4.0, 0) for n in range(4_000)])
    with counted_jobs(spark) as jobs:
        loaded_df = similarity.similarities_text_roundtrip(spark, data)
    # Two scans of the ratings and three of the per-(user, movie) rating stats.
    assert count_rows_read(spark, jobs) // 4_000 == 5
    assert assert_matches_sql(loaded_df.drop("line"), similarity_sql.ITEM_COSINE, data)


@pytest.mark.parametrize("ratings", [EDGE_CASE_RATINGS, []], ids=["odd", "empty"])
def test_packed_text_export_handles_edge_cases(spark, folder_of, in_parcels, ratings):
    data = folder_of(ratings)
    loaded_df = similarity.similarities_text_roundtrip(spark, data).drop("line")
    assert bool(
        assert_matches_sql(loaded_df, similarity_sql.ITEM_COSINE, data)
    ) == bool(ratings)


def test_aggregation_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_LOT", 5_000)
    df = spark.range(100_000).selectExpr("id AS a", "id AS b", "1L AS n")
    assert (
        get_max_task_share(parcels.sum_clustered_by_key(df, ["a", "b"]))
        < 5_000 / 100_000
    )
