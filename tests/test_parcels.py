"""Aggregations over packed blocks must match the equivalent native Spark aggregations."""

from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkin.operators import corating, pairs, parcels
from reelkin.operators.similarity import rating_cells, materialize_rating_stats
from reelkin.plans import similarity
from reelkin.storage.output import Output
from tests.support import (
    assert_same_rows,
    get_max_task_share,
    read_report_lines,
    rows_of,
    make_tables,
)


def test_extreme_keys_and_values_are_summed_exactly(spark, monkeypatch, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(parcels, "ROWS_AT_ONCE", 12)
    values = {
        -(2**63): 5e-324,
        -1: float("inf"),
        0: -0.0,
        1: float("nan"),
        2**63 - 1: -2.5,
    }
    rows = [(a, b, 2**60 + 1, value) for a in values for b, value in values.items()] * 3
    df = spark.createDataFrame(rows, "a bigint, b bigint, n bigint, x double").coalesce(
        2
    )
    sums_df = parcels.sum_in_parcels(
        df.withColumn("lot", F.pmod("a", F.lit(3))), ["a", "b"], 4
    )
    assert repr(rows_of(sums_df)) == repr(rows_of(df.groupBy("a", "b").sum("n", "x")))


def test_hot_movie_pairs_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(corating, "WORTH_PACKING", 0)
    ratings = [(user, movie, 4.0, 0) for user in range(1, 2_000) for movie in (0, user)]
    assert (
        get_max_task_share(
            similarity.item_cosine(spark, make_tables(spark, ratings=ratings))
        )
        < 0.4
    )


@pytest.mark.parametrize(
    "job",
    [
        similarity.item_cosine,
        similarity.similar_items,
        similarity.similarity_store_summary,
        similarity.similarity_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_packed_pair_aggregation_matches_unpacked(spark, monkeypatch, job):
    samples = (
        np.random.default_rng(0)
        .integers([90, 20, 3, 2 * 10**9], size=(1_800, 4))
        .tolist()
    )
    ratings = [
        (user, movie, 4 + half_stars / 2, time)
        for user, movie, half_stars, time in samples
    ]
    data = make_tables(spark, ratings=ratings, movies=[])
    expected = rows_of(job(spark, data))

    monkeypatch.setattr(pairs, "BLOCK_SIZE", 12)
    monkeypatch.setattr(corating, "WORTH_PACKING", 0)
    monkeypatch.setattr(corating, "sum_in_parcels", Mock(wraps=parcels.sum_in_parcels))
    assert_same_rows(rows_of(job(spark, data)), expected)
    assert expected and corating.sum_in_parcels.called


def test_low_cardinality_values_pack_to_under_one_byte_per_row():
    x, y = np.random.default_rng(0).integers(1, 11, size=(2, 50_000)) / 2
    block = parcels._pack_block([np.arange(len(x)), x * y, x * x, y * y], 1)
    assert len(block["codes"]) + sum(map(len, block["columns"][1:])) < len(x)


def test_high_cardinality_values_and_wide_composite_keys_are_summed_exactly(spark):
    rng = np.random.default_rng(0)
    ids = rng.integers(-(2**63), 2**63 - 1, size=(3_000, 6))
    rows = np.column_stack([ids, rng.integers(1_000, size=len(ids))]).tolist()
    keys = list("abcdef")
    df = spark.createDataFrame(rows + rows[:500], [*keys, "n"]).coalesce(1)
    sums_df = parcels.sum_in_parcels(df.withColumn("lot", F.lit(0)), keys, 1)
    assert list(map(tuple, sums_df.collect())) == rows_of(df.groupBy(keys).sum("n"))


def test_rating_stats_are_clustered_by_user_except_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(parcels, "WORTH_PACKING_BYTES", 0)
    ratings_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id % 4000) AS user_id",
        "id div 3 AS movie_id",
        "id % 10 / 2 AS rating",
    )
    stats_df = materialize_rating_stats(ratings_df)
    assert (
        rows_of(stats_df) == rows_of(rating_cells(ratings_df))
        and get_max_task_share(stats_df) < 0.4
    )
    user_runs = [
        user for user, _ in groupby(row.user_id for row in stats_df.collect()) if user
    ]
    assert len(user_runs) == 2_000


def test_large_batches_use_packed_merge_into_store(
    spark, tmp_path, monkeypatch, configure
):
    samples = (
        np.random.default_rng(1).integers([40, 60, 11, 30], size=(400, 4)).tolist()
    )
    ratings = [
        (user, movie, half_stars / 2, time) for user, movie, half_stars, time in samples
    ]

    def refresh_twice(output_dir):
        snapshots = [[row for row in ratings if row[3] < cutoff] for cutoff in (20, 30)]
        return [
            rows_of(
                similarity.similarity_refresh(
                    spark, make_tables(spark, ratings=rows), 10, output_dir
                )
            )
            for rows in snapshots
        ]

    expected = refresh_twice(f"{tmp_path}/plain")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        corating, "version_in_parcels", Mock(wraps=parcels.version_in_parcels)
    )
    assert refresh_twice(f"{tmp_path}/packed") == expected
    assert all(expected) and corating.version_in_parcels.call_count == 2


def test_packed_ratings_are_logged_once_with_original_timestamps(
    spark, out, monkeypatch
):
    events = [
        (4.0, None),
        (4.0, 0),
        (4.0, 0),
        (-0.0, 5),
        (0.0, 5),
        (-1.5, -7),
        (2.5, 20),
    ]
    ratings = [
        (user, movie, *event) for user in (1, 2) for movie in (1, 2) for event in events
    ]
    data = make_tables(spark, ratings=ratings)
    expected = rows_of(similarity.similarity_refresh(spark, data, 10))

    monkeypatch.setattr(parcels, "WORTH_PACKING_BYTES", 0)
    for _ in range(2):
        assert rows_of(similarity.similarity_refresh(spark, data, 10, out)) == expected
    log_df = Output(spark, out).table("applied_ratings").read().drop("batch")
    assert rows_of(log_df) == rows_of(
        data["ratings"].groupBy(data["ratings"].columns).count()
    )


def test_large_store_uses_packed_aggregation_and_reports_invalid_ratings(
    spark, out, monkeypatch
):
    ratings = [
        (user, movie % 4, movie / 2, 0) for user in range(3) for movie in range(6)
    ]
    ratings += [
        (None, 1, 4.0, 0),
        (1, None, 4.0, 0),
        (1, 1, None, 0),
        (1, 1, float("nan"), 0),
    ]
    data = make_tables(spark, ratings=ratings)
    expected = rows_of(similarity.similarity_store_summary(spark, data))

    monkeypatch.setattr(parcels, "WORTH_PACKING_BYTES", 0)
    monkeypatch.setattr(parcels, "sum_in_parcels", Mock(wraps=parcels.sum_in_parcels))
    assert_same_rows(
        rows_of(similarity.similarity_store_summary(spark, data, out)), expected
    )
    assert read_report_lines(out, "unusable_ratings") == [
        "4 ratings lack an id or a finite value"
    ]
    assert parcels.sum_in_parcels.called
