"""Test that skew-resistant operators match their standard equivalents and keep tasks balanced."""

import statistics
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkin.operators import corating, joins, pairs
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.operators.ranking import median_by_group, with_running_total
from tests.support import get_max_task_share, rows_of

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
groups = st.sampled_from([None, 1, 1, 2])
grouped_values = st.lists(st.tuples(groups, st.integers(-5, 5)), min_size=8)


def make_skewed_frame(spark, num_rows, value_col):
    """Build a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 996 + 1
    )
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), F.col("id").alias(value_col)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_standard_join(spark, how):
    skewed_df = make_skewed_frame(spark, 3_000, "n")
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS m")
    assert rows_of(lookup_join(skewed_df, lookup_df, "key", how)) == rows_of(
        skewed_df.join(lookup_df, "key", how)
    )


def test_tiled_join_matches_standard_join_and_balances_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 20)
    left_df = make_skewed_frame(spark, 400, "a")
    right_df = make_skewed_frame(spark, 300, "b")
    joined_df = tiled_join(left_df, right_df, "key")
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
    assert get_max_task_share(joined_df) < 0.25


def test_heavy_user_is_counted_without_generating_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 1_000)
    # Pairing these 300,000 movies would produce 45 billion rows.
    heavy_user_df = spark.range(300_000).selectExpr("0L AS user_id", "id AS movie_id")
    light_user_rows = [(user, movie) for user in range(1, 10) for movie in (1, 2, 3)][
        :-1
    ]
    ratings_df = heavy_user_df.union(spark.createDataFrame(light_user_rows)).withColumn(
        "copies", F.lit(1)
    )
    assert rows_of(
        corating.compute_strong_pair_sums(ratings_df, {}, min_strength=10)
    ) == [(1, 2, 10)]


@few_examples
@given(grouped_values)
def test_running_totals(spark, rows):
    rows = sorted(
        ((g, n, value) for n, (g, value) in enumerate(rows)), key=lambda r: r[0] or 0
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    df = spark.createDataFrame(rows, "g int, n int, value int")
    assert rows_of(with_running_total(df, F.col("value"), ["n"], ["g"])) == expected


@few_examples
@given(grouped_values)
def test_medians(spark, rows):
    expected = {g: statistics.median(v for key, v in rows if key == g) for g, _ in rows}
    df = spark.createDataFrame(rows, "g int, value int")
    assert dict(rows_of(median_by_group(df, "g", "value"))) == expected
