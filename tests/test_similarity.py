"""Tests for cosine similarity on hand-computed examples and for the similarity store lifecycle."""

import math
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from reelkin.operators import corating
from reelkin.plans import similarity
from reelkin.plans.similarity_sql import CLOSEST_MOVIES, ITEM_COSINE
from reelkin.sources.similarity_text import read_similarity_text, write_similarity_text
from reelkin.sources.tables import load
from reelkin.storage import running
from reelkin.storage.output import Output
from reelkin.storage.similarity_store import SimilarityStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_report_lines,
    rows_of,
    get_table_bytes,
    make_tables,
)

PAIRS_SCHEMA = "item_a bigint, item_b bigint, score double, strength bigint"


@pytest.fixture
def worked(spark):
    user_ratings = {
        1: {10: 5, 20: 4, 30: 1},
        2: {10: 3, 20: 3},
        3: {10: 4, 30: 5},
        4: {20: 2},
    }
    user_ratings[5] = {40: 0, 50: 3}
    ratings = [
        (user, m, float(x), None)
        for user in user_ratings
        for m, x in user_ratings[user].items()
    ]
    movies = [(10, ' "Ten" ', None), (20, "Twenty", None)]
    return make_tables(spark, ratings=[*ratings, (None, 10, 1.0, None)], movies=movies)


def test_norms_use_only_common_raters_and_zero_norm_scores_zero(spark, worked):
    expected = [
        (10, 20, 29 / math.sqrt(34 * 25), 2),
        (10, 30, 25 / math.sqrt(41 * 26), 2),
        (20, 30, 1.0, 1),
        (40, 50, 0.0, 1),
    ]
    assert_same_rows(rows_of(similarity.item_cosine(spark, worked)), expected)


def test_store_serves_subsequent_queries_without_ratings(spark, worked, out):
    assert similarity.similar_items(spark, worked, 20, 0.97, 0, out).count() == 2
    assert read_report_lines(out, "unusable_ratings") == [
        "1 ratings lack an id or a finite value"
    ]
    assert read_report_lines(out, "similar_items") == [
        "Top 10 similar movies for Twenty",
        f"   30 {'null':40}    score: 100.000000%    strength: 1",
        f"   10 {'Ten':40}    score: 99.469179%    strength: 2",
    ]

    def query_similar_ids(*thresholds):
        similar_df = similarity.similar_items(
            spark, {"movies": worked["movies"]}, 20, *thresholds, out
        )
        return rows_of(similar_df, "movie_id")

    assert query_similar_ids(0.97, 1) == [(10,)]
    assert query_similar_ids(0.97, 2) == []
    assert query_similar_ids(1.0, 0) == []


def test_uncommitted_version_is_ignored_and_refresh_can_be_forced(spark, worked, out):
    spark.createDataFrame([(1, 2, 0.5, 99)], PAIRS_SCHEMA).write.parquet(
        f"{out}/similarities/v000001"
    )

    def get_summary(data, refresh=False):
        return similarity.similarity_store_summary(spark, data, out, refresh).first()[
            :3
        ]

    assert get_summary(worked) == ("computed", 4, 6)
    assert get_summary({}) == ("reused", 4, 6)
    assert get_summary(make_tables(spark, ratings=[]), refresh=True) == (
        "computed",
        0,
        0,
    )
    assert get_summary({}) == ("reused", 0, 0)


def test_text_roundtrip_preserves_extreme_values(spark, out):
    rows = [
        (-(2**63), 2**63 - 1, -1e-4, 2**63 - 1),
        (1, 2, 1 + 2**-52, 1),
        (1, 3, 5e-324, 3),
    ]
    write_similarity_text(spark.createDataFrame(rows, PAIRS_SCHEMA), out)
    loaded_rows = rows_of(read_similarity_text(spark, out))
    assert [row[:4] for row in loaded_rows] == rows
    assert loaded_rows[1][4] == "((1,2),(1.0000000000000002,1))"


def test_nan_score_loads_as_zero(spark, out):
    Path(out).write_text("((1,2),(NaN,3))\n")
    assert rows_of(read_similarity_text(spark, out), "score") == [(0.0,)]


# Synthetic data: deliberately malformed lines.
@pytest.mark.parametrize(
    "line", ["((1,2),0.5)", "((1, 2),(0.5,3))", f"((1,{2**63}),(0.5,3))"]
)
def test_malformed_line_fails_load_and_appears_in_error(spark, out, line):
    Path(out).write_text(f"((1,2),(0.5,3))\n{line}\n")
    with pytest.raises(Exception, match="Malformed similarity line") as exc_info:
        read_similarity_text(spark, out).collect()
    assert line in str(exc_info.value)


def test_incremental_refreshes_match_full_recompute(
    spark, awkward_data, out, monkeypatch
):
    monkeypatch.setattr(running, "MAX_PARTS", 2)
    ratings_df = load(spark, awkward_data, "ratings")
    initial_data = {
        "ratings": ratings_df.where(F.zeroifnull("rated_at") <= 1_650_000_000)
    }

    first_changes = rows_of(
        similarity.similarity_refresh(spark, initial_data, 1_600_000_000, out)
    )
    assert (
        rows_of(similarity.similarity_refresh(spark, initial_data, 1_600_000_000, out))
        == first_changes
    )
    similarity.similarity_refresh(spark, awkward_data, out=out)

    stored_df = Output(spark, out).table("similarity_sums").read()
    assert_matches_sql(
        stored_df["item_a", "item_b", "score", "strength"], ITEM_COSINE, awkward_data
    )
    closest_df = similarity.refreshed_closest_movies(spark, out=out)
    assert assert_matches_sql(closest_df, CLOSEST_MOVIES, awkward_data) > 0


def test_late_undated_and_far_future_ratings_are_merged_once(spark, out, monkeypatch):
    ratings = [(1, 1, 4.0, 10), (1, 2, 4.0, 20), (2, 1, 5.0, 30), (3, 1, 3.0, 40)]
    store = Output(spark, out).table("similarity_sums")

    def append_and_refresh(*batch):
        ratings.extend(batch)
        data = make_tables(spark, ratings=ratings)
        changes = rows_of(similarity.similarity_refresh(spark, data, 1_000, out))
        stored_rows = rows_of(store.read(), "item_a", "item_b", "score", "strength")
        assert_same_rows(stored_rows, rows_of(similarity.item_cosine(spark, data)))
        return [
            (a, b, old_strength, strength)
            for a, b, _, old_strength, _, strength in changes
        ]

    first_changes = append_and_refresh((3, 2, 3.0, 1_100), (3, 3, 1.0, 10**13))
    assert first_changes == [(1, 2, 1, 2), (1, 3, 0, 1), (2, 3, 0, 1)]
    assert append_and_refresh((2, 2, 0.5, 1_050)) == [(1, 2, 2, 3)]

    # Interrupt a run after it logs its batch, then add more ratings before the next run.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SimilarityStore, "_increased", Mock(side_effect=InterruptedError))
        append_and_refresh((1, 3, 2.0, None))
    assert append_and_refresh((2, 1, 5.0, 30)) == [(1, 2, 3, 4)]

    version = store.latest()
    assert append_and_refresh() == [(1, 2, 3, 4)]
    assert store.latest() == version


def test_text_export_is_compressed(spark, out):
    ratings = [
        (user, movie, 1.0 + movie * user % 5, 0)
        for user in (1, 2)
        for movie in range(200)
    ]
    loaded_df = similarity.similarities_text_roundtrip(
        spark, make_tables(spark, ratings=ratings), out
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(out).glob("similarities_text/*/part-*")
    )
    assert 0 < stored_bytes < sum(len(row.line) for row in loaded_df.collect()) / 2


@pytest.mark.parametrize(("compression", "suffix"), [("gzip", ".gz"), ("none", ".txt")])
def test_imports_compressed_and_uncompressed_text(
    spark, tmp_path, out, compression, suffix
):
    rows = [(1, 2, 0.1 + 0.2, 3), (1, 2**40, -1e-9, 1)]
    path = tmp_path / "lines"
    write_similarity_text(
        spark.createDataFrame(rows, PAIRS_SCHEMA), str(path), compression
    )
    assert {file.suffix for file in path.glob("part-*")} == {suffix}
    assert rows_of(similarity.import_similarity_text(spark, str(path), out)) == rows


def test_sorted_import_uses_under_one_byte_per_pair(spark, tmp_path, out):
    rows = [(1, 2 + 3 * n, 1.0, 1) for n in range(20_000)]
    path = tmp_path / "lines"
    path.write_text("".join(f"(({a},{b}),({score},{n}))\n" for a, b, score, n in rows))
    assert rows_of(similarity.import_similarity_text(spark, str(path), out)) == rows
    assert 0 < get_table_bytes(out, "similarities") < len(rows)


def test_long_rating_history_uses_under_half_a_byte_per_stored_pair(
    spark, out, monkeypatch
):
    monkeypatch.setattr(corating, "WORTH_PACKING", 0)
    data = make_tables(
        spark, ratings=[(1, 7 * movie, 4.0, 0) for movie in range(900)], movies=[]
    )
    assert similarity.similar_items(spark, data, 0, 0.5, 0, out).count() == 10
    pair_count = Output(spark, out).table("similarities").read().count()
    assert (
        pair_count == math.comb(900, 2)
        and get_table_bytes(out, "similarities") < pair_count / 2
    )
