"""Upsert and archive jobs can be interrupted and rerun without losing or duplicating rows."""

from pathlib import Path

import pytest

from reelkin.plans import upkeep
from reelkin.storage import files
from reelkin.storage.output import Output
from reelkin.storage.tables import MARKER
from tests.support import rows_of, make_tables

HEADER = "userId,movieId,rating,timestamp"
YEAR = 366 * 86_400


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts a job between writing a table's files and committing them."""
    original_create = files.create

    def fail_on_commit(session, path, content=""):
        if path.endswith(MARKER) and "quarantine" not in path:
            raise InterruptedError
        original_create(session, path, content)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create", fail_on_commit)
            job(*args)

    return run


def test_ratings_upsert_applies_batches_incrementally(spark, out, stop_before_commit):
    existing_rows = [(1, 1, 3.0, 50), (1, 2, 3.0, 50), (1, 3, 3.0, None)]
    lines = [HEADER, "1,1,5,49", "1,2,3.5,50", "1,3,1,0", "2,1,4,", "2,x,4,1"]
    first_batch = make_tables(spark, ratings=existing_rows, rating_lines=lines)
    expected = [
        (1, 1, 3.0, 50, "kept"),
        (1, 2, 3.5, 50, "updated"),
        (1, 3, 1.0, 0, "updated"),
        (2, 1, 4.0, None, "inserted"),
    ]
    assert rows_of(upkeep.ratings_upsert(spark, first_batch, out)) == expected
    quarantined_df = Output(spark, out).table("quarantine/rating_lines").read()
    assert rows_of(quarantined_df, "line", "reason") == [("2,x,4,1", "bad_value")]

    unchanged_rows = [(*row[:4], "kept") for row in expected]
    assert rows_of(upkeep.ratings_upsert(spark, first_batch, out)) == unchanged_rows

    second_batch = make_tables(spark, rating_lines=[HEADER, "3,1,2,7"])
    stop_before_commit(upkeep.ratings_upsert, spark, second_batch, out)
    assert rows_of(Output(spark, out).table("ratings").read()) == unchanged_rows
    retry_rows = rows_of(upkeep.ratings_upsert(spark, second_batch, out))
    assert retry_rows == [*unchanged_rows, (3, 1, 2.0, 7, "inserted")]


def test_movies_upsert_is_idempotent(spark, awkward_data, out, stop_before_commit):
    stop_before_commit(upkeep.movies_upsert, spark, awkward_data, out)
    initial_rows = rows_of(upkeep.movies_upsert(spark, awkward_data, out))
    assert {row[-1] for row in initial_rows} == {"inserted", "updated", "kept"}
    rerun_rows = rows_of(upkeep.movies_upsert(spark, awkward_data, out))
    assert rerun_rows == [(*row[:-1], "kept") for row in initial_rows]


def test_archive_is_partitioned_by_period_and_supports_partition_overwrite(
    spark, out, stop_before_commit
):
    def make_data(*timestamps):
        return make_tables(
            spark, ratings=[(1, 1, 4.0, time) for time in timestamps], movies=[]
        )

    def run_archive(data, period=None):
        stats_df = upkeep.ratings_archive(spark, data, period, out)
        return dict(rows_of(stats_df, "period", "row_count"))

    stop_before_commit(upkeep.ratings_archive, spark, make_data(0, YEAR), None, out)
    assert run_archive(make_data(0, 0, YEAR, None, -1)) == {
        "1970": 1,
        "1971": 1,
        "unknown": 2,
    }
    archive_path = Path(Output(spark, out).table("ratings_archive").current_path())
    partition_dirs = sorted(
        path.name for path in archive_path.iterdir() if path.is_dir()
    )
    assert partition_dirs == ["period=1970", "period=1971", "period=unknown"]
    assert run_archive(make_data(1, 2, 3, YEAR, YEAR + 1), "1971") == {
        "1970": 1,
        "1971": 2,
        "unknown": 2,
    }
    stored_df = Output(spark, out).table("ratings_archive").read()
    assert rows_of(stored_df, "rated_at") == [
        (None,),
        (-1,),
        (0,),
        (YEAR,),
        (YEAR + 1,),
    ]


def test_audit_writes_each_failing_row_with_its_rule_violations(spark, out):
    ratings = [(1, 1, 4.0, 1)] * 2 + [
        (1, 1, 3.25, 2),
        (None, 2, 4.0, None),
        (2, 1, 5.0, 1),
    ]
    upkeep.ratings_audit(
        spark, make_tables(spark, ratings=ratings, movies=[(1, "One", None)]), out
    )
    assert rows_of(Output(spark, out).table("rating_offenders").read()) == [
        (None, 2, 4.0, None, 1, ["null_user", "null_time", "unknown_movie"]),
        (1, 1, 3.25, 2, 1, ["off_scale", "rated_again"]),
        (1, 1, 4.0, 1, 2, ["repeated_row"]),
    ]
