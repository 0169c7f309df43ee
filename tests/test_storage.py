"""Table writes must be atomic, and cleanup must delete only files created by the current run."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelkin.storage import files, running, scratch
from reelkin.storage.layouts import DISTINCT_EDGES, TableLayout
from reelkin.storage.running import RunningTable
from reelkin.storage.tables import VersionedTable
from tests.support import rows_of

ROOT = Path(__file__).resolve().parents[1]


def test_failed_write_keeps_previous_version_current(spark, out):
    table = VersionedTable(spark, out)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))
    with pytest.raises(InterruptedError), table.new_version() as path:
        spark.range(9).write.parquet(path)
        raise InterruptedError
    assert rows_of(table.read()) == [(0,), (1,)]
    table.publish(spark.range(1))
    assert rows_of(table.read()) == [(0,)]


def test_rejects_path_traversal_in_version_label(spark, out):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, out).publish(spark.range(1), "../elsewhere")


def test_partition_overwrite_preserves_other_partitions(spark, out):
    table = VersionedTable(spark, out)
    schema = "n int, year string"

    def publish_and_read(rows, partition=None):
        df = spark.createDataFrame(rows, schema)
        table.publish_partitions(df, "year", partition)
        return rows_of(VersionedTable(spark, out).read())

    assert publish_and_read([(1, "2019"), (2, "2020")]) == [(1, "2019"), (2, "2020")]
    assert publish_and_read([(3, "2020")], partition="2020") == [
        (1, "2019"),
        (3, "2020"),
    ]
    assert publish_and_read([], partition="2020") == [(1, "2019")]
    assert publish_and_read([(4, "2021")]) == [(4, "2021")]


def test_running_table_skips_replays_and_prunes_only_its_own_versions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(running, "MAX_PARTS", 2)

    def open_table():
        total = F.sum("id").alias("id")
        layout = TableLayout("grand_total", "id bigint", lambda df: df.agg(total))
        return RunningTable(VersionedTable(spark, out), layout)

    batch_df = spark.range(1, 2)
    open_table().add(0, batch_df)
    table = open_table()
    for batch_id in (0, 1, 1, 2, 3, 4, 2):
        table.add(batch_id, batch_df)
    assert rows_of(table.read()) == [(5,)]
    retained_labels = [
        path.name.partition("-")[2] for path in sorted(Path(out).iterdir())
    ]
    assert retained_labels == ["total-0", "total-2", "batch-3", "total-4"]


def test_small_batches_do_not_trigger_full_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(running, "MAX_PARTS", 3)
    table = RunningTable(VersionedTable(spark, out), TableLayout("ids", "id bigint"))
    table.add(0, spark.range(100_000))
    for batch_id in range(1, 7):
        table.add(batch_id, spark.range(1))
        assert table.read().count() == 100_000 + batch_id
    assert [path.name for path in Path(out).glob("*total*")] == ["v000001-total-0"]


def test_unknown_layout_raises_instead_of_returning_partial_data(spark, out):
    table = RunningTable(
        VersionedTable(spark, out), TableLayout("private", "id bigint")
    )
    for batch_id in range(2):
        table.add(batch_id, spark.range(1))
    with pytest.raises(ValueError, match="unknown layout"):
        VersionedTable(spark, out).read()


def test_key_lookup_prunes_buckets(spark, out, monkeypatch):
    monkeypatch.setattr(running, "BUCKET_BYTES", 10_000)
    table = RunningTable(VersionedTable(spark, out), DISTINCT_EDGES)
    for batch_id, size in enumerate([40_000, 8_000]):
        table.add(
            batch_id, spark.range(size).selectExpr("id % 2000 AS src", "id AS dst")
        )
    pruned_df = table.parts(touching=spark.createDataFrame([(7,)], "src bigint"))
    assert pruned_df.where("src = 7").count() == 24
    assert pruned_df.count() < 4_000
    assert VersionedTable(spark, out).read().count() == 48_000


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    scratch_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_folder(spark).rpartition(":")[2] in f
        for f in scratch_df.inputFiles()
    )
    assert scratch.materialize(scratch_df) is scratch_df


def test_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        temp_files = scratch.materialize(outer_df.limit(1)).inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert outer_df.count() == 3


def test_checkpoints_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(scratch.get_shared_folder(spark).rpartition(":")[2])
    initial_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    with scratch.temporary_tables(spark):
        scratch.freeze(spark.range(3))
        assert set(checkpoint_dir.rglob("rdd-*")) > initial_checkpoints
    assert set(checkpoint_dir.rglob("rdd-*")) == initial_checkpoints


def test_scratch_files_are_deleted_on_application_exit(tmp_path):
    script = f"""
from reelkin.session import build_session
from reelkin.storage import scratch
spark = build_session("brief", "local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}})
scratch.materialize(scratch.freeze(spark.range(3)))
"""
    # Capturing output makes the call also wait for the session's JVM to exit.
    subprocess.run(
        [sys.executable, "-c", script], cwd=ROOT, capture_output=True, check=True
    )
    assert list(tmp_path.iterdir())
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_delete_scratch_tables_rejects_published_tables(spark, out):
    published_df = VersionedTable(spark, out).publish(spark.range(1))
    with pytest.raises(KeyError):
        scratch.delete_scratch_tables(published_df)
    assert published_df.count() == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
