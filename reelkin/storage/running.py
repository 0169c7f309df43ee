"""Persisted aggregates that are updated incrementally, one batch at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelkin.operators.layout import estimated_bytes, union_by_name
from reelkin.storage import files
from reelkin.storage.layouts import TableLayout
from reelkin.storage.scratch import materialize
from reelkin.storage.tables import BUCKET, Manifest, Part, VersionedTable

# Once a table has this many parts, the next batch triggers compaction instead of appending a part.
MAX_PARTS = 8
# Keyed parts are split into buckets of about this size. The bucket count is a power of two.
BUCKET_BYTES, MAX_BUCKETS = 32 << 20, 1 << 16


class RunningTable:
    """An aggregate stored as a base part plus delta parts for subsequent batches.

    Adding a batch writes roughly that batch's size; the base is only rewritten once the deltas
    reach half its size. Writes are idempotent: batch ids increase monotonically and each version
    records its own, so a batch replayed after a restart is skipped.
    """

    def __init__(self, table: VersionedTable, layout: TableLayout):
        self._spark = table.spark
        self._table = table
        self._layout = layout

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        version = self._table.latest()
        return version and int(version.label.partition("-")[2])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def row_count(self) -> int:
        """Return the row count of ``parts``, scanning only parts with no count in the manifest."""
        return sum(
            self._scan([part]).count() if part.rows is None else part.rows
            for part in self._live_parts()
        )

    def add(self, batch_id: int, summary: DataFrame) -> None:
        """Add a batch's summary to the table, unless the batch is already committed."""
        if self.has(batch_id):
            return
        live_parts = self._live_parts()
        parts_to_compact = self._due_for_merging(live_parts)
        retained_parts = live_parts[len(parts_to_compact) :]
        num_buckets = 1
        if self._layout.key:
            summary = materialize(summary)
            total_bytes = estimated_bytes(summary) + sum(
                map(self._size, parts_to_compact)
            )
            num_buckets = min(
                1 << (total_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS
            )
        if parts_to_compact:
            summary = self._layout.merge(
                summary.unionByName(self._scan(parts_to_compact))
            )
        observation = Observation() if self._layout.is_counted else None
        if observation:
            summary = summary.observe(observation, F.count("*").alias("rows"))

        with self._table.new_version(
            f"{'batch' if retained_parts else 'total'}-{batch_id}"
        ) as path:
            if num_buckets > 1:
                bucketed = summary.withColumn(BUCKET, self._bucket(num_buckets)).hint(
                    "rebalance", BUCKET
                )
                bucketed.write.options(**self._table.options).partitionBy(
                    BUCKET
                ).parquet(path)
            else:
                summary.write.options(**self._table.options).parquet(path)
            parts = [
                Part.at(path, num_buckets, observation and observation.get["rows"]),
                *retained_parts,
            ]
            Manifest(self._layout.schema, parts, layout=self._layout.name).write(
                self._spark, path
            )
        if parts_to_compact:
            # Retain the replaced parts until the next compaction, as readers may still be using them.
            self._table.drop_own_versions(keep=[*parts, *parts_to_compact])

    def parts(self, touching: DataFrame | None = None) -> DataFrame:
        """Return the rows of all live parts without merging them.

        If ``touching`` is given, read only the buckets that could contain its keys.
        """
        live_parts = self._live_parts()
        max_buckets = max((part.buckets for part in live_parts), default=1)
        if touching is None or max_buckets == 1:
            return self._scan(live_parts)
        bucket_ids = [
            row[0]
            for row in touching.select(self._bucket(max_buckets)).distinct().collect()
        ]
        return self._scan(live_parts, bucket_ids)

    def read(self) -> DataFrame:
        """Return the merged aggregate of all committed batches."""
        live_parts = self._live_parts()
        return (
            self._layout.merge(self._scan(live_parts))
            if len(live_parts) > 1
            else self._scan(live_parts)
        )

    def _scan(
        self, parts: Sequence[Part], hashes: Sequence[int] | None = None
    ) -> DataFrame:
        if not parts:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self._spark.createDataFrame([], self._layout.schema).limit(0)
        return union_by_name(
            self._table.scan(part, self._layout.schema, hashes) for part in parts
        )

    def _live_parts(self) -> list[Part]:
        """Return the parts that cover every batch exactly once, newest first with the base last."""
        return self._table.manifest().parts if self._table.latest() else []

    def _due_for_merging(self, live_parts: list[Part]) -> list[Part]:
        if len(live_parts) < MAX_PARTS:
            return []
        *delta_sizes, base_size = map(self._size, live_parts)
        return live_parts if 2 * sum(delta_sizes) >= base_size else live_parts[:-1]

    def _size(self, part: Part) -> int:
        return files.size(self._spark, f"{self._table.path}/{part.folder}")

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._layout.key), F.lit(num_buckets))
