"""Versioned tables with atomic commits.

Every write goes to a new numbered directory and ends by creating a commit marker in it. Readers
only see committed versions, so an interrupted job leaves the previous version current, and
nothing has to be overwritten or renamed. A table supports only one writer at a time.

An incremental version has a manifest, which lists the parts that make up the full table and
specifies how to combine them.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.layout import union_by_name
from reelkin.storage import files
from reelkin.storage.layouts import LAYOUTS

MARKER, MANIFEST = "_COMMITTED", "_MANIFEST"
# Partition column that splits a large part into hash buckets.
BUCKET = "bucket"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)(?:-(?P<label>[\w.-]+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write of a table. The label identifies its source, such as an input batch."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class Part:
    """A version's directory, its bucket count, and its partitions superseded by later parts.

    ``rows`` is the row count, if it was recorded at write time.
    """

    folder: str
    buckets: int = 1
    replaced: Sequence[str] = ()
    rows: int | None = None

    @classmethod
    def at(
        cls, path: str, num_buckets: int = 1, row_count: int | None = None
    ) -> "Part":
        """Create a part from a version's path."""
        return cls(path.rpartition("/")[2], num_buckets, rows=row_count)


@dataclass(frozen=True)
class Manifest:
    """The active parts, newest first. They are merged by ``layout`` or have a partition column."""

    schema: str
    parts: list[Part]
    layout: str | None = None
    partition_column: str | None = None

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the manifest to an uncommitted version's directory."""
        files.create(spark, f"{path}/{MANIFEST}", json.dumps(asdict(self)))


class VersionedTable:
    """A table stored as a directory of versions, where the latest committed version is current.

    Its files are written with the given Parquet ``options``.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = options or {}
        self._written: set[str] = set()

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self._attempts():
            if files.exists(self.spark, f"{version.path}/{MARKER}"):
                yield version

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return version.path

    def read(self) -> DataFrame:
        """Read the current snapshot of the table, combining all of its parts."""
        manifest = self.manifest()
        if manifest is None:
            return self.spark.read.parquet(self.current_path())

        def read_active_rows(part: Part) -> DataFrame:
            df = self.scan(part, manifest.schema)
            partition_column = manifest.partition_column
            if not part.replaced:
                return df
            return df.where(
                F.isnull(partition_column)
                | ~F.col(partition_column).isin(*part.replaced)
            )

        df = union_by_name(map(read_active_rows, manifest.parts))
        if manifest.layout is None or len(manifest.parts) == 1:
            return df
        if manifest.layout not in LAYOUTS:
            raise ValueError(
                f"{self.path} has parts in the unknown layout {manifest.layout!r}"
            )
        return LAYOUTS[manifest.layout].merge(df)

    def manifest(self) -> Manifest | None:
        """Return the latest committed version's manifest, or None for a self-contained version."""
        path = f"{self.current_path()}/{MANIFEST}"
        if not files.exists(self.spark, path):
            return None
        fields = json.loads(files.read_text(self.spark, path))
        return Manifest(
            **fields | {"parts": [Part(**part) for part in fields["parts"]]}
        )

    def scan(
        self, part: Part, schema: str, key_hashes: Iterable[int] | None = None
    ) -> DataFrame:
        """Read one part, pruning to the buckets that match ``key_hashes`` if given."""
        path = f"{self.path}/{part.folder}"
        if part.buckets == 1:
            return self.spark.read.schema(schema).parquet(path)
        df = self.spark.read.schema(f"{schema}, {BUCKET} int").parquet(path)
        if key_hashes is not None:
            df = df.where(
                F.col(BUCKET).isin({key_hash % part.buckets for key_hash in key_hashes})
            )
        return df.drop(BUCKET)

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[str]:
        """Yield a new version's path, and commit it if the block exits without an error."""
        number = max((version.number for version in self._attempts()), default=0) + 1
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}"
            )
        path = f"{self.path}/{name}"
        yield path
        files.create(self.spark, f"{path}/{MARKER}")
        self._written.add(path)

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table with ``df`` and return a DataFrame backed by the written files."""
        with self.new_version(label) as path:
            df.write.options(**self.options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def load_or_compute(
        self, compute: Callable[[], DataFrame], refresh: bool = False
    ) -> tuple[DataFrame, bool]:
        """Return ``(df, reused)``, calling ``compute`` only on refresh or for a missing table."""
        if not refresh and self.latest():
            return self.read(), True
        return self.publish(compute()), False

    def publish_partitions(
        self, df: DataFrame, partition_column: str, only: str | None = None
    ) -> None:
        """Write ``df`` partitioned by a string column.

        Replaces the whole table, or just the partition named by ``only`` if given.
        """
        previous_parts = self.manifest().parts if only and self.latest() else []
        updated_parts = [
            replace(part, replaced=sorted({*part.replaced, only}))
            for part in previous_parts
        ]
        with self.new_version(only or "") as path:
            df.write.options(**self.options).partitionBy(partition_column).parquet(path)
            parts = [
                Part.at(path),
                *(p for p in updated_parts if p.folder.partition("-")[2] != only),
            ]
            Manifest(
                df.schema.toNullable().toDDL(), parts, None, partition_column
            ).write(self.spark, path)

    def drop_own_versions(self, keep: Iterable[Part]) -> None:
        """Delete versions written by this instance, except ``keep``. Other runs are unaffected."""
        for path in self._written - {f"{self.path}/{part.folder}" for part in keep}:
            file_system, hadoop_path = files.get_fs_and_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._written.remove(path)

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_dir(self.spark, self.path)
        )
        versions = [
            Version(
                int(match["number"]), match["label"] or "", f"{self.path}/{match[0]}"
            )
            for match in matches
            if match
        ]
        return sorted(versions, reverse=True)
