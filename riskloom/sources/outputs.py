"""Versioned output tables that tolerate job interruptions and reruns.

Each write goes to a new numbered subdirectory and is committed once Spark writes its ``_SUCCESS`` marker.
Data is never overwritten or deleted, so a failed write leaves the previous output readable. A write can have a
tag identifying its content, which lets a restarted job detect completed work. Each table assumes a single writer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom.sources import files

_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}
_VERSION_PATTERN = re.compile(r"(\d{8})-(all|part)-(.*)")

# File in a snapshot's directory that points external readers to the current version's subdirectory.
POINTER_FILE = "_CURRENT"

# Compact a keyed table after this many upserts to bound read amplification.
UPSERTS_PER_COMPACTION = 16


class Version(NamedTuple):
    number: int
    whole: bool
    tag: str
    path: str


class _Output:
    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._schema: StructType | None = None

    def latest(self, tag: str = "*") -> Version | None:
        """Return the latest committed version, optionally filtered by ``tag``."""
        return next(self._finished(tag), None)

    def current(self) -> list[Version]:
        """Return the versions that make up the current table, newest first, back to the latest full write."""
        versions = []
        for version in self._finished():
            versions.append(version)
            if version.whole:
                break
        return versions

    def _started(self, tag_pattern: str = "*") -> Iterator[Version]:
        """Yield versions matching ``tag_pattern``, newest first, including uncommitted ones."""
        names = files.glob_names_descending(
            self.spark, f"{self.path}/????????-{{all,part}}-{tag_pattern}"
        )
        for match in filter(None, map(_VERSION_PATTERN.fullmatch, names)):
            yield Version(
                int(match[1]), match[2] == "all", match[3], f"{self.path}/{match[0]}"
            )

    def _finished(self, tag_pattern: str = "*") -> Iterator[Version]:
        return (
            version
            for version in self._started(tag_pattern)
            if files.exists(self.spark, f"{version.path}/_SUCCESS")
        )

    def _next(self, is_full: bool, tag: str) -> Version:
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag may have only letters, digits, dots, dashes and underscores, unlike {tag!r}"
            )
        number = next((version.number for version in self._started()), 0) + 1
        return Version(
            number,
            is_full,
            tag,
            f"{self.path}/{number:08d}-{'all' if is_full else 'part'}-{tag}",
        )

    def _write(
        self, rows: DataFrame, version: Version, partition_by: Sequence[str] = ()
    ) -> Version:
        options = {
            **_FORMAT_OPTIONS.get(self.file_format, {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        rows.write.save(
            version.path,
            self.file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        self._schema = rows.schema
        return version

    def _load(self, *versions: Version | None) -> DataFrame:
        if not any(versions):
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        paths = [version.path for version in versions]
        return self.spark.read.load(
            paths,
            self.file_format,
            self._schema,
            **_FORMAT_OPTIONS.get(self.file_format, {}),
        )


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current version paths if ``path`` is a snapshot or append-only table, otherwise ``[path]``."""
    return [version.path for version in _Output(spark, path).current()] or [path]


class SnapshotTable(_Output):
    """A table fully replaced on each run. Reads use the latest committed version, which ``_CURRENT`` points to."""

    def replace(
        self, rows: DataFrame, tag: str = "rows", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as a new snapshot and return a DataFrame backed by the new files."""
        version = self._write(rows, self._next(True, tag), partition_by)
        files.write_bytes(
            self.spark,
            f"{self.path}/{POINTER_FILE}",
            version.path.rpartition("/")[2].encode(),
        )
        return self._load(version)

    def read(self, tag: str = "*") -> DataFrame:
        """Read the latest committed snapshot, or the latest one with ``tag``."""
        return self._load(self.latest(tag))


class AppendOnlyTable(_Output):
    """An append-only table, read as the union of all committed versions."""

    def append(self, rows: DataFrame, tag: str) -> DataFrame:
        """Append ``rows`` unless ``tag`` is already committed, and return the rows stored under that tag."""
        self._schema = rows.schema
        return self._load(self.latest(tag) or self._write(rows, self._next(False, tag)))

    def read(self, tag_pattern: str = "*") -> DataFrame:
        """Read all committed versions, optionally filtered by ``tag_pattern``."""
        return self._load(*self.versions(tag_pattern))

    def versions(self, tag_pattern: str = "*") -> list[Version]:
        return list(self._finished(tag_pattern))


class KeyedTable(_Output):
    """A merge-on-read table with one row per key, where upserts write only the changed rows. Keys must be non-null.

    Each file is sorted by the key columns, so a filter on the leading key can skip non-matching Parquet pages.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Insert or replace ``rows`` by key, unless ``tag`` is already committed."""
        if self.latest(tag):
            return
        current_versions = self.current()
        version = self._next(
            not current_versions or len(current_versions) > UPSERTS_PER_COMPACTION, tag
        )
        rows = rows.withColumn("version", lit(version.number))
        if current_versions and version.whole:
            rows = self._newest_per_key(self._load(*current_versions).unionByName(rows))
        self._write(rows.sortWithinPartitions(self.keys), version)

    def read(self) -> DataFrame:
        return self.read_with_versions().drop("version")

    def read_with_versions(self) -> DataFrame:
        """Read the table with a ``version`` column identifying the write that last changed each row."""
        current_versions = self.current()
        base_df = self._load(*current_versions[-1:])
        if len(current_versions) == 1:
            return base_df
        updates_df = self._newest_per_key(self._load(*current_versions[:-1]))
        return updates_df.unionByName(
            base_df.join(self._load(*current_versions[:-1]), self.keys, "left_anti")
        )

    def changed_by(self, tag: str) -> DataFrame:
        """Return the rows upserted under ``tag``."""
        version = self.latest(tag)
        return (
            self._load(version).filter(col("version") == version.number).drop("version")
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(desc("version"))
        return (
            rows.withColumn("age", row_number().over(window))
            .filter("age = 1")
            .drop("age")
        )
