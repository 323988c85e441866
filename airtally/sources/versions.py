"""Atomic table overwrites on plain files, using versioned directories.

A writer populates a new numbered directory and then adds a commit marker. Readers use the latest
committed version, so they never see a partial write, and a job may read the table it is
overwriting. Assumes a single writer. Cleanup of old versions is left to storage retention policies.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airtally.errors import NothingPublishedError
from airtally.sources import storage

_PREFIX = "version-"
_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A version number and its directory."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered versions of arbitrary content under ``path``."""

    spark: SparkSession
    path: str

    def _version(self, number: int) -> Version:
        return Version(number, f"{self.path}/{_PREFIX}{number:06d}")

    def _numbers(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.path)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def committed(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in map(self._version, sorted(self._numbers(), reverse=True)):
            if storage.exists(self.spark, f"{version.path}/{_MARKER}"):
                yield version

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return next(self.committed(), None) is not None

    def current(self) -> Version:
        """Return the latest committed version."""
        version = next(self.committed(), None)
        if version is None:
            raise NothingPublishedError(f"{self.path} has no committed version")
        return version

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block succeeds."""
        version = self._version(max(self._numbers(), default=0) + 1)
        yield version
        storage.write_note(self.spark, f"{version.path}/{_MARKER}")


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A versioned Parquet table with an explicit schema."""

    schema: str

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. The table is empty until the first commit."""
        version = version or next(self.committed(), None)
        if version is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(version.path)

    def publish(self, df: DataFrame) -> None:
        """Overwrite the table by committing a new version."""
        with self.next_version() as version:
            df.write.parquet(version.path)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace the rows that match ``updates_df`` on ``keys`` and insert the unmatched updates.

        This is idempotent. It rewrites the whole table, so it is best suited to aggregate tables.
        """
        if self.exists():
            combined_df = updates_df.selectExpr("*", "0 AS age").unionByName(
                self.read().selectExpr("*", "1 AS age")
            )
            is_newest = (
                f"age = min(age) OVER (PARTITION BY {', '.join(keys)}) AS is_newest"
            )
            updates_df = (
                combined_df.selectExpr("*", is_newest)
                .where("is_newest")
                .drop("age", "is_newest")
            )
        self.publish(updates_df)
