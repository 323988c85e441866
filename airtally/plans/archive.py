"""The airings archive, into which vendor deliveries are merged.

    <path>/BASE                 pointer to the base table of initially loaded rows, if any
    <path>/rows/delivery=N/     one delivery's parsed files, partitioned by week and written once
    <path>/listing/version-N/   maps each file to the delivery that contains its current rows

A merge writes only the fetched files and a new listing; existing rows are never rewritten. Changes
become visible to readers only when the listing is committed, so files are replaced atomically and
an interrupted merge can safely be retried.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import exprs
from airtally.operators.columns import conform_schema
from airtally.operators.filters import prune_week_partitions
from airtally.periods import DateRange
from airtally.plans.refresh import (
    FIRST_DELIVERY,
    LISTING_SCHEMA,
    RefreshCounts,
    build_initial_listing,
    filter_current_rows,
    refresh_feeds,
    write_by_week,
)
from airtally.schema import string_ddl
from airtally.sources import storage
from airtally.sources.feeds import FeedSource
from airtally.sources.ingest import ROW_COLUMNS
from airtally.sources.versions import VersionedTable

_STORED_SCHEMA = (
    f"{string_ddl(*ROW_COLUMNS)}, loadable boolean, delivery int, week_start date"
)


@dataclass(frozen=True)
class FeedArchive:
    """Archived feed rows and their file listing, stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def create(
        cls, airings: DataFrame, held_files: DataFrame, path: str
    ) -> FeedArchive:
        """Create an archive from a copy of existing rows. To start empty, just call ``merge``.

        Passing another archive's rows and kept files creates a compacted copy without stale rows.
        """
        archive = cls._new(airings.sparkSession, path)
        columns = [name for name in ROW_COLUMNS if name in airings.columns]
        write_by_week(airings.selectExpr(*columns), f"{path}/base")
        return archive._start_from(f"{path}/base", held_files)

    @classmethod
    def adopt(cls, airings_path: str, held_files: DataFrame, path: str) -> FeedArchive:
        """Create an archive backed by a Parquet airings table, without copying or modifying it."""
        return cls._new(held_files.sparkSession, path)._start_from(
            airings_path, held_files
        )

    @classmethod
    def _new(cls, spark: SparkSession, path: str) -> FeedArchive:
        archive = cls(spark, path)
        if archive.exists():
            raise FileExistsError(f"{path} already holds an archive")
        return archive

    def _start_from(self, base_path: str, held_files: DataFrame) -> FeedArchive:
        storage.write_note(
            self.spark, self._base_note, storage.qualify_path(self.spark, base_path)
        )
        airings = self.spark.read.schema(string_ddl("file_name")).parquet(base_path)
        self._listings.publish(build_initial_listing(held_files, airings))
        return self

    @property
    def _base_note(self) -> str:
        return f"{self.path}/BASE"

    @property
    def _listings(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/listing", LISTING_SCHEMA)

    def exists(self) -> bool:
        """Return whether the archive has a committed version."""
        return self._listings.exists()

    def listing(self) -> DataFrame:
        """Return the archive listing, with each file's ``outcome`` from the last merge."""
        return self._listings.read().where("size_bytes IS NOT NULL")

    def rows(self, period: DateRange | None = None) -> DataFrame:
        """Return the current rows for all products: ``file_name`` and the 38 conformed columns.

        Fully superseded deliveries are not read. If ``period`` is given, weeks outside it are
        pruned wherever the data is partitioned by week.
        """
        listing = self._listings.read(self._listings.current())
        dfs = [self.spark.createDataFrame([], _STORED_SCHEMA).limit(0)]
        if storage.exists(self.spark, self._base_note):
            base = self.spark.read.parquet(
                storage.read_marker(self.spark, self._base_note)
            )
            dfs.append(base.withColumns(exprs(delivery=str(FIRST_DELIVERY))))
        live = (
            listing.where(f"kept AND delivery > {FIRST_DELIVERY}")
            .select("delivery")
            .distinct()
        )
        if paths := [
            f"{self.path}/rows/delivery={delivery}" for (delivery,) in live.collect()
        ]:
            reader = self.spark.read.schema(_STORED_SCHEMA).option(
                "basePath", f"{self.path}/rows"
            )
            dfs.append(reader.parquet(*paths).where("loadable"))
        columns = (*ROW_COLUMNS, "delivery")
        dfs = [conform_schema(prune_week_partitions(df, period), columns) for df in dfs]
        return filter_current_rows(reduce(DataFrame.union, dfs), listing)

    def merge(self, vendor: FeedSource) -> RefreshCounts:
        """Fetch new and resized vendor files, replacing all rows with the same file name."""
        listing = self.listing()
        with storage.temporary_scratch(
            self.spark
        ), self._listings.next_version() as version:
            rows_path = f"{self.path}/rows/delivery={version.number}"
            return refresh_feeds(
                vendor, listing, version.path, rows_path, version.number
            ).counts
