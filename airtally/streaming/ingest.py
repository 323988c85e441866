"""Exactly-once streaming ingestion of feed files."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import literal
from airtally.operators.filters import AllowList
from airtally.schema import string_ddl
from airtally.session import clone_session
from airtally.sources import storage
from airtally.sources.feed_folder import (
    FeedFolder,
    filter_top_level_files,
    folder_options,
    decode_file_name,
)
from airtally.sources.feeds import FeedRules
from airtally.sources.ingest import (
    ROW_COLUMNS,
    make_tracked_marker,
    stage_feeds,
    skipped_files,
)
from airtally.streaming.job import BatchTable, StreamJob, checkpoint_path, file_stream

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_STATUS_SCHEMA = (
    "file_name string, file_status string, file_bytes bigint, data_lines bigint"
)


@dataclass(frozen=True)
class FeedIngest:
    """Ingests tracked-product rows from new files in ``feed_dir`` into a table under ``path``.

    Files must appear atomically, for example by being renamed into the directory. A file that is
    overwritten under the same name is not reprocessed; use
    :class:`~airtally.plans.archive.FeedArchive` for redeliveries.
    """

    spark: SparkSession
    feed_dir: str
    path: str
    allow_list: AllowList
    rules: FeedRules = FeedRules()

    @property
    def _rows(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/rows", string_ddl(*ROW_COLUMNS))

    @property
    def _statuses(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/files", _STATUS_SCHEMA)

    def job(self, files_per_batch: int = FILES_PER_BATCH) -> StreamJob:
        """Build the streaming job that appends to the rows table.

        The stream only discovers new files. They are then read with the batch feed reader, so that
        a large file is split across many tasks.
        """
        session = clone_session(
            self.spark, storage.listing_parallelism_settings(self.spark)
        )
        files_df = (
            file_stream(session, _FILE_SCHEMA, files_per_batch)
            .format("binaryFile")
            .options(ignoreMissingFiles=True, **folder_options(self.rules))
            .load(self.feed_dir)
        )
        new_files_df = filter_top_level_files(files_df, self.feed_dir).select(
            "file_name"
        )
        writer = new_files_df.writeStream.foreachBatch(self._load)
        return StreamJob(session, self.path, writer, self._rows.read)

    def _noted_names(self, batch_id: int) -> DataFrame:
        """Read a batch's file names from the checkpoint source log, including zero-byte files."""
        log_path = f"{checkpoint_path(self.path)}/sources/0/{batch_id}"
        log_path = (
            log_path if storage.exists(self.spark, log_path) else f"{log_path}.compact"
        )
        parent = literal(urlsplit(storage.to_uri(self.spark, self.feed_dir)).path + "/")
        basename = "substring_index(path, '/', -1)"
        return (
            self.spark.read.json(log_path, "path string, batchId bigint")
            .where(
                f"batchId = {batch_id} AND parse_url(path, 'PATH') = concat({parent}, {basename})"
            )
            .selectExpr(f"{decode_file_name(basename)} AS file_name")
        )

    def _load(self, new_files_df: DataFrame, batch_id: int) -> None:
        folder = FeedFolder(self.spark, self.feed_dir, self.rules)
        with storage.temporary_scratch(self.spark):
            batch_feeds = folder.only(self._noted_names(batch_id).union(new_files_df))
            staged = stage_feeds(batch_feeds, make_tracked_marker(self.allow_list))
            self._statuses.append(staged.files, batch_id)
            self._rows.append(staged.rows(), batch_id)

    def skipped(self) -> DataFrame:
        """Return the files that added no rows and the reason, including files since deleted."""
        return skipped_files(self._statuses.read())
