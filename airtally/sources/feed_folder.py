"""Feed source backed by a folder on any file system that Spark supports."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from airtally.errors import NoFeedFilesError
from airtally.functions.calendar import epoch_seconds_to_timestamp
from airtally.functions.sql import exprs, literal, aliased_columns
from airtally.operators.joins import lookup_join
from airtally.sources import storage
from airtally.sources.feeds import (
    BYTE_ORDER_MARK,
    HEADER_COLUMNS,
    WHOLE_FILE_BYTES,
    FeedRules,
    FeedSource,
    with_body_headers,
    split_body_lines,
    number_and_filter_lines,
    with_header_layout,
    strip_carriage_return,
)

# Non-retryable errors caused by the file itself.
_PERMANENT_ERROR_PATTERN = re.compile(
    r"(Checksum|BlockMissing|FileNotFound|AccessControl|AccessDenied)Exception.*"
)
# Hadoop's local file system cannot build the checksum path for a file name containing a colon.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def folder_options(rules: FeedRules) -> dict[str, str | bool]:
    """Return reader options that match feed files and disable partition discovery."""
    return {"pathGlobFilter": rules.glob, "recursiveFileLookup": True}


def decode_file_name(name: str) -> str:
    """Return SQL that decodes a URI-encoded file name."""
    return f"url_decode(replace({name}, '+', '%2B'))"


def filter_top_level_files(scan: DataFrame, folder: str) -> DataFrame:
    """Filter a scan to files directly under ``folder`` and add file and split metadata.

    Spark pushes filters on ``file_name`` and ``file_bytes`` down to the file listing.
    """
    parent_uri = literal(storage.to_uri(scan.sparkSession, folder) + "/")
    return scan.where(
        f"_metadata.file_path = concat({parent_uri}, _metadata.file_name)"
    ).withColumns(
        exprs(
            file_name=decode_file_name("_metadata.file_name"),
            file_bytes="_metadata.file_size",
            split_start="_metadata.file_block_start",
        )
    )


@dataclass(frozen=True)
class FeedFolder(FeedSource):
    """Feed source for the files directly under a folder. Subfolders are not listed.

    Files up to ``whole_file_bytes`` are read whole, so the header is attached to each line
    without a shuffle. Larger files are read in parallel splits. With ``skip_unreadable``, a file
    that cannot be read completely yields no lines; otherwise it fails the job.
    Use :meth:`fault` to check whether the read error is permanent.
    """

    spark: SparkSession
    path: str
    rules: FeedRules = FeedRules()
    whole_file_bytes: int = WHOLE_FILE_BYTES
    skip_unreadable: bool = True
    list_zero_byte_files: bool = True
    chosen: DataFrame | None = None

    def listing(self) -> DataFrame:
        listing_df = self._files.selectExpr(
            "file_name",
            "file_bytes AS size_bytes",
            "unix_seconds(modificationTime) AS modified",
        )
        if self.list_zero_byte_files:
            listing_df = listing_df.unionByName(self._zero_byte_files)
        modified_at = f"{epoch_seconds_to_timestamp('modified')} AS modified_at"
        return listing_df.selectExpr("file_name", "size_bytes", modified_at)

    def headers(self) -> DataFrame:
        headers_df = with_body_headers(self._small_bodies()).select(*HEADER_COLUMNS)
        if self._large_file_lines is None:
            return headers_df
        first_lines_df = self._large_file_lines.where("line_number = 1")
        return headers_df.unionByName(first_lines_df.select(*HEADER_COLUMNS))

    def lines(self) -> DataFrame:
        lines_df = split_body_lines(self._small_bodies())
        if self._large_file_lines is None:
            return lines_df
        return lines_df.unionByName(self._large_file_lines)

    def only(self, files: DataFrame, modified_since: str | None = None) -> FeedFolder:
        """Restrict the source to any number of ``files``, loaded by name so no others are read."""
        names_df = files.select("file_name").distinct()
        if self.chosen is not None:
            names_df = names_df.join(self.chosen, "file_name", "semi")
        return replace(self, chosen=storage.checkpoint(names_df))

    def strictly(self, file_names: list[str]) -> FeedFolder:
        """Restrict the source to these files. Read errors fail the task so Spark retries it."""
        names_df = self.spark.createDataFrame(pa.table({"file_name": file_names}))
        return replace(self, chosen=names_df, skip_unreadable=False)

    def fault(self, name: str) -> str | None:
        """Return why a file is unreadable, or None if readable. Possibly transient errors raise."""
        try:
            line_count = self.strictly([name])._scan("text", lineSep="\n").count()
        except (Py4JJavaError, PySparkException) as error:
            if permanent_error := _PERMANENT_ERROR_PATTERN.search(str(error)):
                return permanent_error[0]
            raise
        return None if line_count else "it is gone"

    def _listed(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            raise NoFeedFilesError(f"there is no folder {self.path}")
        return storage.list_child_names_df(self.spark, self.path)

    @cached_property
    def _names(self) -> DataFrame:
        names_df = self._listed() if self.chosen is None else self.chosen
        return names_df.where(self.rules.is_feed_name("file_name"))

    def _load(
        self, names_df: DataFrame, file_format: str, options: dict[str, str]
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).options(
            ignoreCorruptFiles=self.skip_unreadable,
            ignoreMissingFiles=self.skip_unreadable,
            **folder_options(self.rules) | options,
        )
        try:
            scan = storage.load_files_by_name(reader, self.path, names_df)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            existing_names_df = names_df.join(self._listed(), "file_name", "semi")
            scan = storage.load_files_by_name(reader, self.path, existing_names_df)
        return filter_top_level_files(scan, self.path)

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        has_colon = "contains(file_name, ':')"
        scan = self._load(self._names.where(f"NOT {has_colon}"), file_format, options)
        if (colon_names_df := self._names.where(has_colon)).isEmpty():
            return scan
        return scan.union(
            self._load(colon_names_df, file_format, options | _WITHOUT_CHECKSUM_FILES)
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self._scan("binaryFile")

    def _small_bodies(self) -> DataFrame:
        small_files_df = self._files.where(f"file_bytes <= {self.whole_file_bytes}")
        body_expr = "make_valid_utf8(string(content)) AS body"
        bodies_df = small_files_df.selectExpr("file_name", "file_bytes", body_expr)
        if not self.list_zero_byte_files:
            return bodies_df
        empty_files_df = self._zero_byte_files.selectExpr(
            "file_name", "0L AS file_bytes", "'' AS body"
        )
        return bodies_df.unionByName(empty_files_df)

    @cached_property
    def _zero_byte_files(self) -> DataFrame:
        """Zero-byte files, which Spark lists but never scans. Needed to detect emptied files."""
        unscanned_df = self._names.join(self._files, "file_name", "anti")
        empty_files = [
            {"file_name": name, "modified": metadata.modified_seconds}
            for (name,) in unscanned_df.collect()
            if (
                metadata := storage.get_file_metadata(self.spark, f"{self.path}/{name}")
            )
            and metadata.size == 0
        ]
        schema = pa.schema({"file_name": pa.string(), "modified": pa.int64()})
        empty_files_df = self.spark.createDataFrame(
            pa.Table.from_pylist(empty_files, schema)
        )
        return empty_files_df.withColumns(exprs(size_bytes="0L"))

    @cached_property
    def _large_file_lines(self) -> DataFrame | None:
        """Lines of the files that are read in splits, or None if there are no such files.

        Only a file's first split contains its header, and a split's line offset is unknown at
        scan time. A small index with one row per split supplies both. The lines are materialized
        first because split boundaries may change between scans if the cluster is resized.
        """
        is_large = f"file_bytes > {self.whole_file_bytes}"
        if self._files.where(is_large).isEmpty():
            return None
        scan = self._scan("text", lineSep="\n").where(is_large)
        numbered_df = scan.selectExpr(
            "file_name",
            "file_bytes",
            "split_start",
            "monotonically_increasing_id() AS scan_id",
            "octet_length(value) + 1 AS line_bytes",
            "make_valid_utf8(value) AS line",
        )
        lines_df = storage.materialize(numbered_df, "feed-lines")
        splits_df = storage.materialize(
            _build_split_index(lines_df), "feed-splits"
        ).drop("file_bytes")
        joined_df = lookup_join(
            lines_df, splits_df, ["file_name", "split_start"], "inner"
        )
        return number_and_filter_lines(joined_df, "scan_id + line_offset")


def _build_split_index(lines: DataFrame) -> DataFrame:
    """Return the header layout and ID-to-line-number offset for each split of fully read files."""
    file_window = "PARTITION BY file_name"
    splits_df = (
        lines.withColumns(exprs(line="IF(split_start = 0, line, NULL)"))
        .groupBy("file_name", "file_bytes", "split_start")
        .agg(
            *aliased_columns(
                last_id="max(scan_id)",
                split_lines="count(*)",
                split_bytes="sum(line_bytes)",
                first_line="min_by(line, scan_id)",
            )
        )
        .withColumns(
            exprs(
                line_offset=f"sum(split_lines) OVER ({file_window} ORDER BY split_start) - last_id",
                header=f"max({strip_carriage_return('first_line')}) OVER ({file_window})",
                bytes_read=f"sum(split_bytes) OVER ({file_window})",
            )
        )
        .where(f"bytes_read + {len(BYTE_ORDER_MARK.encode())} >= file_bytes")
    )
    return with_header_layout(splits_df).select(
        *HEADER_COLUMNS, "split_start", "line_offset"
    )
