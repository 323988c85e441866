"""Feed source backed by a table with one row per file."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, literal
from airtally.operators.joins import filter_by_membership_with_bloom
from airtally.sources.feeds import (
    HEADER_COLUMNS,
    WHOLE_FILE_BYTES,
    FeedRules,
    FeedSource,
    with_body_headers,
    split_body_lines,
)

BODY_TABLE_SCHEMA = (
    "file_name string, size_bytes bigint, modified_at timestamp_ntz, body string"
)


@dataclass(frozen=True)
class FeedTable(FeedSource):
    """Feed source for rows matching ``BODY_TABLE_SCHEMA``. Non-feed file names are ignored.

    If a body exceeds ``whole_file_bytes``, its lines are repartitioned across tasks before
    parsing, regardless of its listed size.
    """

    files: DataFrame
    rules: FeedRules = FeedRules()
    whole_file_bytes: int = WHOLE_FILE_BYTES
    chosen: tuple[DataFrame, ...] = ()

    def _feed_files(self) -> DataFrame:
        feed_files_df = self.files.where(self.rules.is_feed_name("file_name"))
        return feed_files_df.withColumns(exprs(file_bytes="bigint(octet_length(body))"))

    def bodies(self) -> DataFrame:
        """Return the feed file rows with ``file_bytes``, the UTF-8 size of each body."""
        bodies_df = self._feed_files()
        for names_df in self.chosen:
            bodies_df = filter_by_membership_with_bloom(
                bodies_df, "file_name", names_df
            )
        return bodies_df

    def listing(self) -> DataFrame:
        return self.bodies().select("file_name", "size_bytes", "modified_at")

    def headers(self) -> DataFrame:
        return with_body_headers(self.bodies()).select(*HEADER_COLUMNS)

    def lines(self) -> DataFrame:
        bodies_df = self.bodies()
        is_large = f"file_bytes > {self.whole_file_bytes}"
        if self._feed_files().where(is_large).isEmpty():
            return split_body_lines(bodies_df)
        small_file_lines_df = split_body_lines(bodies_df.where(f"NOT {is_large}"))
        return small_file_lines_df.unionByName(
            split_body_lines(bodies_df.where(is_large), spread=True)
        )

    def only(self, files: DataFrame, modified_since: str | None = None) -> FeedTable:
        recent_df = self.files
        if modified_since is not None:
            recent_df = recent_df.where(
                f"modified_at >= TIMESTAMP_NTZ {literal(modified_since)}"
            )
        return replace(self, files=recent_df, chosen=(*self.chosen, files))
