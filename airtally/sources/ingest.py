"""Parse feed lines into the 38 conformed columns and track each file's ingestion status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.errors import NoFeedFilesError, NoUsableRowsError
from airtally.functions.delimited import field_values
from airtally.functions.sql import aliased_columns
from airtally.operators.columns import evaluate_once
from airtally.operators.filters import AllowList, mark_tracked
from airtally.schema import CONFORMED_COLUMNS
from airtally.sources import storage
from airtally.sources.feed_folder import FeedFolder
from airtally.sources.feed_table import BODY_TABLE_SCHEMA, FeedTable
from airtally.sources.feeds import FeedRules, FeedSource

log = logging.getLogger(__name__)

ROW_COLUMNS = ("file_name", *CONFORMED_COLUMNS)
_LINE_METADATA_COLUMNS = ("file_bytes", "clashes", "line_number")

SKIP_REASONS = {
    "unreadable": "it could not be read",
    "too_small": "it is too small to hold more than a header",
    "bad_header": "two names in its header stand for the same column",
    "empty": "it has no data lines",
}


def open_feeds(
    spark: SparkSession, path: str, rules: FeedRules = FeedRules()
) -> FeedSource:
    """Return a :class:`FeedTable` if ``path`` ends in ``.parquet``, else a :class:`FeedFolder`."""
    if path.rstrip("/").endswith(".parquet"):
        return FeedTable(spark.read.schema(BODY_TABLE_SCHEMA).parquet(path), rules)
    return FeedFolder(spark, path, rules)


def parse_lines(
    source: FeedSource, columns: Sequence[str] = CONFORMED_COLUMNS
) -> DataFrame:
    """Parse every header and data line into conformed columns using its file's header.

    Columns missing from the header become '', fields missing from a short line become null, and
    unknown columns and extra fields are dropped. ``loadable`` flags data lines from files that
    are large enough and have no duplicate header columns.
    """
    # Missing columns have position 0, so prepend '' as their value.
    values_expr = f"array_prepend({field_values('line')}, '')"
    is_valid_file = f"{source.rules.is_large_enough('file_bytes')} AND NOT clashes"
    return evaluate_once(source.lines(), "cells", values_expr).selectExpr(
        "file_name",
        *_LINE_METADATA_COLUMNS,
        f"line_number > 1 AND {is_valid_file} AS loadable",
        *(
            f"get(cells, get(positions, {CONFORMED_COLUMNS.index(c)})) AS {c}"
            for c in columns
        ),
    )


def filter_loadable_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the conformed columns of parsed lines that count as airings."""
    return parsed_df.where("loadable").drop("loadable", *_LINE_METADATA_COLUMNS)


def files_read(lines: DataFrame, **counts: str) -> DataFrame:
    """Aggregate raw or parsed lines per file into ``file_bytes``, ``data_lines`` and ``counts``.

    If present, the ``lines`` column gives the number of lines that each row represents.
    """
    row_weight = "lines" if "lines" in lines.columns else "1"
    return lines.groupBy("file_name", "file_bytes", "clashes").agg(
        *aliased_columns(
            data_lines=f"sum(IF(line_number > 1, {row_weight}, 0))", **counts
        )
    )


def file_status(source: FeedSource, lines: DataFrame, **counts: str) -> DataFrame:
    """Return the :func:`files_read` metrics and ``file_status`` for every listed file.

    The status is ``ok`` or the first key of ``SKIP_REASONS`` that applies.
    """
    status_expr = f"""
        CASE
            WHEN file_bytes IS NULL THEN 'unreadable'
            WHEN NOT {source.rules.is_large_enough("file_bytes")} THEN 'too_small'
            WHEN clashes THEN 'bad_header'
            WHEN data_lines = 0 THEN 'empty'
            ELSE 'ok'
        END"""
    return (
        source.listing()
        .join(files_read(lines, **counts), "file_name", "full")
        .fillna(0, ["data_lines", *counts])
        .selectExpr(
            "file_name",
            f"{status_expr} AS file_status",
            "file_bytes",
            "data_lines",
            *counts,
        )
    )


def skipped_files(status_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``file_status`` and a readable ``reason`` for each skipped file."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{reason}'" for status, reason in SKIP_REASONS.items()
    )
    return status_df.where("file_status <> 'ok'").selectExpr(
        "file_name", "file_status", f"CASE file_status {when_clauses} END AS reason"
    )


@dataclass(frozen=True)
class StagedFeeds:
    """Results of one pass over feed files, staged in shared storage. See :func:`stage_feeds`."""

    tallies: DataFrame
    """The file and flags of every line. ``lines`` is the number of lines each row represents."""
    files: DataFrame
    """The status of every file, from :func:`file_status`."""
    columns: Sequence[str]

    def rows(self) -> DataFrame:
        """Return ``file_name`` and the feed columns of loadable rows flagged ``kept``."""
        selected_df = self.tallies.where("loadable AND kept")
        exploded_df = selected_df.selectExpr("*", "explode(sequence(1, lines))")
        return exploded_df.select("file_name", *self.columns)


def stage_feeds(
    source: FeedFolder,
    mark_rows: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = CONFORMED_COLUMNS,
    *,
    few_kept: bool = False,
) -> StagedFeeds:
    """Parse each file once, materializing values only for rows that ``mark_rows`` flags ``kept``.

    Other lines retain only their flags. With ``few_kept`` they are aggregated into counts, at the
    cost of shuffling the selected rows. Rows, counts and warnings stay consistent even if a file
    changes later. A file is skipped as unreadable only if a retry confirms a permanent error.
    """

    def materialize_lines(feed_folder: FeedFolder) -> DataFrame:
        marked_df = mark_rows(parse_lines(feed_folder, columns))
        lines_df = marked_df.selectExpr(
            *(
                name
                for name in marked_df.columns
                if name not in (*columns, "line_number")
            ),
            "least(line_number, 2) AS line_number",
            *(f"IF(loadable AND kept, {name}, NULL) AS {name}" for name in columns),
        )
        if few_kept:
            return storage.materialize(
                lines_df.groupBy(*lines_df.columns).agg(
                    *aliased_columns(lines="count(*)")
                ),
                "feeds",
            )
        return storage.materialize(lines_df.selectExpr("*", "1L AS lines"), "feeds")

    staged_df = materialize_lines(source)
    recovered_files = []
    status_df = storage.checkpoint(file_status(source, staged_df))
    failed_df = skipped_files(status_df).where(
        "file_status IN ('unreadable', 'bad_header')"
    )
    for name, status, reason in failed_df.toLocalIterator():
        if status == "bad_header":
            log.warning("Skipped %s: %s", name, reason)
        elif read_error := source.fault(name):
            log.warning("Skipped %s: %s (%s)", name, reason, read_error)
        else:
            recovered_files.append(name)
    if recovered_files:
        staged_df = staged_df.union(materialize_lines(source.strictly(recovered_files)))
        status_df = storage.checkpoint(file_status(source, staged_df))
    return StagedFeeds(staged_df, status_df, columns)


def read_feed_folder(
    spark: SparkSession,
    folder: str,
    mark_rows: Callable[[DataFrame], DataFrame],
    rules: FeedRules = FeedRules(),
    columns: Sequence[str] = CONFORMED_COLUMNS,
    *,
    few_kept: bool = False,
) -> StagedFeeds:
    """Run :func:`stage_feeds` on all feed files in a folder. Raise if none has usable rows."""
    source = FeedFolder(spark, folder, rules, list_zero_byte_files=False)
    staged_feeds = stage_feeds(source, mark_rows, columns, few_kept=few_kept)
    if staged_feeds.files.where("file_status = 'ok'").isEmpty():
        if FeedFolder(spark, folder, rules).listing().isEmpty():
            raise NoFeedFilesError(f"{folder} holds no file named {rules.glob}")
        raise NoUsableRowsError(f"no feed file in {folder} has usable rows")
    return staged_feeds


def make_tracked_marker(allow_list: AllowList) -> Callable[[DataFrame], DataFrame]:
    """Return a ``mark_rows`` transform that flags rows of tracked products as ``kept``."""
    return partial(mark_tracked, allow_list=allow_list, name="kept")


def load_feed_folder(
    spark: SparkSession,
    folder: str,
    allow_list: AllowList,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Load a folder's tracked rows as ``file_name`` and 38 string columns, keeping duplicates."""
    return read_feed_folder(
        spark, folder, make_tracked_marker(allow_list), rules
    ).rows()
