"""Incremental feed refresh: determine which vendor files to fetch and update the archive listing.

The *archive listing* has one row per ingested file: ``file_name``, ``size_bytes``, ``received_at``,
its ``data_lines`` count, a ``kept`` flag and its ``delivery`` number. Near-empty files are excluded
rather than deleted: they stay in the listing to avoid being fetched repeatedly, but their rows are
ignored.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.calendar import epoch_seconds_to_timestamp, week_start
from airtally.functions.parsing import EPOCH, parse_date
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.joins import fits_broadcast, size_aware_join
from airtally.operators.spots import SPOT_KEY
from airtally.schema import CONFORMED_COLUMNS
from airtally.session import changed_settings
from airtally.sources import storage
from airtally.sources.feeds import FeedRules, FeedSource
from airtally.sources.ingest import files_read, filter_loadable_rows, parse_lines
from airtally.sources.sinks import write_table

log = logging.getLogger(__name__)

LISTING_SCHEMA = (
    "file_name string, outcome string, size_bytes bigint, received_at timestamp_ntz, "
    "data_lines bigint, delivery int, kept boolean"
)
FIRST_DELIVERY = 0
# Limit concurrent writers per task, as each open Parquet file has its own buffers and dictionaries.
MAX_OPEN_WEEKS = 16


@dataclass(frozen=True)
class RefreshCounts:
    """File counts for a refresh: offered, fetched, skipped, failed and excluded as near-empty."""

    offered: int
    fetched: int
    skipped: int
    failed: int
    set_aside: int


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh.

    ``outcomes`` has one row per vendor or archived file, with the archive listing columns (null if
    the file is not archived) and an ``outcome``: added, replaced, failed, unchanged, old (listed by
    the vendor, but older than the latest batch) or held_only (only in the archive). ``rows``
    contains the fetched files' rows, if requested.
    """

    outcomes: DataFrame
    counts: RefreshCounts
    rows: DataFrame | None


def mark_latest_batch(listing: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Add ``in_latest_batch``, using a cutoff relative to the newest file, not the current time.

    A missing modification time defaults to the Unix epoch.
    """
    modified_at = f"coalesce(modified_at, {EPOCH})"
    cutoff = listing.selectExpr(
        f"max({modified_at}) - INTERVAL {rules.batch_seconds} SECONDS"
    )
    return listing.withColumn("in_latest_batch", expr(modified_at) >= cutoff.scalar())


def find_changed_files(offered: DataFrame, archived: DataFrame) -> DataFrame:
    """Return new or resized vendor files. Edits that leave the size unchanged are not detected."""
    return offered.fillna(0, ["size_bytes"]).join(
        archived, ["file_name", "size_bytes"], "anti"
    )


def build_initial_listing(held_files: DataFrame, airings: DataFrame) -> DataFrame:
    """Build the archive listing for files loaded before the first refresh."""
    line_counts = airings.groupBy("file_name").agg(
        *aliased_columns(data_lines="count(*)")
    )
    return held_files.join(line_counts, "file_name", "left").selectExpr(
        "file_name",
        "size_bytes",
        "received_at",
        "coalesce(data_lines, 0) AS data_lines",
        f"{FIRST_DELIVERY} AS delivery",
        "true AS kept",
    )


def _compute_file_outcomes(
    offered: DataFrame,
    archived: DataFrame,
    fetched: DataFrame,
    delivery: int,
    rules: FeedRules,
) -> DataFrame:
    offered = offered.selectExpr(
        "file_name", "in_latest_batch", "coalesce(size_bytes, 0) AS offered_bytes"
    )
    fetched = fetched.selectExpr(
        "file_name",
        "true AS arrived",
        "file_bytes AS fetched_bytes",
        "data_lines AS fetched_lines",
    )
    outcome_expr = """
        CASE
            WHEN arrived THEN IF(size_bytes IS NULL, 'added', 'replaced')
            WHEN in_latest_batch THEN IF(size_bytes = offered_bytes, 'unchanged', 'failed')
            WHEN NOT in_latest_batch THEN 'old'
            ELSE 'held_only'
        END"""
    now = epoch_seconds_to_timestamp("unix_seconds(current_timestamp())")
    is_near_empty = rules.is_near_empty("size_bytes", "data_lines")
    return (
        offered.join(fetched, "file_name", "left")
        .join(archived.drop("outcome"), "file_name", "full")
        .selectExpr(
            "file_name",
            f"{outcome_expr} AS outcome",
            "IF(arrived, fetched_bytes, size_bytes) AS size_bytes",
            f"IF(arrived, {now}, received_at) AS received_at",
            "IF(arrived, fetched_lines, data_lines) AS data_lines",
            f"IF(arrived, {delivery}, delivery) AS delivery",
        )
        .withColumns(exprs(kept=f"coalesce(NOT {is_near_empty}, false)"))
    )


def _report(outcomes: DataFrame, rules: FeedRules) -> RefreshCounts:
    totals = outcomes.agg(
        *aliased_columns(
            offered="count_if(outcome <> 'held_only')",
            fetched="count_if(outcome IN ('added', 'replaced'))",
            skipped="count_if(outcome = 'unchanged')",
            failed="count_if(outcome = 'failed')",
            set_aside="count_if(size_bytes IS NOT NULL AND NOT kept)",
        )
    )
    counts = RefreshCounts(**totals.first().asDict())
    if not counts.offered:
        log.warning("The vendor has no file named %s", rules.glob)
    if counts.failed:
        for failed_file in outcomes.where("outcome = 'failed'").toLocalIterator():
            log.error(
                "%s did not arrive; what was held of it stays", failed_file.file_name
            )
    log.info(
        "Files fetched: %d, up to date: %d, failed: %d, set aside: %d",
        *(counts.fetched, counts.skipped, counts.failed, counts.set_aside),
    )
    return counts


def write_by_week(rows: DataFrame, path: str) -> DataFrame:
    """Write raw feed rows partitioned by ``week_start``, so that reports can prune other weeks.

    Concurrent output writers avoid the per-task sort that Spark would otherwise run before writing.
    A task only falls back to sorting its remaining rows after reaching :data:`MAX_OPEN_WEEKS`
    distinct weeks.
    """
    with_day = rows.withColumns(exprs(day=parse_date("air_date")))
    with_week = with_day.withColumns(exprs(week_start=week_start("day"))).drop("day")
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_WEEKS)}
    with changed_settings(rows.sparkSession, writer_conf):
        return write_table(with_week, path, ["week_start"]).drop("week_start")


def refresh_feeds(
    vendor: FeedSource,
    archived: DataFrame,
    listing_path: str,
    rows_path: str | None = None,
    delivery: int = FIRST_DELIVERY + 1,
    columns: Sequence[str] = CONFORMED_COLUMNS,
) -> RefreshResult:
    """Fetch new and resized files from the vendor's latest batch and write the updated listing.

    If ``rows_path`` is given, the files' ``columns`` are parsed and written there with
    :func:`write_by_week`; otherwise only file statistics are collected. Failed fetches are logged,
    counted and retried on the next refresh.
    """
    offered, stats = storage.materialize_and_measure(
        mark_latest_batch(vendor.listing(), vendor.rules),
        "offered",
        since="string(min(IF(in_latest_batch, modified_at, NULL)))",
        undated="count_if(in_latest_batch AND modified_at IS NULL)",
    )
    changed = find_changed_files(offered.where("in_latest_batch"), archived)
    to_fetch = vendor.only(
        changed, modified_since=None if stats["undated"] else stats["since"]
    )
    if rows_path is None:
        lines, rows = to_fetch.lines(), None
    else:
        lines = write_by_week(parse_lines(to_fetch, columns), rows_path)
        rows = filter_loadable_rows(lines)
    outcomes = _compute_file_outcomes(
        offered, archived, files_read(lines), delivery, vendor.rules
    )
    outcomes = write_table(outcomes, listing_path)
    return RefreshResult(outcomes, _report(outcomes, vendor.rules), rows)


def filter_current_rows(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Drop rows whose ``delivery`` is superseded or whose file is excluded in the archive listing.

    Only refetched and excluded files are joined, so the small side of the join scales with the
    number of changes rather than the archive size. Rows from unlisted files are retained.
    """
    changed = listing.where(
        f"delivery > {FIRST_DELIVERY} OR (delivery IS NOT NULL AND NOT kept)"
    )
    file_statuses = changed.selectExpr(
        "file_name", "delivery AS listed_delivery", "kept"
    )
    if not fits_broadcast(file_statuses):
        # The size estimate covers the whole listing. Materialize to get the filtered size instead.
        file_statuses = storage.materialize(file_statuses, "verdicts")
    return size_aware_join(
        rows,
        file_statuses,
        "file_name",
        "anti",
        condition="delivery <> listed_delivery OR NOT kept",
        salt_by=[column for column in SPOT_KEY if column in rows.columns],
    ).drop("delivery")


def preview_merge(
    airings: DataFrame,
    held_files: DataFrame,
    vendor: FeedSource,
    columns: Sequence[str],
) -> DataFrame:
    """Preview the feed ``columns`` after a refresh, without copying or modifying existing rows."""
    tmp_dir = storage.new_scratch_dir(airings.sparkSession, "refresh-preview")
    listing = build_initial_listing(held_files, airings)
    delivery = FIRST_DELIVERY + 1
    result = refresh_feeds(
        vendor, listing, f"{tmp_dir}/listing", f"{tmp_dir}/rows", delivery, columns
    )
    rows = airings.selectExpr(
        "file_name", *columns, f"{FIRST_DELIVERY} AS delivery"
    ).unionByName(result.rows.selectExpr("*", f"{delivery} AS delivery"))
    return filter_current_rows(rows, result.outcomes)
