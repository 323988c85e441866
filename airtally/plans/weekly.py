"""Weekly jobs that build the station report CSV from feeds and lookup tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.filters import AllowList, filter_reportable
from airtally.periods import DateRange
from airtally.plans.accounting import count_stages, mark_stages, stage_counts
from airtally.plans.archive import FeedArchive
from airtally.plans.report import REPORT_INPUTS, station_report
from airtally.sources.feeds import FeedRules
from airtally.sources.ingest import open_feeds, read_feed_folder
from airtally.sources.lookups import Lookups
from airtally.sources.reports import CsvStyle, report_name, write_report_csv
from airtally.sources.storage import temporary_scratch

log = logging.getLogger(__name__)


def _publish(
    report: DataFrame, period: DateRange, output: str | None, style: CsvStyle
) -> str:
    """Write the report, overwriting any previous output. The default name comes from the period."""
    output = output or report_name(period)
    write_report_csv(report, output, style)
    log.info("Wrote the report for %s to %s to %s", period.start, period.end, output)
    return output


def _log_counts(counts: DataFrame) -> None:
    for row in counts.toLocalIterator():
        log.info("%s: %d rows", row.file_name or f"Stage {row.stage}", row.row_count)


def run_weekly_report(
    spark: SparkSession,
    start: date,
    end: date,
    feed_dir: str,
    lookups: Lookups,
    allow_list: AllowList,
    output: str | None = None,
    *,
    style: CsvStyle = CsvStyle(),
    rules: FeedRules = FeedRules(),
) -> str:
    """Write the report from all feed files in ``feed_dir``, regardless of age, and return its path.

    The files are read once; only the period's promos and the row counts are materialized. Counts
    per file and per stage are logged at INFO level.
    """
    period = DateRange(start, end)
    mark_fn = partial(mark_stages, allow_list=allow_list, period=period)
    with temporary_scratch(spark):
        feeds = read_feed_folder(
            spark, feed_dir, mark_fn, rules, REPORT_INPUTS, few_kept=True
        )
        output = _publish(station_report(feeds.rows(), lookups), period, output, style)
        if log.isEnabledFor(logging.INFO):
            _log_counts(count_stages(feeds.tallies.where("loadable"), lookups.roster))
    return output


def run_refresh_and_report(
    spark: SparkSession,
    start: date,
    end: date,
    vendor_dir: str | None,
    archive_dir: str,
    lookups: Lookups,
    allow_list: AllowList,
    output: str | None = None,
    *,
    refresh: bool = True,
    style: CsvStyle = CsvStyle(),
    rules: FeedRules = FeedRules(),
) -> str:
    """Merge the vendor's latest batch into the archive, then write the report from the archive.

    The merge is idempotent and is committed before the report starts, so the job can safely be
    retried after a failure at any point. Returns the report's path.
    """
    period = DateRange(start, end)
    archive = FeedArchive(spark, archive_dir)
    if refresh:
        if vendor_dir is None:
            raise ValueError("a refresh needs the vendor's folder")
        archive.merge(open_feeds(spark, vendor_dir, rules))
    promos = filter_reportable(archive.rows(period), allow_list, period)
    output = _publish(station_report(promos, lookups), period, output, style)
    if log.isEnabledFor(logging.INFO):
        _log_counts(stage_counts(archive.rows(), allow_list, lookups.roster, period))
    return output
