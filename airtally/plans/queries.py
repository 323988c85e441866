"""Entry points for running the report and related jobs against a data directory.

Queries that write data accept an optional ``output`` path and default to shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import exprs, literal
from airtally.operators.filters import mark_tracked, filter_reportable
from airtally.operators.spots import SPOT_KEY
from airtally.periods import LAST_WEEK, REPORT_WEEK, SEASON, DateRange
from airtally.plans import accounting, report
from airtally.plans.archive import FeedArchive
from airtally.plans.backfill import ReportHistory
from airtally.plans.corrections import build_corrected_report
from airtally.plans.refresh import build_initial_listing, preview_merge, refresh_feeds
from airtally.plans.roster_updates import StoredRoster
from airtally.plans.typed import store_typed_airings
from airtally.plans.weekly import run_refresh_and_report
from airtally.schema import FEED_COLUMNS
from airtally.sources.reports import read_report_csv, report_name
from airtally.sources.storage import new_scratch_dir
from airtally.sources.tables import Tables


def all_airings(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the period's tracked airings with owner, daypart and market labels.

    Overnight airings are included.
    """
    tables = Tables(spark, data_dir)
    return report.all_airings(tables.dated_airings(period), tables)


def weekly_promos(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the period's reportable rows: tracked products, excluding overnight airings."""
    return report.weekly_promos(Tables(spark, data_dir).promos(period))


def enriched_promos(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the period's promos with time zone, owner, weekday flag, daypart and designation."""
    tables = Tables(spark, data_dir)
    return report.enriched_promos(tables.promos(period), tables)


def station_report(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the 43-column report: each roster station's promos, or an empty row if it has none."""
    tables = Tables(spark, data_dir)
    return report.station_report(tables.promos(period), tables)


def corrected_station_report(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the deduplicated report, including airings recovered from outdated call signs."""
    tables = Tables(spark, data_dir)
    return build_corrected_report(
        tables.airings, tables.tracked_products, period, tables, tables.roster_changes
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Backfill the report for every week in the period, skipping completed weeks."""
    tables = Tables(spark, data_dir)
    history = ReportHistory(spark, output or new_scratch_dir(spark, "report-history"))
    history.backfill(tables.airings, tables.tracked_products, tables, period)
    return history.read()


def typed_airings_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all airings with parsed dates, times and measures, partitioned by week."""
    airings = Tables(spark, data_dir).airings
    return store_typed_airings(
        airings, output or new_scratch_dir(spark, "typed-airings")
    )


def feed_folder_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Determine which vendor files to fetch and write the updated archive listing."""
    tables = Tables(spark, data_dir)
    listing = build_initial_listing(tables.held_files, tables.airings)
    result = refresh_feeds(
        tables.vendor_files(), listing, output or new_scratch_dir(spark, "listing")
    )
    return result.outcomes.selectExpr(
        "file_name",
        "outcome",
        "size_bytes AS final_bytes",
        "data_lines AS final_rows",
        "kept",
    )


def airings_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the vendor's latest deliveries into the airings archive, creating it if needed."""
    tables = Tables(spark, data_dir)
    archive = FeedArchive(spark, output or new_scratch_dir(spark, "archive"))
    if not archive.exists():
        FeedArchive.create(tables.airings, tables.held_files, archive.path)
    archive.merge(tables.vendor_files())
    return archive.rows().selectExpr("file_name", *FEED_COLUMNS)


def refresh_and_report_job(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = REPORT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Refresh the archive from the vendor, write the report CSV and return its rows."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "refresh-and-report")
    archive = FeedArchive(spark, f"{output_dir}/archive")
    if not archive.exists():
        FeedArchive.adopt(tables.location("airings"), tables.held_files, archive.path)
    report_path = run_refresh_and_report(
        spark,
        period.start,
        period.end,
        vendor_dir=tables.location("drop_files"),
        archive_dir=archive.path,
        lookups=tables,
        allow_list=tables.tracked_products,
        output=f"{output_dir}/{report_name(period)}",
    )
    return read_report_csv(spark, report_path, parse_dates=False)


def roster_update_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the roster and merge in the change notices that insert, update or delete stations."""
    tables = Tables(spark, data_dir)
    roster = StoredRoster.create(
        tables.roster, output or new_scratch_dir(spark, "roster")
    )
    roster.merge(tables.roster_changes)
    return roster.read()


def stage_counts(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return a report run's row counts, per file and after each stage."""
    tables = Tables(spark, data_dir)
    return accounting.stage_counts(
        tables.airings, tables.tracked_products, tables.roster, period
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """The rows and household rating points that reach the report, and those each rule drops."""
    tables = Tables(spark, data_dir)
    return accounting.reconcile(
        tables.airings, tables.tracked_products, tables.roster, period
    )


def product_onboarding_check(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SEASON,
    added_since: date = LAST_WEEK.start,
) -> DataFrame:
    """Compare report row counts per product with and without the newly tracked codes."""
    tables = Tables(spark, data_dir)
    previous_codes = tables.tracked_products.where(f"added_on < {literal(added_since)}")
    promos = mark_tracked(tables.promos(period), previous_codes, "in_previous")
    return accounting.compare_runs(
        promos.withColumns(exprs(in_current="true")), tables.roster
    )


def refresh_count_diff(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Compare report row counts per product before and after a refresh from the vendor."""
    tables = Tables(spark, data_dir)
    refreshed = preview_merge(
        tables.airings, tables.held_files, tables.vendor_files(), SPOT_KEY
    )
    current = filter_reportable(refreshed, tables.tracked_products, period)
    return accounting.product_count_diff(tables.promos(period), current, tables.roster)
