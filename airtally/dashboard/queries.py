"""Predefined dashboard queries and exports that run against a data directory.

A *view* holds the keyword arguments of :func:`~airtally.dashboard.selection.filter_report`. Queries
that write files take an optional ``output`` path, which defaults to shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.dashboard import selection
from airtally.dashboard.grids import (
    find_changed_cells,
    aggregate_report_cells,
    build_station_grid,
)
from airtally.dashboard.selection import View, filter_report
from airtally.operators import spots
from airtally.operators.columns import with_designation
from airtally.operators.filters import filter_reportable
from airtally.operators.lookups import join_translation
from airtally.operators.roster import on_roster
from airtally.periods import REPORT_WEEK, SEASON, DateRange
from airtally.plans.queries import station_report
from airtally.plans.refresh import preview_merge
from airtally.sources.reports import (
    read_report_csv,
    read_report_json,
    write_report_csv,
    write_report_json,
)
from airtally.sources.sinks import write_table
from airtally.sources.storage import new_scratch_dir
from airtally.sources.tables import Tables

LEAD_SHOWS_VIEW: View = {
    "start": date(2026, 5, 4),
    "end": date(2026, 6, 7),
    "affiliation": ("NVQ", "ORQ"),
    "demo": ("HH", "A25-54"),
    "sta_type": ("Primary", "Digital"),
    "daypart": ("Prime", "Access", "Daytime", "Early Fringe"),
    "product": ("DUX", "KEL", "MOB", "ZAR", "FEY", "GLO", "HUV", "JIB"),
}
EVENING_ADULTS_VIEW: View = {
    "start": date(2026, 4, 27),
    "end": date(2026, 6, 7),
    "demo": ("A25-54", "A18-49"),
    "daypart": ("Prime", "Access", "Late News"),
}


def distinct_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per spot, so airings and length are not counted once per audience."""
    return spots.distinct_spots(Tables(spark, data_dir).promos())


def summary_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Spots, minutes and rating points per station and show. The wide grid is written too."""
    tables = Tables(spark, data_dir)
    promos = join_translation(tables.promos(), tables.product_translations)
    grid = build_station_grid(promos, tables.roster, "show_name")
    write_table(grid.wide(), output or new_scratch_dir(spark, "summary-grid"))
    return grid.cells


def designation_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return spots, minutes and TRP per station and designation, and write the wide grid."""
    tables = Tables(spark, data_dir)
    grid = build_station_grid(
        with_designation(tables.promos()), tables.roster, "designation"
    )
    write_table(grid.wide(), output or new_scratch_dir(spark, "designation-grid"))
    return grid.cells


def filtered_summary_pivot(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SEASON,
    view: View = EVENING_ADULTS_VIEW,
) -> DataFrame:
    """Return the non-empty summary grid cells for a filtered view of the period's report."""
    return aggregate_report_cells(
        filter_report(station_report(spark, data_dir, period), **view), "show_name"
    )


def refresh_grid_changes(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_WEEK
) -> DataFrame:
    """Return the totals per roster station and show that a vendor refresh would change."""
    tables = Tables(spark, data_dir)
    columns = (*spots.SPOT_KEY, "duration_cml", "act_ratings")
    refreshed = preview_merge(
        tables.airings, tables.held_files, tables.vendor_files(), columns
    )
    previous, current = (
        filter_reportable(airings, tables.tracked_products, period)
        .transform(on_roster, tables.roster)
        .transform(join_translation, tables.product_translations)
        for airings in (tables.airings, refreshed)
    )
    return find_changed_cells(previous, current, "show_name")


def filter_choices(
    spark: SparkSession, data_dir: str, period: DateRange = SEASON
) -> DataFrame:
    """Return the available values for each filter, with their row counts and dates."""
    return selection.filter_choices(station_report(spark, data_dir, period))


def filtered_report_export(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SEASON,
    view: View = LEAD_SHOWS_VIEW,
    output: str | None = None,
) -> DataFrame:
    """Write a filtered view of the period's report as CSV, and return the written rows."""
    output = output or new_scratch_dir(spark, "report-export")
    write_report_csv(
        filter_report(station_report(spark, data_dir, period), **view), output
    )
    return read_report_csv(spark, output)


def report_json_export(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Write the period's report as gzipped JSON records, and return the written records."""
    output = output or new_scratch_dir(spark, "report-json")
    write_report_json(station_report(spark, data_dir, period), output)
    return read_report_json(spark, output)
