"""Regression checks: rerun a published week to see the effect of lookup or allow list changes."""

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.copies import row_digest
from airtally.operators.filters import AllowList, filter_reportable
from airtally.periods import DateRange
from airtally.plans.report import station_report
from airtally.schema import REPORT_TYPES
from airtally.sources.lookups import Lookups
from airtally.sources.reports import CsvStyle, read_uploaded_csv


def compare_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two reports, returning total and unmatched row counts per product.

    Stations with no airings are grouped under a null product. Rows match one-to-one if all 43
    columns are equal, so a modified row counts in both ``removed_rows`` and ``added_rows``. The
    ``verdict`` is new, gone, same or changed. Only a digest of each distinct row is shuffled.
    """
    # Adding 0 normalizes -0.0 to 0.0, so that equal values produce the same digest.
    digest = row_digest(
        f"{c} + 0" if dtype == "double" else c for c, dtype in REPORT_TYPES.items()
    )
    before = previous.select(
        "product", *aliased_columns(digest=digest, is_current="false")
    )
    after = current.select(
        "product", *aliased_columns(digest=digest, is_current="true")
    )
    verdict_expr = """
        CASE
            WHEN previous_rows = 0 THEN 'new'
            WHEN current_rows = 0 THEN 'gone'
            WHEN removed_rows + added_rows = 0 THEN 'same'
            ELSE 'changed'
        END"""
    return (
        before.union(after)
        .groupBy("product", "digest")
        .agg(
            *aliased_columns(
                before="count_if(NOT is_current)", after="count_if(is_current)"
            )
        )
        .groupBy("product")
        .agg(
            *aliased_columns(
                previous_rows="sum(before)",
                current_rows="sum(after)",
                row_change="sum(after - before)",
                removed_rows="sum(greatest(before - after, 0))",
                added_rows="sum(greatest(after - before, 0))",
            )
        )
        .withColumns(exprs(verdict=verdict_expr))
    )


def compare_with_published(
    published_csv: str,
    period: DateRange,
    airings: DataFrame,
    lookups: Lookups,
    allow_list: AllowList,
    style: CsvStyle = CsvStyle(),
) -> DataFrame:
    """Compare a published CSV with a freshly built report using :func:`compare_reports`.

    The published CSV is not modified.
    """
    published = read_uploaded_csv(airings.sparkSession, published_csv, style)
    current = station_report(filter_reportable(airings, allow_list, period), lookups)
    return compare_reports(published, current)
