"""Filter airings by tracked product, date range and time of day."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from airtally.functions.calendar import OVERNIGHT_HOURS, in_period, is_overnight
from airtally.functions.parsing import date_pushdown_predicate
from airtally.functions.sql import exprs, is_in
from airtally.operators.columns import (
    evaluate_once,
    parse_air_date,
    parse_air_seconds,
    get_string_columns,
)
from airtally.operators.joins import filter_by_membership, mark_listed
from airtally.periods import DateRange, monday_of

AllowList = DataFrame | Collection[str]
"""The tracked product codes, as strings or as a DataFrame with a ``product`` column."""

# For longer periods, a string predicate per day costs more than parsing the date.
SHORT_PERIOD_DAYS = 31


def filter_tracked_products(rows: DataFrame, allow_list: AllowList) -> DataFrame:
    """Keep the rows whose product is on the allow-list (case- and whitespace-sensitive)."""
    return filter_by_membership(rows, "product", allow_list)


def mark_tracked(
    rows: DataFrame, allow_list: AllowList, name: str = "tracked"
) -> DataFrame:
    """Add a non-null flag for whether :func:`filter_tracked_products` would keep the row."""
    if isinstance(allow_list, DataFrame):
        return mark_listed(rows, "product", allow_list.select("product"), name)
    return rows.withColumns(exprs(**{name: f"{is_in('product', allow_list)} IS TRUE"}))


def prune_week_partitions(rows: DataFrame, period: DateRange | None) -> DataFrame:
    """Keep only the weeks that overlap the period, if there is a ``week_start`` column."""
    if period is None or "week_start" not in rows.columns:
        return rows
    return rows.where(
        in_period("week_start", DateRange(monday_of(period.start), period.end))
    )


def filter_by_period(rows: DataFrame, period: DateRange | None = None) -> DataFrame:
    """Parse ``air_date`` and keep the rows with a valid date, within ``period`` if given.

    For a table partitioned by ``week_start``, only the period's weeks are read. For raw Parquet, a
    short period skips row groups whose date dictionary contains none of its days.
    """
    if period is None:
        return parse_air_date(rows).where("air_date IS NOT NULL")
    rows = prune_week_partitions(rows, period)
    if (
        "air_date" in get_string_columns(rows)
        and (period.end - period.start).days < SHORT_PERIOD_DAYS
    ):
        rows = rows.where(date_pushdown_predicate("air_date", period.dates()))
    return parse_air_date(rows).where(in_period("air_date", period))


def filter_valid_times(rows: DataFrame) -> DataFrame:
    """Add ``air_second`` and drop the rows whose time cannot be parsed."""
    parsed = evaluate_once(parse_air_seconds(rows), "air_second", "air_second")
    return parsed.where("air_second IS NOT NULL")


def exclude_overnight(
    rows: DataFrame, hours: Collection[int] = OVERNIGHT_HOURS
) -> DataFrame:
    """Drop the rows that aired in the given hours. Rows with an unparseable time are kept."""
    return rows.where(f"NOT {is_overnight('air_time', hours)}")


def filter_reportable(
    airings: DataFrame, allow_list: AllowList, period: DateRange | None = None
) -> DataFrame:
    """Return the *promos*: tracked airings with a valid date, outside the overnight hours.

    ``air_date`` is parsed; all other columns are unchanged.
    """
    return exclude_overnight(
        filter_by_period(filter_tracked_products(airings, allow_list), period)
    )
