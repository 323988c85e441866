"""The data folder: one Parquet table per name, such as ``<folder>/airings.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.filters import (
    filter_by_period,
    filter_tracked_products,
    filter_reportable,
)
from airtally.periods import DateRange
from airtally.schema import FEED_COLUMNS, ROSTER_COLUMNS, string_ddl
from airtally.sources.feed_table import BODY_TABLE_SCHEMA, FeedTable


def _lookup_ddl(*columns: str) -> str:
    return f"line_no bigint, {string_ddl(*columns)}"


SCHEMAS = {
    "airings": f"row_id bigint, {string_ddl('file_name', *FEED_COLUMNS)}",
    "held_files": "file_name string, size_bytes bigint, received_at timestamp_ntz",
    "drop_files": BODY_TABLE_SCHEMA,
    "roster": string_ddl(*ROSTER_COLUMNS),
    "roster_changes": "change_id bigint, changed_at timestamp_ntz, "
    + string_ddl("change_kind", "former_station", *ROSTER_COLUMNS),
    "dayparts": _lookup_ddl(
        "network", "time_zone", "air_day", "start_time", "end_time", "daypart"
    ),
    "station_owners": _lookup_ddl("station", "group_owner"),
    "markets": _lookup_ddl("market_code", "market_name", "time_zone"),
    "weekbreaks": _lookup_ddl("air_day", "weekbreak", "day_num"),
    "product_translations": _lookup_ddl("product", "show_name"),
    "tracked_products": "product string, added_on date",
}


def _table(name: str, description: str) -> property:
    return property(lambda tables: tables.read(name), doc=description)


@dataclass(frozen=True)
class Tables:
    """The tables in a data directory. Usable wherever :class:`~airtally.Lookups` is expected.

    Schemas are explicit, so opening a table triggers no Spark job, and a table that a query does
    not use need not exist.
    """

    spark: SparkSession
    path: str

    airings = _table(
        "airings", "The lines of the held feed files, split but not cleaned."
    )
    held_files = _table("held_files", "The listing of the files behind the airings.")
    drop_files = _table(
        "drop_files", "The vendor's folder, one row per file with its body."
    )
    roster = _table("roster", "The stations to report on.")
    roster_changes = _table(
        "roster_changes", "Notices that add, rename or remove stations."
    )
    dayparts = _table("dayparts", "Rules that name the times of day.")
    station_owners = _table("station_owners", "The company that owns each station.")
    markets = _table("markets", "The time zone of each market.")
    weekbreaks = _table("weekbreaks", "Which day names are weekdays.")
    product_translations = _table(
        "product_translations", "The show behind each product code."
    )
    tracked_products = _table("tracked_products", "The allow-list of product codes.")

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def vendor_files(self) -> FeedTable:
        """Return the vendor's feed files."""
        return FeedTable(self.drop_files)

    def tracked_airings(self) -> DataFrame:
        """Return the unparsed airings of tracked products."""
        return filter_tracked_products(self.airings, self.tracked_products)

    def dated_airings(self, period: DateRange | None = None) -> DataFrame:
        """Return parsed, tracked airings with a valid date, including overnight hours."""
        return filter_by_period(self.tracked_airings(), period)

    def promos(self, period: DateRange | None = None) -> DataFrame:
        """Return reportable airings; see :func:`~airtally.operators.filters.filter_reportable`."""
        return filter_reportable(self.airings, self.tracked_products, period)
