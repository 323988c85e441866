"""Enrich airings from manually maintained lookup tables.

Lookups preserve the row count, and unmatched rows get null. Lookup tables are trimmed and
deduplicated, keeping the first line for each key. Airing values are never trimmed, so a call sign
with surrounding whitespace in the feed does not match.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import trim_columns
from airtally.operators.joins import coalesce_if_small, lookup_join

log = logging.getLogger(__name__)


def dedupe_lookup(
    lookup: DataFrame, key: str, values: Sequence[str], *, trim: bool = True
) -> DataFrame:
    """Deduplicate by key, keeping the values from the lowest ``line_no`` even if they are null."""
    lookup = coalesce_if_small(lookup)
    if trim:
        lookup = trim_columns(lookup, [key, *values])
    return lookup.groupBy(key).agg(
        *aliased_columns(**{v: f"min_by({v}, line_no)" for v in values})
    )


def join_owner(rows: DataFrame, station_owners: DataFrame) -> DataFrame:
    """Add ``group_owner`` by station."""
    return lookup_join(
        rows, dedupe_lookup(station_owners, "station", ["group_owner"]), "station"
    )


def join_timezone(
    rows: DataFrame, markets: DataFrame, *, trim: bool = True
) -> DataFrame:
    """Add ``time_zone`` by market code, or '' for all rows if ``markets`` lacks that column."""
    if "time_zone" not in markets.columns:
        log.warning("The market list has no time_zone column; every time zone is empty")
        return rows.withColumns(exprs(time_zone="''"))
    time_zones = dedupe_lookup(markets, "market_code", ["time_zone"], trim=trim)
    return lookup_join(rows, time_zones, "market_code")


def join_weekbreak(rows: DataFrame, weekbreaks: DataFrame) -> DataFrame:
    """Add ``weekbreak`` and the weekday flag ``day_num``, joining on the feed's ``air_day``."""
    days = dedupe_lookup(weekbreaks, "air_day", ["weekbreak", "day_num"])
    return lookup_join(rows, days, "air_day")


def join_translation(
    rows: DataFrame, product_translations: DataFrame | None
) -> DataFrame:
    """Add ``show_name`` by product, or '' for all rows if there is no translation table."""
    if product_translations is None:
        log.warning("There is no product translation list; every show name is empty")
        return rows.withColumns(exprs(show_name="''"))
    show_names = dedupe_lookup(product_translations, "product", ["show_name"])
    return lookup_join(rows, show_names, "product")
