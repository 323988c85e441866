"""Builders for small test datasets. All stations, shows and owners are fictional."""

import csv
import os
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtally import DateRange, Tables
from airtally.schema import FEED_COLUMNS, FEED_HEADERS
from airtally.sources import storage
from airtally.sources.lookups import LOOKUP_COLUMNS, OPTIONAL_COLUMNS
from tests.hostile import format_feed_field, write_tables

WEEK = DateRange(date(2026, 6, 1), date(2026, 6, 7))


def _with_line_numbers(*rows: dict) -> list[dict]:
    return [{"line_no": n, **row} for n, row in enumerate(rows, 1)]


def make_rule(start: str | None, end: str | None, daypart: str | None) -> dict:
    """Build a daypart rule whose join keys match the :func:`make_airing` defaults."""
    keys = {"network": "NET", "time_zone": "ET", "air_day": "Mon"}
    return keys | {"start_time": start, "end_time": end, "daypart": daypart}


LOOKUP_ROWS = {
    "roster": [{"station": station} for station in ("QAAA", "QBBB", "QCCC")],
    "markets": _with_line_numbers({"market_code": "1", "time_zone": "ET"}),
    "station_owners": _with_line_numbers({"station": "QAAA", "group_owner": "Acme"}),
    "weekbreaks": _with_line_numbers(
        {"air_day": "Mon", "weekbreak": "Weekday", "day_num": "1"},
        {"air_day": "Sun", "weekbreak": "Weekend", "day_num": "0"},
    ),
    "product_translations": _with_line_numbers(
        {"product": "DUX", "show_name": "Show A"}
    ),
    "dayparts": _with_line_numbers(
        make_rule("20:00:00", "21:59:59", "Prime"),
        make_rule("18:00:00", "22:59:59", "Evening"),
        make_rule("23:00:00", "01:59:59", "Late"),
    ),
    "tracked_products": [
        {"product": p, "added_on": date(2025, 1, 1)} for p in ("DUX", "KEL")
    ],
}


def make_airing(**overrides: str | None) -> dict:
    """Build a valid Monday evening promo row, with optional column overrides."""
    return {
        "file_name": "S_All_6_1.txt",
        "product": "DUX",
        "station": "QAAA",
        "network": "NET",
        "market_code": "1",
        "demo": "HH",
        "week_of": "6/1/2026",
        "air_date": "6/1/2026",
        "air_day": "Mon",
        "air_time": "8:15:00 PM",
        "duration_cml": "30",
        "air_isci": "PROMO000001N",
        "air_program": "Quiz",
        "act_ratings": "1",
    } | overrides


def make_tables(
    spark: SparkSession,
    data_dir: Path,
    airings: Sequence[dict] = (),
    **tables: list[dict],
) -> Tables:
    """Write the airings, the default ``LOOKUP_ROWS`` and any table overrides to ``data_dir``."""
    data_dir.mkdir(exist_ok=True)
    airing_rows = [{"row_id": n, **row} for n, row in enumerate(airings, 1)]
    overrides = {name: _with_line_numbers(*rows) for name, rows in tables.items()}
    write_tables(data_dir, airings=airing_rows, **LOOKUP_ROWS | overrides)
    return Tables(spark, str(data_dir))


def write_lookups(lookup_dir: Path, without: Sequence[str] = ()) -> str:
    """Write the default ``LOOKUP_ROWS`` as CSV files, skipping the tables in ``without``."""
    lookup_dir.mkdir()
    for name in LOOKUP_ROWS.keys() - set(without):
        with (lookup_dir / f"{name}.csv").open("w", newline="") as file:
            columns = [*LOOKUP_COLUMNS[name], *OPTIONAL_COLUMNS.get(name, ())]
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(LOOKUP_ROWS[name])
    return str(lookup_dir)


def make_feed_text(rows: Sequence[dict], columns: Sequence[str] = FEED_COLUMNS) -> str:
    """Format rows as tab-separated feed text with the vendor's headers."""
    lines = [[FEED_HEADERS[column][0] for column in columns]]
    lines += [
        [format_feed_field(row.get(column)) for column in columns] for row in rows
    ]
    return "".join("\t".join(line) + "\n" for line in lines)


def write_feed(
    feed_dir: Path, key: str, text: str, modified: int | None = None
) -> Path:
    """Write a feed file whose name contains ``key``."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    path = feed_dir / f"S_All_6_{key}.txt"
    path.write_bytes(text.encode())
    if modified is not None:
        os.utime(path, (modified, modified))
    return path


def write_unreadable_feed(
    spark: SparkSession, feed_dir: Path, key: str, text: str
) -> Path:
    """Write a deliberately corrupt feed file whose last bytes fail checksum verification."""
    storage.write_note(spark, str(feed_dir / f"S_All_6_{key}.txt"), text)
    return write_feed(feed_dir, key, text[:-2] + "!\n")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
