"""Read the report's manually maintained lookup tables from CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession

from airtally.errors import LookupFileError
from airtally.operators.columns import normalize_headers
from airtally.schema import ROSTER_COLUMNS
from airtally.session import run_concurrently
from airtally.sources import storage
from airtally.sources.csv import csv_reader

# Required columns for each lookup table.
LOOKUP_COLUMNS = {
    "roster": ROSTER_COLUMNS,
    "dayparts": (
        "network",
        "time_zone",
        "air_day",
        "start_time",
        "end_time",
        "daypart",
    ),
    "markets": ("market_code",),
    "station_owners": ("station", "group_owner"),
    "weekbreaks": ("air_day", "weekbreak", "day_num"),
    "product_translations": ("product", "show_name"),
    "tracked_products": ("product",),
}
OPTIONAL_COLUMNS = {"markets": ("time_zone",)}
OPTIONAL_LOOKUPS = ("product_translations",)


@dataclass(frozen=True)
class Lookups:
    """The six lookup tables. All but the roster need ``line_no`` to resolve duplicate keys."""

    roster: DataFrame
    dayparts: DataFrame
    markets: DataFrame
    station_owners: DataFrame
    weekbreaks: DataFrame
    product_translations: DataFrame | None = None


REPORT_LOOKUPS = tuple(entry.name for entry in fields(Lookups))


@dataclass(frozen=True)
class LookupFolder:
    """A folder of lookup CSVs with headers, by default ``roster.csv``, ``dayparts.csv``, etc.

    Existing files can be used as is: ``file_names`` overrides the file name of a lookup, and
    ``headers`` maps header names to column names.
    """

    spark: SparkSession
    path: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame | None:
        """Read a lookup as strings with a 1-based ``line_no``, or None if optional and missing."""
        path = f"{self.path}/{self.file_names.get(name, name + '.csv')}"
        if not storage.exists(self.spark, path):
            if name in OPTIONAL_LOOKUPS:
                return None
            raise LookupFileError(f"the {name} list is missing: {path}")
        df = normalize_headers(csv_reader(self.spark).load(path), self.headers)
        if len(df.inputFiles()) != 1:
            raise LookupFileError(
                f"{path} must be a single file, since its line order matters"
            )
        optional_cols = [
            column for column in OPTIONAL_COLUMNS.get(name, ()) if column in df.columns
        ]
        selected_cols = [*LOOKUP_COLUMNS[name], *optional_cols]
        if invalid_cols := [
            column for column in selected_cols if df.columns.count(column) != 1
        ]:
            raise LookupFileError(
                f"{path} must name each of {invalid_cols} exactly once"
            )
        # A single task reads the file in order, so row IDs are consecutive from 0.
        return df.selectExpr(
            "monotonically_increasing_id() + 1 AS line_no", *selected_cols
        )

    def read_many(self, *names: str) -> dict[str, DataFrame | None]:
        """Read the named lookups concurrently, since each header read runs a small Spark job."""
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))

    def lookups(self) -> Lookups:
        """Read the six lookup tables used by the report."""
        return Lookups(**self.read_many(*REPORT_LOOKUPS))
