"""Maintain the station roster from change notices that insert, update or delete stations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import exprs
from airtally.operators.notices import IS_USABLE, get_latest_notices
from airtally.schema import ROSTER_COLUMNS, string_ddl
from airtally.sources.sinks import write_table
from airtally.sources.versions import VersionedTable

MERGED_SCHEMA = f"{string_ddl(*ROSTER_COLUMNS)}, origin string, change_id bigint"


def find_invalid_notices(notices: DataFrame) -> DataFrame:
    """Return the distinct notices that cannot be applied, each with a rejection ``reason``."""
    reason_expr = "IF(station IS NULL, 'no station', 'unknown kind')"
    return (
        notices.where(f"NOT {IS_USABLE}")
        .distinct()
        .withColumns(exprs(reason=reason_expr))
    )


def apply_notices(roster: DataFrame, notices: DataFrame) -> DataFrame:
    """Apply each station's latest valid notice to the roster, regardless of arrival order.

    A ``put`` upserts the station, replacing all of its rows with one; a ``drop`` deletes them.
    ``origin`` is kept, updated or added, and ``change_id`` identifies the row's source notice.
    """
    latest_notices = get_latest_notices(notices.where(IS_USABLE), ["station"])
    unchanged = roster.join(latest_notices, "station", "anti").selectExpr(
        *ROSTER_COLUMNS, "'kept' AS origin", "bigint(NULL) AS change_id"
    )
    existing_stations = roster.selectExpr("station", "true AS was_listed").distinct()
    upserts = (
        latest_notices.where("change_kind = 'put'")
        .join(existing_stations, "station", "left")
        .selectExpr(
            *ROSTER_COLUMNS, "IF(was_listed, 'updated', 'added') AS origin", "change_id"
        )
    )
    return unchanged.unionByName(upserts)


@dataclass(frozen=True)
class StoredRoster:
    """A versioned roster table and the last merge's rejected notices, stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, roster: DataFrame, path: str) -> StoredRoster:
        """Publish a roster as the current version."""
        stored_roster = cls(roster.sparkSession, path)
        stored_roster._table.publish(
            roster.selectExpr(*ROSTER_COLUMNS, "'kept' AS origin")
        )
        return stored_roster

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/stations", MERGED_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current roster, with ``origin`` and ``change_id`` from the last merge."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Read the notices rejected by the last merge."""
        return self.spark.read.parquet(f"{self.path}/set_aside")

    def merge(self, notices: DataFrame) -> None:
        """Apply the notices atomically.

        Pass the full notice history so that a late-arriving notice cannot overwrite a newer one.
        Reapplying the same notices leaves the station data unchanged.
        """
        write_table(find_invalid_notices(notices), f"{self.path}/set_aside")
        self._table.publish(apply_notices(self.read(), notices))
