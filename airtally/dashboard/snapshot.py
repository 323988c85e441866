"""The dashboard's current snapshot: the latest accepted report upload and its backup."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from airtally.dashboard.grids import Grid, build_report_grid
from airtally.dashboard.selection import Choice, View, filter_report
from airtally.errors import LayoutError
from airtally.session import changed_settings
from airtally.sources.reports import (
    ROWS_PER_PART,
    TYPED_SCHEMA,
    CsvStyle,
    read_report_csv,
    read_uploaded_csv,
    write_report_csv,
)
from airtally.sources.storage import temporary_scratch
from airtally.sources.versions import VersionedFolder, VersionedTable

log = logging.getLogger(__name__)

# The Spark error class that distinguishes a malformed file from a cluster failure.
_MALFORMED_RECORD_ERROR = "MALFORMED_RECORD_IN_PARSING"


@dataclass(frozen=True)
class ReportSnapshot:
    """A typed Parquet serving table and a gzipped CSV backup, optionally on separate storage."""

    spark: SparkSession
    table_path: str
    backup_path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.table_path, TYPED_SCHEMA)

    @property
    def _backups(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.backup_path)

    def upload(self, csv_path: str, style: CsvStyle = CsvStyle()) -> bool:
        """Publish a report CSV as the current snapshot and return whether it was accepted.

        A file without exactly the 43 columns in order, or with a malformed row, is rejected and
        changes nothing. The backup is committed first, so :meth:`restore` can complete an upload
        that was interrupted between the two writes.
        """
        try:
            with temporary_scratch(self.spark):
                self._back_up(read_uploaded_csv(self.spark, csv_path, style))
        except LayoutError as error:
            log.warning("Refused the upload %s: %s", csv_path, error)
            return False
        self.restore()
        return True

    def _back_up(self, report: DataFrame) -> None:
        try:
            with self._backups.next_version() as version:
                write_report_csv(report, version.path, CsvStyle(compression="gzip"))
        except (Py4JJavaError, PySparkException) as error:
            if _MALFORMED_RECORD_ERROR in str(error):
                raise LayoutError("a row does not fit the report") from error
            raise

    def restore(self) -> None:
        """Atomically rebuild the serving table using only the backup."""
        # Cap the row group size: scans cannot split one, and grids with subviews need small tasks.
        with changed_settings(
            self.spark, {"parquet.block.row.count.limit": str(ROWS_PER_PART)}
        ):
            self._table.publish(
                read_report_csv(self.spark, self._backups.current().path)
            )

    def current(self) -> DataFrame:
        """Return the current snapshot, restoring it from the backup if the table is missing."""
        if not self._table.exists():
            self.restore()
        return self._table.read()

    def grid(
        self,
        tab: str,
        start: date | None = None,
        end: date | None = None,
        *,
        subviews: Mapping[str, View] | None = None,
        **choices: Choice,
    ) -> Grid:
        """Build the station grid for a dashboard tab from the filtered snapshot.

        ``subviews`` apply additional filters and are computed in the same pass over the data.
        """
        return build_report_grid(
            filter_report(self.current(), start, end, **choices), tab, subviews
        )
