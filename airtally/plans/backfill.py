"""Station report history, partitioned so that each week is read and overwritten independently."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import literal
from airtally.operators.filters import AllowList, filter_reportable
from airtally.periods import DateRange, monday_of
from airtally.plans.report import build_weekly_reports
from airtally.schema import REPORT_COLUMNS
from airtally.sources import storage
from airtally.sources.lookups import Lookups
from airtally.sources.reports import TYPED_SCHEMA
from airtally.sources.sinks import claim_output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportHistory:
    """A Parquet table of weekly reports under ``path``, partitioned by ``week_start``.

    Each completed partition contains a marker file. Overwriting a partition deletes its marker, so
    a partially written week is always treated as incomplete.
    """

    spark: SparkSession
    path: str

    def _marker(self, monday: date) -> str:
        return f"{self.path}/week_start={monday.isoformat()}/_FINISHED"

    def unfinished_weeks(self, season: DateRange) -> list[date]:
        """Return the Monday of each missing or incomplete week in the season."""
        return [
            m
            for m in season.mondays()
            if not storage.exists(self.spark, self._marker(m))
        ]

    def replace_weeks(
        self,
        airings: DataFrame,
        allow_list: AllowList,
        lookups: Lookups,
        days: Sequence[date],
    ) -> None:
        """Rebuild the weeks containing the given days, leaving other partitions unchanged."""
        mondays = sorted({monday_of(day) for day in days})
        span = DateRange(mondays[0], DateRange.week_of(mondays[-1]).end)
        reports = build_weekly_reports(
            filter_reportable(airings, allow_list, span), lookups, mondays
        )
        claim_output(self.spark, self.path)
        writer = reports.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy="week_start")
        for monday in mondays:
            storage.write_note(self.spark, self._marker(monday))
        log.info("Stored the weeks of %s", ", ".join(map(str, mondays)))

    def backfill(
        self,
        airings: DataFrame,
        allow_list: AllowList,
        lookups: Lookups,
        season: DateRange,
        weeks_per_batch: int = 4,
    ) -> list[date]:
        """Backfill the season's missing or incomplete weeks and return their Mondays.

        Weeks in a batch share their scans of the airings. An interruption loses at most one batch.
        """
        pending_weeks = self.unfinished_weeks(season)
        for mondays in batched(pending_weeks, weeks_per_batch):
            self.replace_weeks(airings, allow_list, lookups, mondays)
        return pending_weeks

    def read(self, week_of: date | None = None) -> DataFrame:
        """Read all stored weeks, or only the week containing ``week_of``."""
        df = self.spark.read.schema(f"{TYPED_SCHEMA}, week_start date").parquet(
            self.path
        )
        if week_of is not None:
            df = df.where(f"week_start = {literal(monday_of(week_of))}")
        return df.selectExpr("week_start", *REPORT_COLUMNS)
