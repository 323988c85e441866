"""Build the station report with corrections for issues that the data quality checks only flag."""

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.functions.text import is_blank
from airtally.operators.columns import parse_air_date
from airtally.operators.copies import deduplicate_airings
from airtally.operators.filters import AllowList, filter_reportable
from airtally.operators.joins import lookup_join
from airtally.operators.notices import resolve_call_signs, mark_recoverable
from airtally.periods import DateRange
from airtally.plans.report import REPORT_INPUTS, station_report
from airtally.schema import ROSTER_COLUMNS
from airtally.sources.lookups import Lookups
from airtally.sources.storage import materialize


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by station, keeping the row with the most non-blank values.

    Ties go to the greatest row, comparing values as strings in column order.
    """
    non_blank = " + ".join(f"IF({is_blank(column)}, 0, 1)" for column in ROSTER_COLUMNS)
    return (
        roster.where("station IS NOT NULL")
        .groupBy("station")
        .agg(
            *aliased_columns(
                entry=f"max(struct({non_blank} AS filled, {', '.join(ROSTER_COLUMNS)}))"
            )
        )
        .select("entry.*")
        .drop("filled")
    )


def update_call_signs(
    df: DataFrame, notices: DataFrame, roster: DataFrame
) -> DataFrame:
    """Update outdated call signs where the roster lists the current one but not the former."""
    call_signs = resolve_call_signs(notices)
    mapping = mark_recoverable(call_signs, roster).where("recoverable")
    mapping = mapping.selectExpr("former_station AS station", "current_station")
    return (
        lookup_join(df, mapping, "station", bounded_by=call_signs)
        .withColumns(exprs(station="coalesce(current_station, station)"))
        .drop("current_station")
    )


def build_corrected_report(
    airings: DataFrame,
    allow_list: AllowList,
    period: DateRange,
    lookups: Lookups,
    notices: DataFrame,
) -> DataFrame:
    """Build the 43-column report with duplicates removed and call signs updated.

    Rows are duplicates if their raw values match in every feed column, so ``6/1/2026`` and
    ``06/01/2026`` are distinct.
    """
    promos = filter_reportable(
        airings.withColumns(exprs(raw_date="air_date")), allow_list, period
    )
    deduped = parse_air_date(
        deduplicate_airings(promos.withColumns(exprs(air_date="raw_date")))
    )
    corrected = update_call_signs(deduped, notices, lookups.roster)
    materialized = materialize(corrected.select(*REPORT_INPUTS), "unique-promos")
    return station_report(materialized, lookups, deduplicate_roster(lookups.roster))
