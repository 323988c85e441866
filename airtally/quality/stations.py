"""Roster checks: weeks without promos, duplicate entries, owner mismatches and old call signs."""

from pyspark.sql import DataFrame

from airtally.functions.calendar import is_overnight
from airtally.functions.sql import array_literal, exprs, aliased_columns
from airtally.functions.text import trimmed_or_null
from airtally.operators.columns import with_week_start, zero_fill
from airtally.operators.filters import AllowList, filter_by_period, mark_tracked
from airtally.operators.joins import lookup_join
from airtally.operators.lookups import join_owner
from airtally.operators.notices import resolve_call_signs, mark_recoverable
from airtally.operators.roster import on_roster, get_roster_stations
from airtally.operators.spots import count_spots
from airtally.periods import DateRange
from airtally.schema import ROSTER_COLUMNS


def find_silent_weeks(
    airings: DataFrame, allow_list: AllowList, roster: DataFrame, season: DateRange
) -> DataFrame:
    """Return the weeks in which a roster station has no promos.

    ``last_aired`` is the date of its most recent earlier promo, even if before the season.
    ``filtered_rows`` counts its rows for that week, all of which are untracked or overnight.
    """
    is_promo = f"tracked AND NOT {is_overnight('air_time')}"
    roster_airings = (
        mark_tracked(filter_by_period(on_roster(airings, roster)), allow_list)
        .transform(with_week_start)
        .selectExpr(
            "station", "week_start", f"IF({is_promo}, air_date, NULL) AS promo_date"
        )
    )
    expected_weeks = get_roster_stations(roster).selectExpr(
        "station",
        f"explode({array_literal(season.mondays())}) AS week_start",
        "true AS expected",
    )
    latest_promo_expr = (
        "max(promo_date) OVER (PARTITION BY station ORDER BY week_start)"
    )
    return (
        roster_airings.unionByName(expected_weeks, allowMissingColumns=True)
        .groupBy("station", "week_start")
        .agg(
            *aliased_columns(
                promo_date="max(promo_date)",
                filtered_rows="count_if(expected IS NULL)",
                expected="bool_or(expected)",
            )
        )
        .withColumns(exprs(last_aired=latest_promo_expr))
        .where("expected AND promo_date IS NULL")
        .select("station", "week_start", "last_aired", "filtered_rows")
    )


def measure_double_counting(promos: DataFrame, roster: DataFrame) -> DataFrame:
    """The rows and rating points that each station listed more than once adds to the report."""
    variant_count_expr = f"count(DISTINCT struct({', '.join(ROSTER_COLUMNS)}))"
    duplicate_stations = (
        roster.groupBy("station")
        .agg(*aliased_columns(roster_rows="count(*)", variants=variant_count_expr))
        .where("station IS NOT NULL AND roster_rows > 1")
    )
    station_totals = (
        zero_fill(on_roster(promos, duplicate_stations), ["act_ratings"])
        .groupBy("station")
        .agg(*aliased_columns(feed_rows="count(*)", trp="sum(act_ratings)"))
    )
    extra_entries = "(roster_rows - 1)"
    return (
        duplicate_stations.join(station_totals, "station", "left")
        .fillna(0, ["feed_rows", "trp"])
        .withColumns(
            exprs(
                surplus_rows=f"feed_rows * {extra_entries}",
                surplus_trp=f"trp * {extra_entries}",
            )
        )
        .drop("trp")
    )


def owner_mismatches(
    dated_airings: DataFrame, roster: DataFrame, station_owners: DataFrame
) -> DataFrame:
    """Return stations whose roster owner differs from the owner lookup, with their spot counts."""
    mismatch_expr = """
        CASE
            WHEN roster_owner IS NULL THEN 'roster_blank'
            WHEN group_owner IS NULL THEN 'list_blank'
            ELSE 'different'
        END"""
    mismatches = (
        roster.where("station IS NOT NULL")
        .select(
            "station", *aliased_columns(roster_owner=trimmed_or_null("roster_owner"))
        )
        .distinct()
        .transform(join_owner, station_owners)
        .withColumns(exprs(group_owner="nullif(group_owner, '')"))
        .where("roster_owner IS DISTINCT FROM group_owner")
        .withColumns(exprs(mismatch=mismatch_expr))
    )
    affected_airings = lookup_join(
        dated_airings, mismatches, "station", "semi", bounded_by=roster
    )
    return mismatches.join(
        count_spots(affected_airings, ["station"]), "station", "left"
    ).fillna(0, ["spots"])


def call_sign_lineage(
    roster_changes: DataFrame, roster: DataFrame, airings: DataFrame
) -> DataFrame:
    """Resolve each former call sign transitively to its current one, or to null on a cycle.

    Its airings are ``recoverable`` if the roster contains only the current call sign, which
    causes the report to drop them.
    """
    row_counts = airings.groupBy(*aliased_columns(former_station="station")).agg(
        *aliased_columns(feed_rows="count(*)")
    )
    call_signs = resolve_call_signs(roster_changes).join(
        row_counts, "former_station", "left"
    )
    return mark_recoverable(call_signs.fillna(0, ["feed_rows"]), roster)
