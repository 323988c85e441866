"""Build the station report and its intermediate tables.

airings -> tracked, in the period -+-> all_airings
                                   +-> not overnight (promos) -+-> weekly_promos
                                                               +-> enriched_promos
                                                               +-> station_report
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from airtally.functions.parsing import parse_integer
from airtally.functions.sql import array_literal, exprs
from airtally.operators.columns import (
    cast_measures,
    conform_schema,
    with_daily_average,
    with_designation,
    with_market_labels,
    with_owner_labels,
    with_week_start,
    zero_fill,
)
from airtally.operators.dayparts import assign_daypart
from airtally.operators.lookups import (
    join_owner,
    join_timezone,
    join_translation,
    join_weekbreak,
)
from airtally.operators.roster import join_roster
from airtally.schema import CONFORMED_COLUMNS, REPORT_COLUMNS, ROSTER_COLUMNS
from airtally.sources.lookups import Lookups
from airtally.sources.reports import check_report_columns

ALL_AIRINGS_COLUMNS = (
    *CONFORMED_COLUMNS,
    *(
        "group_owner",
        "time_zone",
        "daypart",
        "unassigned_flag",
        "owner_label",
        "avg_day",
    ),
    *("mkt_rk", "mkt_rank00", "mkt_rank_right", "rk_mkt"),
)
ENRICHED_COLUMNS = (
    *CONFORMED_COLUMNS,
    *("time_zone", "group_owner", "weekbreak", "day_num", "daypart"),
    *("unassigned_flag", "owner_label", "rk_mkt", "designation", "avg_day"),
)
# Feed columns that the station report outputs or uses as join keys.
REPORT_INPUTS = (
    "network",
    "market_code",
    *(c for c in CONFORMED_COLUMNS if c in REPORT_COLUMNS),
)
REPORT_MEASURES = ("duration_cml", "air_count", "act_ratings", "act_impression")

# Audience estimates that are in the report schema but not supplied by any feed. They are always 0.
PLACEHOLDER_COLUMNS = (
    "day_hh",
    "ad25_54est_rtg_",
    "hhest_rtg_",
    "ad25_54est_imp",
    "hh_ue",
    "hhest_imp",
    "ad25_54ue",
    "hhest_rtg",
    "ad25_54est_rtg",
    "hh_rtg_f",
    "ad25_54_rtg_f",
)


def all_airings(dated_airings: DataFrame, lookups: Lookups) -> DataFrame:
    """Add owner, time zone, daypart and market labels to all dated airings, including overnight.

    Only this table joins the market lookup without trimming, so a padded market code gets no time
    zone here.
    """
    enriched = (
        dated_airings.transform(cast_measures)
        .transform(join_owner, lookups.station_owners)
        .transform(join_timezone, lookups.markets, trim=False)
        .transform(assign_daypart, lookups.dayparts)
        .transform(with_owner_labels)
        .transform(with_daily_average)
        .transform(with_market_labels, padded=True)
    )
    return conform_schema(enriched, ALL_AIRINGS_COLUMNS)


def weekly_promos(promos: DataFrame) -> DataFrame:
    """Conform the promos to the 38-column schema, in which only ``air_date`` is typed."""
    return conform_schema(promos)


def _enrich_placement(promos: DataFrame, lookups: Lookups) -> DataFrame:
    return (
        promos.transform(cast_measures)
        .transform(join_timezone, lookups.markets)
        .transform(join_weekbreak, lookups.weekbreaks)
        .transform(assign_daypart, lookups.dayparts)
        .transform(with_designation)
    )


def enrich(promos: DataFrame, lookups: Lookups) -> DataFrame:
    """Cast the measures and add lookup attributes to each promo, preserving the row count."""
    return (
        _enrich_placement(promos, lookups)
        .transform(join_owner, lookups.station_owners)
        .transform(with_owner_labels)
        .transform(with_market_labels, padded=False)
        .transform(with_daily_average)
    )


def enriched_promos(promos: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the 48-column promo table with time zone, owner, weekday flag, daypart and designation.

    Unlike in the report, a promo without a creative code (``air_isci``) has a null designation.
    """
    designation = exprs(designation="IF(air_isci IS NULL, NULL, designation)")
    return conform_schema(
        enrich(promos, lookups).withColumns(designation), ENRICHED_COLUMNS
    )


def report_measures(rows: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and derive the report's measures.

    ``day_num`` is a flag set to 1 on weekdays. Ratings and impressions are already row totals,
    so they are not multiplied by ``air_count``.
    """
    return (
        zero_fill(rows, REPORT_MEASURES)
        .withColumns(exprs(day_num=f"coalesce({parse_integer('day_num')}, 0L)"))
        .withColumns(
            exprs(
                mf_length="IF(day_num = 1, duration_cml, 0D)",
                length_in_min="duration_cml / 60",
                trp="act_ratings",
                timp="act_impression",
            )
        )
    )


def report_layout(rows: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Select the ``leading`` columns followed by exactly the 43 report columns."""
    columns = (
        f"0D AS {name}" if name in PLACEHOLDER_COLUMNS else name
        for name in REPORT_COLUMNS
    )
    report = rows.selectExpr(*leading, *columns)
    check_report_columns(report.columns[len(leading) :])
    return report


def _report(
    promos: DataFrame,
    roster: DataFrame,
    lookups: Lookups,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    return (
        join_roster(
            roster, _enrich_placement(promos, lookups), ["station", *extra_join_keys]
        )
        .transform(join_translation, lookups.product_translations)
        .transform(report_measures)
        .transform(report_layout, extra_join_keys)
    )


def station_report(
    promos: DataFrame, lookups: Lookups, roster: DataFrame | None = None
) -> DataFrame:
    """Build the station report by left joining the roster to the promos.

    A roster row without promos appears once, with empty promo columns. Promos from stations not in
    the roster are dropped, and duplicate roster rows duplicate that station's promos. If given,
    ``roster`` overrides ``lookups.roster``.
    """
    roster = lookups.roster if roster is None else roster
    return _report(promos, roster.select(*ROSTER_COLUMNS), lookups)


def build_weekly_reports(
    promos: DataFrame, lookups: Lookups, mondays: Sequence[date]
) -> DataFrame:
    """Build the station reports for the given weeks in a single pass, keyed by ``week_start``."""
    weeks = exprs(week_start=f"explode({array_literal(mondays)})")
    roster = lookups.roster.select(*ROSTER_COLUMNS).withColumns(weeks)
    return _report(with_week_start(promos), roster, lookups, ["week_start"])
