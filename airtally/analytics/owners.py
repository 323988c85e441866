"""Promo delivery metrics by station owner."""

from pyspark.sql import DataFrame

from airtally.functions.labels import household_total, owner_label
from airtally.functions.sql import exprs, aliased_columns
from airtally.functions.text import trimmed_or_null
from airtally.operators.columns import with_owner_labels, with_week_start, zero_fill
from airtally.operators.lookups import join_owner
from airtally.operators.notices import IS_USABLE, get_latest_notices
from airtally.operators.spots import aggregate_per_spot


def build_owner_scorecard(promos: DataFrame, station_owners: DataFrame) -> DataFrame:
    """Rank owners by weekly spot count, with daily averages and household impressions."""
    spots = aggregate_per_spot(
        zero_fill(promos, ["air_count", "act_impression"]),
        units="max(air_count)",
        hh_timp=household_total("act_impression"),
    )
    return (
        spots.transform(join_owner, station_owners)
        .transform(with_owner_labels)
        .transform(with_week_start)
        .groupBy("week_start", "owner_label")
        .agg(
            *aliased_columns(
                stations="count(DISTINCT station)",
                aired="count(*)",
                avg_day="sum(units) / 7",
                hh_timp="sum(hh_timp)",
            )
        )
        .withColumns(
            exprs(week_rank="rank() OVER (PARTITION BY week_start ORDER BY aired DESC)")
        )
    )


def delivery_as_of(
    promos: DataFrame, notices: DataFrame, station_owners: DataFrame
) -> DataFrame:
    """Aggregate weekly delivery by the station's owner as of each air date.

    The owner comes from the latest notice at or before 00:00 on the air date, falling back to
    ``station_owners`` if there is none. The as-of join unions daily totals with notices and
    forward-fills the owner per station. Each window partition has at most two rows per date,
    regardless of the station's airing volume.
    """
    daily_totals = (
        zero_fill(promos, ["act_ratings"])
        .groupBy("station", "air_date")
        .agg(
            *aliased_columns(
                feed_rows="count(*)", hh_trp=household_total("act_ratings")
            )
        )
    )
    effective_date = "date_add(date(changed_at - INTERVAL 1 MICROSECOND), 1)"
    dated_notices = notices.where(IS_USABLE).withColumns(exprs(air_date=effective_date))
    new_owner = owner_label(
        f"IF(change_kind = 'put', {trimmed_or_null('roster_owner')}, NULL)"
    )
    owner_changes = get_latest_notices(
        dated_notices, ["station", "air_date"]
    ).selectExpr("station", "air_date", f"{new_owner} AS noticed_owner")
    forward_fill = (
        "last(noticed_owner) IGNORE NULLS OVER (PARTITION BY station ORDER BY air_date)"
    )
    return (
        daily_totals.unionByName(owner_changes, allowMissingColumns=True)
        .withColumns(exprs(noticed_owner=forward_fill))
        .where("feed_rows IS NOT NULL")
        .transform(join_owner, station_owners)
        .withColumns(
            exprs(group_owner="coalesce(noticed_owner, nullif(group_owner, ''))")
        )
        .transform(with_owner_labels)
        .transform(with_week_start)
        .groupBy("owner_label", "week_start")
        .agg(
            *aliased_columns(
                feed_rows="sum(feed_rows)",
                stations="count(DISTINCT station)",
                hh_trp="sum(hh_trp)",
            )
        )
    )
