"""Delivery metrics by station: roster hierarchy rollups, overnight share and spot separation."""

from pyspark.sql import DataFrame

from airtally.functions.calendar import is_overnight, to_epoch_seconds
from airtally.functions.parsing import parse_integer
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import parse_air_seconds, with_week_start, zero_fill
from airtally.operators.filters import filter_valid_times
from airtally.operators.joins import lookup_join
from airtally.operators.lookups import join_weekbreak
from airtally.operators.roster import on_roster
from airtally.operators.spots import aggregate_per_spot

HIERARCHY = ("affiliation", "roster_market", "station")


def delivery_rollup(
    promos: DataFrame, roster: DataFrame, weekbreaks: DataFrame
) -> DataFrame:
    """Roll up totals by station, market, affiliation and overall (``group_depth`` 3 down to 0).

    Each spot belongs to one station, so spots are pre-aggregated by station and then summed over
    each group's distinct stations. Ratings and impressions count once per roster row, as in the
    report.
    """
    enriched_df = (
        on_roster(promos, roster)
        .transform(join_weekbreak, weekbreaks)
        .transform(zero_fill, ["duration_cml", "act_ratings", "act_impression"])
    )
    measures = {
        "length_sec": "max(duration_cml)",
        "weekday_sec": f"max(IF({parse_integer('day_num')} = 1, duration_cml, 0D))",
        "trp": "sum(act_ratings)",
        "timp": "sum(act_impression)",
    }
    station_totals = (
        aggregate_per_spot(enriched_df, **measures)
        .groupBy(*aliased_columns(member="station"))
        .agg(
            *aliased_columns(
                aired="count(*)", **{name: f"sum({name})" for name in measures}
            )
        )
    )
    depth_expr = f"int({' + '.join(f'(1 - grouping({level}))' for level in HIERARCHY)})"
    memberships = (
        roster.withColumns(exprs(member="station"))
        .rollup("member", *HIERARCHY)
        .agg(*aliased_columns(group_depth=depth_expr, roster_rows="count(*)"))
    )
    return (
        lookup_join(station_totals, memberships, "member", "inner")
        .groupBy("group_depth", *HIERARCHY)
        .agg(
            *aliased_columns(
                aired="sum(aired)",
                length_min="sum(length_sec) / 60",
                weekday_min="sum(weekday_sec) / 60",
                trp="sum(trp * roster_rows)",
                timp="sum(timp * roster_rows)",
            )
        )
    )


def overnight_share(dated_airings: DataFrame) -> DataFrame:
    """Aggregate overnight spots and minutes, which the report excludes, per station and week."""
    valid_df = zero_fill(dated_airings.where("station IS NOT NULL"), ["duration_cml"])
    overnight_expr = is_overnight("air_time")
    return (
        aggregate_per_spot(valid_df, length_sec="max(duration_cml)")
        .transform(parse_air_seconds)
        .transform(with_week_start)
        .groupBy("station", "week_start")
        .agg(
            *aliased_columns(
                spots="count(*)",
                overnight_spots=f"count_if({overnight_expr})",
                untimed_spots="count_if(air_second IS NULL)",
                overnight_share=f"count_if({overnight_expr}) / count(*)",
                overnight_min=f"sum(IF({overnight_expr}, length_sec, 0D)) / 60",
            )
        )
    )


def spot_separation(dated_airings: DataFrame, tight_seconds: int = 900) -> DataFrame:
    """Summarize the gaps between consecutive distinct air times per station, product and week.

    The window is partitioned by day, so each partition has at most one row per second of the day,
    regardless of the station's airing volume. Each day's first gap is computed separately from the
    daily first and last timestamps.
    """
    day_keys = ["station", "product", "air_date"]
    air_times = (
        filter_valid_times(dated_airings.where("station IS NOT NULL"))
        .select(
            *day_keys,
            *aliased_columns(aired_at=to_epoch_seconds("air_date", "air_second")),
        )
        .distinct()
    )
    prev_last_at = "lag(last_at) OVER (PARTITION BY station, product ORDER BY air_date)"
    first_gaps = (
        air_times.groupBy(*day_keys)
        .agg(
            *aliased_columns(
                first_at="min(aired_at)", last_at="max(aired_at)", moments="count(*)"
            )
        )
        .selectExpr(*day_keys, f"first_at - {prev_last_at} AS gap", "moments")
    )
    prev_aired_at = (
        f"lag(aired_at) OVER (PARTITION BY {', '.join(day_keys)} ORDER BY aired_at)"
    )
    return (
        air_times.selectExpr(*day_keys, f"aired_at - {prev_aired_at} AS gap")
        .unionByName(first_gaps, allowMissingColumns=True)
        .transform(with_week_start)
        .groupBy("station", "product", "week_start")
        .agg(
            *aliased_columns(
                moments="sum(moments)",
                tight_gaps=f"count_if(gap < {tight_seconds})",
                min_gap_sec="min(gap)",
                # The exact median stores a count per distinct gap, at most about 1,100 per week.
                median_gap_sec="median(gap)",
            )
        )
    )
