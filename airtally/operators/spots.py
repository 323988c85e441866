"""Aggregate feed rows to spots.

A feed has one row per airing *and audience*, so counts and durations must be deduplicated by spot.
The spot key is station, parsed date, raw time string and product; nulls compare equal. All
aggregations here are hash aggregations with a map-side combine. Grouping by spot first also
spreads a skewed station or product across all tasks before the final aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from airtally.functions.sql import array_literal, aliased_columns
from airtally.operators.columns import zero_fill

SPOT_KEY = ("station", "air_date", "air_time", "product")


def aggregate_per_spot(
    rows: DataFrame, extra_keys: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Group by the spot key and ``extra_keys``, and compute the given SQL aggregates."""
    keys = list(dict.fromkeys([*SPOT_KEY, *extra_keys]))
    if not measures:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(*aliased_columns(**measures))


def count_spots(rows: DataFrame, keys: Sequence[str], name: str = "spots") -> DataFrame:
    """Count the distinct spots in each group."""
    return (
        aggregate_per_spot(rows, keys)
        .groupBy(*keys)
        .agg(*aliased_columns(**{name: "count(*)"}))
    )


def compute_spot_totals(
    rows: DataFrame, keys: Sequence[str], conditions: Sequence[str] = ()
) -> DataFrame:
    """Compute the dashboard's three measures for each group.

    ``aired`` counts spots, ``length_min`` sums each spot's maximum duration, and ``trp`` sums the
    ratings of all rows. Unparseable numbers count as 0.

    Each SQL predicate in ``conditions`` adds filtered totals in the same pass: ``aired_0``,
    ``length_min_0`` and ``trp_0`` for the first, and so on. If no rows match, the count is 0 and
    the sums are null.
    """
    spot_aggs = {"length_sec": "max(duration_cml)", "trp": "sum(act_ratings)"}
    group_aggs = {
        "aired": "count(*)",
        "length_min": "sum(length_sec) / 60",
        "trp": "sum(trp)",
    }
    for n, condition in enumerate(conditions):
        spot_aggs[f"length_sec_{n}"] = f"max(duration_cml) FILTER (WHERE {condition})"
        spot_aggs[f"trp_{n}"] = f"sum(act_ratings) FILTER (WHERE {condition})"
        group_aggs[f"aired_{n}"] = f"count(length_sec_{n})"
        group_aggs[f"length_min_{n}"] = f"sum(length_sec_{n}) / 60"
        group_aggs[f"trp_{n}"] = f"sum(trp_{n})"
    spots = aggregate_per_spot(
        zero_fill(rows, ["duration_cml", "act_ratings"]), keys, **spot_aggs
    )
    return spots.groupBy(*keys).agg(*aliased_columns(**group_aggs))


def distinct_spots(rows: DataFrame) -> DataFrame:
    """Return one row per spot, with its ``feed_rows``, ``demos``, ``length_sec`` and ``trp``."""
    return aggregate_per_spot(
        zero_fill(rows, ["duration_cml", "act_ratings"]),
        feed_rows="count(*)",
        demos="count(DISTINCT demo)",
        length_sec="max(duration_cml)",
        trp="sum(act_ratings)",
    )


def fill_missing_days(daily_counts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per input station and date in ``days``, filling missing ``spots`` with 0."""
    calendar = array_literal(days)
    entry = f"IF(array_contains({calendar}, air_date), struct(air_date, spots), NULL)"
    return (
        daily_counts.groupBy("station")
        .agg(*aliased_columns(spots_on=f"map_from_entries(collect_list({entry}))"))
        .selectExpr("*", f"explode({calendar}) AS air_date")
        .selectExpr("station", "air_date", "coalesce(spots_on[air_date], 0) AS spots")
    )
