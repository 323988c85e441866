"""Spot checks: inconsistent rows, duplicate detections and daily volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.calendar import (
    DAY_SECONDS,
    to_epoch_seconds,
    epoch_seconds_to_timestamp,
)
from airtally.functions.labels import IS_HOUSEHOLD
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import cast_measures
from airtally.operators.filters import filter_by_period, filter_valid_times
from airtally.operators.spots import count_spots, fill_missing_days, aggregate_per_spot
from airtally.periods import DateRange


def inconsistent_spots(dated_airings: DataFrame) -> DataFrame:
    """Return spots with no household row, a duplicate demo, or conflicting lengths or creatives."""
    flags = {
        "no_household": f"count_if({IS_HOUSEHOLD}) = 0",
        "repeated_demo": "count(demo) > count(DISTINCT demo)",
        "length_conflict": "min(duration_cml) IS DISTINCT FROM max(duration_cml)",
        "creative_conflict": "min(air_isci) IS DISTINCT FROM max(air_isci)",
    }
    typed_airings = cast_measures(dated_airings, ["duration_cml"])
    return aggregate_per_spot(typed_airings, feed_rows="count(*)", **flags).where(
        " OR ".join(flags)
    )


def _merge_bursts(bursts: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_at"
    new_burst_flag = (
        f"IF(first_at - lag(last_at) OVER ({window_spec}) <= {max_gap}, 0, 1)"
    )
    return (
        bursts.withColumns(exprs(opens=new_burst_flag))
        .withColumns(exprs(burst=f"sum(opens) OVER ({window_spec})"))
        .groupBy(*keys, "burst")
        .agg(
            *aliased_columns(
                first_at="min(first_at)", last_at="max(last_at)", spots="sum(spots)"
            )
        )
        .drop("burst")
    )


def double_detections(dated_airings: DataFrame, max_gap: int = 5) -> DataFrame:
    """Find bursts of consecutive spots at most ``max_gap`` seconds apart, per station and product.

    Spots are sessionized per day first, so no task sorts a high-volume station's full history.
    Only bursts near midnight, at most two per day, are then merged across days.
    """
    aired_at = to_epoch_seconds("air_date", "air_second")
    spots = filter_valid_times(
        aggregate_per_spot(dated_airings.where("station IS NOT NULL"))
    ).withColumns(exprs(first_at=aired_at, last_at=aired_at, spots="1L"))
    is_near_midnight = (
        f"(first_at < {to_epoch_seconds('air_date', str(max_gap))}"
        f" OR last_at >= {to_epoch_seconds('air_date', str(DAY_SECONDS - max_gap))})"
    )
    daily_bursts = (
        _merge_bursts(spots, ["station", "product", "air_date"], max_gap)
        .where(f"spots > 1 OR {is_near_midnight}")
        .withColumns(exprs(settled_day=f"IF({is_near_midnight}, NULL, air_date)"))
    )
    return (
        _merge_bursts(daily_bursts, ["station", "product", "settled_day"], max_gap)
        .where("spots > 1")
        .select(
            "station",
            "product",
            *aliased_columns(
                first_at=epoch_seconds_to_timestamp("first_at"),
                last_at=epoch_seconds_to_timestamp("last_at"),
            ),
            "spots",
        )
    )


def detect_volume_anomalies(
    airings: DataFrame, period: DateRange, min_score: float = 4
) -> DataFrame:
    """Return the days on which a station's spot count is an outlier relative to its daily median.

    The score is measured in median absolute deviations (MAD), so an outage or a logging spike
    does not distort the baseline. Days without spots count as 0.
    """
    period_airings = filter_by_period(airings.where("station IS NOT NULL"), period)
    station_window = "OVER (PARTITION BY station)"
    return (
        fill_missing_days(
            count_spots(period_airings, ["station", "air_date"]), period.dates()
        )
        .withColumns(exprs(median_spots=f"median(spots) {station_window}"))
        .withColumns(
            exprs(
                spread=f"greatest(median(abs(spots - median_spots)) {station_window}, 1)"
            )
        )
        .withColumns(exprs(score="(spots - median_spots) / spread"))
        .where(f"abs(score) >= {min_score}")
    )
