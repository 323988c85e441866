"""Forecast daily spot counts per station, as a reference for detecting under-delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame

from airtally.functions.calendar import in_period
from airtally.functions.sql import exprs, literal, aliased_columns
from airtally.operators.spots import count_spots, fill_missing_days
from airtally.periods import DateRange
from airtally.sources.storage import materialize_and_measure


def _with_weights(
    history: DataFrame, week: DateRange, half_weight_weeks: float
) -> DataFrame:
    """Add ``weekday`` and a strictly positive ``weight`` to each historical day.

    The weight decays with age. It also decreases with the day's deviation from the weekday median,
    as under a pseudo-Huber loss, so that a single outlier does not inflate the forecast.
    """
    scaled_age = f"datediff({literal(week.start)}, air_date) / {7 * half_weight_weeks}D"
    weight = (
        f"1 / (1 + pow({scaled_age}, 2)) / hypot(1, (spots - usual) / (2 * usual + 10))"
    )
    return (
        history.withColumns(exprs(weekday="weekday(air_date)"))
        .withColumns(exprs(usual="median(spots) OVER (PARTITION BY station, weekday)"))
        .withColumns(exprs(weight=weight))
    )


def _predict_weekday_spots(history: DataFrame) -> DataFrame:
    """Return ``predicted_spots`` per station and ``weekday`` from weighted daily counts.

    Each weekday mean is shrunk toward the station's overall mean. The more the variance between
    the station's weekdays exceeds sampling noise, the less shrinkage is applied.
    """
    station_window = "OVER (PARTITION BY station)"
    noise_ratio = (
        f"try_divide(avg(noise) {station_window}, var_samp(level) {station_window})"
    )
    weekday_weight = f"greatest(1 - {noise_ratio}, 0)"
    weighted_mean = "sum(weight * spots) / sum(weight)"
    variance = f"sum(weight * spots * spots) / sum(weight) - pow({weighted_mean}, 2)"
    effective_days = "sum(weight) * sum(weight) / sum(weight * weight)"
    return (
        history.groupBy("station", "weekday")
        .agg(
            *aliased_columns(
                level=weighted_mean,
                noise=f"try_divide({variance}, {effective_days} - 1)",
            )
        )
        .withColumns(
            exprs(overall=f"avg(level) {station_window}", trust=weekday_weight)
        )
        .selectExpr(
            "station",
            "weekday",
            "overall + trust * (level - overall) AS predicted_spots",
        )
    )


def forecast_volume(
    promos: DataFrame, week: DateRange, half_weight_weeks: float = 8
) -> DataFrame:
    """Return predicted and actual spots for each day of ``week``, for stations with earlier airings.

    The model trains on every earlier day with at least one spot in the feed; a day that is
    ``half_weight_weeks`` weeks old gets half weight. ``last_week_spots``, the count seven days
    earlier, is the seasonal naive baseline.
    """
    is_historical = f"air_date < {literal(week.start)}"
    daily_counts, metrics = materialize_and_measure(
        count_spots(promos.where("station IS NOT NULL"), ["station", "air_date"]),
        "daily-spots",
        live_days=f"collect_set(IF({is_historical}, air_date, NULL))",
    )
    historical_counts = daily_counts.where(is_historical)
    history = fill_missing_days(
        historical_counts, sorted(metrics["live_days"]) or [week.start]
    )
    weekday_predictions = _predict_weekday_spots(
        _with_weights(history, week, half_weight_weeks)
    )
    period_with_lookback = DateRange(week.start - timedelta(weeks=1), week.end)
    return (
        fill_missing_days(
            daily_counts.join(historical_counts.select("station"), "station", "semi"),
            period_with_lookback.dates(),
        )
        .withColumns(
            exprs(
                last_week_spots="lag(spots, 7) OVER (PARTITION BY station ORDER BY air_date)",
                weekday="weekday(air_date)",
            )
        )
        .where(in_period("air_date", week))
        .join(weekday_predictions, ["station", "weekday"], "left")
        .selectExpr(
            "station",
            "air_date",
            "spots AS actual_spots",
            "last_week_spots",
            "greatest(predicted_spots, 0D) AS predicted_spots",
        )
    )
