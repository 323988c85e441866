"""Impute ratings missing from the feed, which the report would otherwise count as 0."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, literal
from airtally.models.additive import fit_additive
from airtally.operators.columns import cast_measures, parse_air_seconds
from airtally.operators.spots import SPOT_KEY
from airtally.sources.storage import materialize_and_measure

log = logging.getLogger(__name__)

# Added before the log transform so that it is defined for a rating of 0.
RATING_OFFSET = 0.05
# A rating is a percentage of an audience.
MAX_RATING = 100
FACTORS = ("demo", "air_hour", "market_code", "station", "air_program", "estimate_band")


def log_rating(rating: str) -> str:
    """Return SQL for the model's log-transformed rating; null if the rating is negative or null."""
    return f"IF({rating} >= 0, ln({rating} + {RATING_OFFSET}), NULL)"


@dataclass(frozen=True)
class RatingPredictions:
    """Predicted ratings and the mean absolute errors on the holdout set (None if it is empty).

    ``guess_error`` is the error of a baseline that uses the order's estimate, falling back to the
    median training rating.
    """

    predictions: DataFrame
    model_error: float | None
    guess_error: float | None


def estimate_ratings(dated_airings: DataFrame, holdout_from: date) -> RatingPredictions:
    """Train on the rated rows before ``holdout_from`` and predict ratings for all other rows.

    ``row_role`` is ``holdout`` if a predicted row's rating is known, otherwise ``missing``. The
    actual ratings and impressions of predicted rows never leak into any prediction.
    """
    is_training_row = (
        f"coalesce(air_date < {literal(holdout_from)} AND act_ratings >= 0, false)"
    )
    features = cast_measures(
        parse_air_seconds(dated_airings), ["act_ratings", "est_ratings"]
    )
    features = features.withColumns(
        exprs(
            air_hour="air_second DIV 3600",
            estimate_band=f"floor(4 * {log_rating('est_ratings')})",
            level=log_rating("act_ratings"),
        )
    )
    model = fit_additive(features.where(is_training_row), ["level"], FACTORS, SPOT_KEY)
    median_rating = (
        features.where(is_training_row)
        .selectExpr("percentile_approx(act_ratings, 0.5)")
        .scalar()
    )
    inference_df = features.where(f"NOT {is_training_row}").withColumn(
        "median", median_rating
    )
    prediction_expr = (
        f"least(greatest(exp(expected_level) - {RATING_OFFSET}, 0), {MAX_RATING})"
    )
    predictions, errors = materialize_and_measure(
        model.predict(inference_df).selectExpr(
            "row_id",
            "IF(act_ratings >= 0, 'holdout', 'missing') AS row_role",
            "IF(act_ratings >= 0, act_ratings, NULL) AS actual_rating",
            f"{prediction_expr} AS predicted_rating",
            "coalesce(est_ratings, median) AS guess",
        ),
        "rating-estimates",
        model_error="avg(abs(predicted_rating - actual_rating))",
        guess_error="avg(abs(guess - actual_rating))",
    )
    log.info(
        "Mean error on the holdout: model %(model_error)s, guess %(guess_error)s",
        errors,
    )
    return RatingPredictions(predictions.drop("guess"), **errors)
