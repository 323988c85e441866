"""Entry points that run the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.models.anomalies import score_airings
from airtally.models.rating_effects import fit_rating_effects
from airtally.models.rating_gaps import estimate_ratings
from airtally.models.schedule_clusters import cluster_profiles, build_hourly_profiles
from airtally.models.volume_forecast import forecast_volume
from airtally.periods import LAST_WEEK, DateRange
from airtally.sources.tables import Tables


def station_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station and program effects on the household ratings of promos."""
    return fit_rating_effects(Tables(spark, data_dir).tracked_airings())


def rating_gap_model(
    spark: SparkSession, data_dir: str, holdout_from: date = LAST_WEEK.start
) -> DataFrame:
    """Predict ratings for rows that are missing one, and for a holdout set to evaluate the model."""
    return estimate_ratings(
        Tables(spark, data_dir).dated_airings(), holdout_from
    ).predictions


def station_schedule_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster roster stations by their hourly distribution of promos."""
    tables = Tables(spark, data_dir)
    return cluster_profiles(
        build_hourly_profiles(tables.dated_airings(), tables.roster), clusters
    )


def station_volume_forecast(
    spark: SparkSession, data_dir: str, period: DateRange = LAST_WEEK
) -> DataFrame:
    """Forecast each station's daily spot count in ``period`` from the preceding weeks."""
    return forecast_volume(Tables(spark, data_dir).promos(), period)


def airing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracked airings by how anomalous their time, length, rating and impressions are."""
    return score_airings(Tables(spark, data_dir).tracked_airings())
