"""Predefined delivery analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import orders, owners, products, sketches, stations
from airtally.periods import SEASON, DateRange
from airtally.sources.tables import Tables


def daypart_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's weekly mix of dayparts: spots, minutes and household rating points."""
    tables = Tables(spark, data_dir)
    return products.daypart_delivery(tables.promos(), tables.markets, tables.dayparts)


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product from week to week: spots, their change, and cumulative rating points."""
    return products.weekly_trend(Tables(spark, data_dir).promos())


def product_clearance(
    spark: SparkSession, data_dir: str, period: DateRange = SEASON
) -> DataFrame:
    """Return the weekly share of each affiliation's stations that aired each product."""
    tables = Tables(spark, data_dir)
    weeks = DateRange(
        DateRange.week_of(period.start).start, DateRange.week_of(period.end).end
    )
    return products.clearance(
        tables.promos(weeks), tables.tracked_products, tables.roster, period
    )


def top_programs(
    spark: SparkSession, data_dir: str, per_product: int = 10
) -> DataFrame:
    """Return each product's top programs by household impressions."""
    return products.top_programs(Tables(spark, data_dir).promos(), per_product)


def creative_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creative's date range, station count, most common title and share of spots."""
    return products.creative_rotation(Tables(spark, data_dir).promos())


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station owners by the number of promos aired each week."""
    tables = Tables(spark, data_dir)
    return owners.build_owner_scorecard(tables.promos(), tables.station_owners)


def owner_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly delivery by the station's owner as of each air date."""
    tables = Tables(spark, data_dir)
    return owners.delivery_as_of(
        tables.promos(), tables.roster_changes, tables.station_owners
    )


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by station, market, affiliation and overall without double-counting spots."""
    tables = Tables(spark, data_dir)
    return stations.delivery_rollup(tables.promos(), tables.roster, tables.weekbreaks)


def overnight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each station's promos in the overnight hours excluded from the report."""
    return stations.overnight_share(Tables(spark, data_dir).dated_airings())


def spot_separation(
    spark: SparkSession, data_dir: str, tight_seconds: int = 900
) -> DataFrame:
    """Summarize the gaps between consecutive promos for the same station and product."""
    return stations.spot_separation(
        Tables(spark, data_dir).dated_airings(), tight_seconds
    )


def estimate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered against delivered spots and rating points per estimate, market and audience."""
    return orders.estimate_delivery(Tables(spark, data_dir).tracked_airings())


def buy_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airings whose day, time, creative or length does not match the order."""
    return orders.buy_compliance(Tables(spark, data_dir).dated_airings())


def approx_spot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct spots and creatives per product and week, with subtotals and a total."""
    return sketches.estimate_spot_counts(Tables(spark, data_dir).promos())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ratings per daypart and audience."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_rating_quantiles(
        tables.promos(), tables.markets, tables.dayparts
    )


def approx_frequent_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most frequent creatives with approximate row counts."""
    return sketches.find_frequent_creatives(Tables(spark, data_dir).promos())
