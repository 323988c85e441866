"""Delivery metrics by product: dayparts, trend, clearance, programs and creatives.

Each function takes promos (see :func:`~airtally.operators.filters.filter_reportable`). Window
functions run only on aggregated rows, so partition sizes are bounded by the calendar or by a list
of dimension values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from airtally.functions.calendar import date_sequence
from airtally.functions.labels import IS_HOUSEHOLD, designation, household_total
from airtally.functions.sql import array_literal, exprs, aliased_columns
from airtally.functions.text import is_blank, trimmed
from airtally.operators.columns import with_week_start, zero_fill
from airtally.operators.dayparts import assign_daypart
from airtally.operators.joins import lookup_join
from airtally.operators.lookups import join_timezone
from airtally.operators.spots import aggregate_per_spot
from airtally.periods import DateRange
from airtally.sources.storage import checkpoint


def daypart_delivery(
    promos: DataFrame, markets: DataFrame, dayparts: DataFrame
) -> DataFrame:
    """Spots, minutes, household rating points and share of spots per week, product and daypart."""
    enriched_df = (
        promos.transform(join_timezone, markets)
        .transform(assign_daypart, dayparts)
        .transform(zero_fill, ["duration_cml", "act_ratings"])
    )
    spots = aggregate_per_spot(
        enriched_df,
        ["daypart"],
        length_sec="max(duration_cml)",
        hh_trp=household_total("act_ratings"),
    )
    share_expr = "aired / sum(aired) OVER (PARTITION BY week_start, product)"
    return (
        with_week_start(spots)
        .groupBy("week_start", "product", "daypart")
        .agg(
            *aliased_columns(
                aired="count(*)",
                length_min="sum(length_sec) / 60",
                hh_trp="sum(hh_trp)",
            )
        )
        .withColumns(exprs(aired_share=share_expr))
    )


def weekly_trend(promos: DataFrame) -> DataFrame:
    """Compute weekly delivery per product, with week-over-week change and running totals.

    Missing weeks between a product's first and last week are filled with zeros.
    """
    week_window = "OVER (PARTITION BY product ORDER BY week_start)"
    spots = aggregate_per_spot(
        zero_fill(promos, ["act_ratings"]), hh_trp=household_total("act_ratings")
    )
    return (
        with_week_start(spots)
        .groupBy("product", "week_start")
        .agg(*aliased_columns(aired="count(*)", hh_trp="sum(hh_trp)"))
        .withColumns(
            exprs(
                quiet_until=f"coalesce(lead(week_start) {week_window} - 7, week_start)"
            )
        )
        .withColumns(
            exprs(week=f"explode({date_sequence('week_start', 'quiet_until', 7)})")
        )
        .selectExpr(
            "product",
            "week AS week_start",
            "IF(week = week_start, aired, 0) AS aired",
            "IF(week = week_start, hh_trp, 0) AS hh_trp",
        )
        .selectExpr(
            "*",
            f"aired - lag(aired) {week_window} AS aired_change",
            f"sum(hh_trp) {week_window} AS running_hh_trp",
        )
    )


def clearance(
    promos: DataFrame, tracked_products: DataFrame, roster: DataFrame, season: DateRange
) -> DataFrame:
    """Compute the weekly share of each affiliation's stations that aired each tracked product.

    Combinations with no airings are included with a clearance of 0.
    """
    affiliates = (
        roster.where("station IS NOT NULL").select("affiliation", "station").distinct()
    )
    product_codes = tracked_products.agg(collect_set("product")).scalar()
    expected_df = (
        affiliates.groupBy("affiliation")
        .agg(*aliased_columns(roster_stations="count(*)"))
        .withColumn("codes", product_codes)
        .withColumns(exprs(product="explode(codes)"))
        .withColumns(exprs(week_start=f"explode({array_literal(season.mondays())})"))
        .drop("codes")
    )
    aired_df = (
        with_week_start(promos).select("week_start", "product", "station").distinct()
    )
    return (
        lookup_join(aired_df, affiliates, "station", "inner")
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("week_start", "product", "affiliation")
        .agg(
            *aliased_columns(
                roster_stations="max(roster_stations)", airing_stations="count(station)"
            )
        )
        .where("roster_stations IS NOT NULL")
        .withColumns(exprs(clearance="airing_stations / roster_stations"))
    )


def top_programs(promos: DataFrame, per_product: int = 10) -> DataFrame:
    """Return each product's top programs by household impressions, breaking ties by name.

    Spark applies the top-N limit within each task before shuffling for the ranking.
    """
    household_df = (
        promos.where(f"{IS_HOUSEHOLD} AND NOT {is_blank('air_program')}")
        .withColumns(exprs(air_program=trimmed("air_program")))
        .transform(zero_fill, ["act_impression"])
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY product ORDER BY hh_timp DESC, air_program)"
    )
    return (
        aggregate_per_spot(household_df, ["air_program"], timp="sum(act_impression)")
        .groupBy("product", "air_program")
        .agg(*aliased_columns(spots="count(*)", hh_timp="round(sum(timp), 2)"))
        .selectExpr(
            "product", f"{rank_expr} AS program_rank", "air_program", "spots", "hh_timp"
        )
        .where(f"program_rank <= {per_product}")
    )


def creative_rotation(promos: DataFrame) -> DataFrame:
    """Return each creative's date range, station count, most common title and product share."""
    valid_df = promos.where(f"NOT {is_blank('air_isci')}")
    creative_keys = ["product", "air_isci"]
    creative_stats = checkpoint(
        aggregate_per_spot(valid_df, creative_keys)
        .groupBy(*creative_keys)
        .agg(
            *aliased_columns(
                designation=designation("air_isci"),
                aired="count(*)",
                stations="count(DISTINCT station)",
                first_date="min(air_date)",
                last_date="max(air_date)",
            )
        )
    )
    titles = (
        valid_df.where(f"NOT {is_blank('isci_title')}")
        .groupBy(*creative_keys, "isci_title")
        .agg(*aliased_columns(title_rows="count(*)"))
        .groupBy(*creative_keys)
        .agg(
            *aliased_columns(
                usual_title="min_by(isci_title, struct(-title_rows, isci_title))"
            )
        )
    )
    totals = creative_stats.groupBy("product").agg(
        *aliased_columns(product_aired="sum(aired)")
    )
    return (
        lookup_join(
            creative_stats.join(titles, creative_keys, "left"), totals, "product"
        )
        .withColumns(exprs(aired_share="aired / product_aired"))
        .drop("product_aired")
    )
