"""Approximate aggregations that scan the promos once and shuffle only sketches."""

import math

from pyspark.sql import DataFrame

from airtally.functions.labels import IS_HOUSEHOLD
from airtally.functions.sql import aliased_columns
from airtally.functions.text import is_blank
from airtally.operators.columns import cast_measures, with_week_start
from airtally.operators.dayparts import assign_daypart
from airtally.operators.lookups import join_timezone
from airtally.operators.spots import SPOT_KEY

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
DISTINCT_PRECISION = 13
# Limits the relative rank error of quantiles to 1/2000.
QUANTILE_ACCURACY = 2000


def estimate_spot_counts(promos: DataFrame) -> DataFrame:
    """Estimate distinct spots and creatives per product and week.

    A null grouping column marks a total across that dimension. Totals merge the weekly sketches,
    so each row is sketched once instead of four times.
    """
    # xxhash64 skips nulls, so hash a null indicator for each key column as well.
    spot_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in SPOT_KEY)})"
    )
    creative_hash = "IF(air_isci IS NULL, NULL, xxhash64(air_isci))"
    sketches = (
        with_week_start(promos)
        .groupBy("product", "week_start")
        .agg(
            *aliased_columns(
                spots=f"hll_sketch_agg({spot_hash}, {DISTINCT_PRECISION})",
                creatives=f"hll_sketch_agg({creative_hash}, {DISTINCT_PRECISION})",
            )
        )
    )
    estimates = aliased_columns(
        approx_spots="hll_sketch_estimate(hll_union_agg(spots))",
        approx_creatives="hll_sketch_estimate(hll_union_agg(creatives))",
    )
    grouping_sets = [["product", "week_start"], ["product"], ["week_start"]]
    grouped_df = sketches.groupingSets(grouping_sets, "product", "week_start").agg(
        *estimates
    )
    return grouped_df.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def estimate_rating_quantiles(
    promos: DataFrame, markets: DataFrame, dayparts: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 ratings per daypart and audience, ignoring unparseable values."""
    quantiles = (
        f"percentile_approx(act_ratings, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        cast_measures(promos, ["act_ratings"])
        .transform(join_timezone, markets)
        .transform(assign_daypart, dayparts)
        .groupBy("daypart", "demo")
        .agg(*aliased_columns(rated_rows="count(act_ratings)", q=quantiles))
        .where("rated_rows > 0")
        .selectExpr(
            "daypart", "demo", "rated_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_creatives(
    promos: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return creatives that account for at least ``min_share`` of a week's household rows.

    There are no false negatives, and any false positive is within ``tolerance`` of ``min_share``.
    Counts come from a frequent-items sketch whose size is independent of creative cardinality.
    """
    # With m counters the error is at most 3.5/m of the rows. Limit it to half the tolerance.
    num_counters = math.ceil(2 * 3.5 / tolerance)
    num_candidates = math.ceil(1 / (min_share - tolerance))
    top_k_expr = (
        f"approx_top_k(air_isci, {num_candidates}, {max(num_counters, num_candidates)})"
    )
    return (
        with_week_start(promos.where(f"{IS_HOUSEHOLD} AND NOT {is_blank('air_isci')}"))
        .groupBy("week_start")
        .agg(*aliased_columns(week_rows="count(*)", top=top_k_expr))
        .selectExpr("week_start", "inline(top) AS (air_isci, approx_rows)", "week_rows")
        .where(f"approx_rows >= {min_share - tolerance / 2}D * week_rows")
    )
