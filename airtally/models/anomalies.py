"""Score and rank airings by how anomalous they are for their station.

The anomaly score is the sum of four components. Each is a *surprise* (a negative log-likelihood),
so they share a common scale:

- time: how rarely the station airs promos in this hour.
- length: how rarely the station airs promos of this length.
- rating: deviation from the rating expected for the audience, hour, station and program.
- impressions: deviation of viewers per rating point from the station's baseline for the audience.

Numeric values are compared after an inverse hyperbolic sine transform, which behaves like a
logarithm but is also defined for 0 and negative values. Stations with little or no history fall
back to the distribution across all stations. A component with unparseable inputs contributes 0;
row validation reports those inputs.
"""

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.models.additive import fit_additive
from airtally.operators.columns import cast_measures, parse_air_date, parse_air_seconds
from airtally.operators.joins import lookup_join
from airtally.operators.spots import SPOT_KEY
from airtally.sources.storage import materialize, materialize_and_measure

OUTPUT_COLUMNS = (
    *("row_id", "station", "product", "demo", "air_date", "air_time"),
    *("duration_cml", "act_ratings", "act_impression"),
)
SCORE_COMPONENTS = ("time", "length", "rating", "impressions")

# Smooth each station's distribution with this many pseudo-observations from the global one.
PRIOR_ROWS = 20
# Lengths are binned on a log scale with no upper limit; each bin is about 1/8 wider than the last.
BINS_PER_UNIT = 8
# Ratings below this are compared by their difference, and larger ones by their ratio.
RATING_SCALE = 0.1
# Upper bound on a rating that is reported as 0.00.
ROUNDED_TO_ZERO = 0.005
# Residuals are scored with a Student's t-distribution, whose heavy tails keep a single outlier
# from dominating the score.
DEGREES_OF_FREEDOM = 4
# Lower bound on the spread (about 5%), since ratings are reported to only two decimals.
MIN_SPREAD = 0.05


def _with_rarity(
    rows: DataFrame, history: DataFrame, column: str, name: str
) -> DataFrame:
    """Add ``name``, the log-likelihood ratio of the station's most frequent value to the row's value.

    Counts are leave-one-out, so a row does not inflate the frequency of its own value.
    """
    counts = history.where(f"{column} IS NOT NULL").groupBy("station", column).count()
    counts, count_metrics = materialize_and_measure(
        counts, "habits", n="coalesce(sum(count), 1)"
    )
    priors, prior_metrics = materialize_and_measure(
        counts.groupBy(column).agg(
            *aliased_columns(prior=f"sum(count) / {count_metrics['n']} * {PRIOR_ROWS}")
        ),
        "habits",
        prior="coalesce(max(prior), 1)",
    )
    max_prior = f"{prior_metrics['prior']!r}D"
    mode_count = (
        f"greatest(max(count - 1 + prior) OVER (PARTITION BY station), {max_prior})"
    )
    station_rarity = lookup_join(counts, priors, column).selectExpr(
        "station", column, f"ln({mode_count} / (count - 1 + prior)) AS {name}"
    )
    return (
        lookup_join(rows, materialize(station_rarity, "rarity"), ["station", column])
        .transform(lookup_join, priors, column)
        .withColumns(exprs(**{name: f"coalesce({name}, ln({max_prior} / prior))"}))
        .drop("prior")
    )


def _scaled_asinh(value: str, scale: str) -> str:
    """Return SQL for ``asinh(value / scale)`` that works even if the quotient would overflow."""
    half_sum = f"abs({value}) / 2 + hypot({value} / 2, {scale} / 2)"
    return f"sign({value}) * (ln({half_sum}) - ln({scale} / 2))"


def _with_deviations(rows: DataFrame) -> DataFrame:
    """Add the ``rating_surprise`` and ``impressions_surprise`` columns."""
    targets = ("rating", "impressions")
    factors = ["demo", "air_hour", "station", "air_program"]
    rows = fit_additive(rows, targets, factors, SPOT_KEY).predict(rows)
    # 1.4826 times the median absolute deviation is a robust estimate of the standard deviation.
    spread_template = "greatest(1.4826D * percentile_approx(abs({0} - expected_{0}), 0.5, 1000), {1}D)"
    spreads = rows.agg(
        *aliased_columns(**{t: spread_template.format(t, MIN_SPREAD) for t in targets})
    ).first()
    surprise_exprs = {
        f"{t}_surprise": f"{(DEGREES_OF_FREEDOM + 1) / 2}D"
        f" * log1p(pow(({t} - expected_{t}) / {spreads[t]!r}D, 2) / {DEGREES_OF_FREEDOM})"
        for t in targets
    }
    return rows.withColumns(exprs(**surprise_exprs))


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add ``anomaly_rank``, where 1 is the highest score and ties share a rank.

    Ranks are derived from row counts per score to avoid a global sort. Scores are logarithms
    rounded to three decimals, so they fall into a few dozen integer buckets with at most 1,000
    distinct scores each.
    """
    score_counts = scored_df.groupBy("anomaly_score").agg(
        *aliased_columns(n="count(*)")
    )
    score_counts = materialize(score_counts, "scores").selectExpr(
        "*", "int(anomaly_score) AS band"
    )
    bucket_counts = dict(score_counts.groupBy("band").sum("n").collect())
    buckets = range(max(bucket_counts, default=0) + 1)
    rank_offsets = ", ".join(
        f"{sum(n for b, n in bucket_counts.items() if b > bucket)}L"
        for bucket in buckets
    )
    higher_in_bucket = "sum(n) OVER (PARTITION BY band ORDER BY anomaly_score DESC) - n"
    rank_expr = f"array({rank_offsets})[band] + {higher_in_bucket} + 1 AS anomaly_rank"
    return lookup_join(
        scored_df, score_counts.selectExpr("anomaly_score", rank_expr), "anomaly_score"
    )


def score_airings(airings: DataFrame) -> DataFrame:
    """Return each airing with its score components, ``anomaly_score``, ``main_reason`` and rank."""
    # Attribute a negative rating to the rating component only. Zero impressions at a rating of 0
    # are not an impressions anomaly.
    viewers = "IF(act_ratings < 0, abs(act_impression), act_impression)"
    viewers_per_point = _scaled_asinh(
        viewers, f"greatest(abs(act_ratings), {ROUNDED_TO_ZERO}D)"
    )
    has_nonzero_measure = "abs(act_ratings) + abs(act_impression) > 0"
    features = materialize(
        cast_measures(parse_air_seconds(parse_air_date(airings))).select(
            *OUTPUT_COLUMNS,
            "air_program",
            *aliased_columns(
                air_hour="air_second DIV 3600",
                length_band=f"bigint(round({BINS_PER_UNIT} * {_scaled_asinh('duration_cml', '1D')}))",
                rating=_scaled_asinh("act_ratings", f"{RATING_SCALE}D"),
                impressions=f"IF({has_nonzero_measure}, {viewers_per_point}, NULL)",
            ),
        ),
        "anomaly-features",
    )
    surprise_columns = [f"{component}_surprise" for component in SCORE_COMPONENTS]
    reason_structs = ", ".join(
        f"struct({c}_surprise AS surprise, '{c}' AS reason)" for c in SCORE_COMPONENTS
    )
    scored_df = (
        _with_deviations(features)
        .transform(_with_rarity, features, "air_hour", "time_surprise")
        .transform(_with_rarity, features, "length_band", "length_surprise")
        .select(*OUTPUT_COLUMNS, *surprise_columns)
        .fillna(0.0, surprise_columns)
        .withColumns(exprs(anomaly_score=f"round({' + '.join(surprise_columns)}, 3)"))
        .withColumns(
            exprs(
                main_reason=f"IF(anomaly_score > 0, greatest({reason_structs}).reason, NULL)"
            )
        )
    )
    return _with_rank(scored_df)
