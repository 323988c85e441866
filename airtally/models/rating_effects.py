"""Decompose household ratings into station and program effects.

The model is ``log rating = mean + station effect + program effect``, with every effect shrunk
toward 0 (ridge regression). Given the station effects, the program effects take one aggregation.
That leaves a linear system in the station effects, solved with the conjugate gradient variant of
Chronopoulos and Gear (1989), which needs one Spark action per iteration. Simply alternating
between the two factors would converge slowly when groups of stations share few programs.

The airings are scanned once. Iterations work on one row per observed (station, program) pair, and
all vectors stay distributed; only three scalars per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame

from airtally.errors import ConvergenceError
from airtally.functions.labels import IS_HOUSEHOLD
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import cast_measures
from airtally.operators.joins import lookup_join
from airtally.sources.storage import (
    materialize,
    materialize_and_measure,
    temporary_scratch,
)

MAX_STEPS = 500


def _union_and_sum(key: str, *parts: DataFrame) -> DataFrame:
    """Union ``parts``, allowing missing columns, and sum each column by ``key`` to avoid a join."""
    union_df = parts[0]
    for part in parts[1:]:
        union_df = union_df.unionByName(part, allowMissingColumns=True)
    return union_df.groupBy(key).agg(
        *aliased_columns(**{c: f"sum({c})" for c in union_df.columns if c != key})
    )


def _sum_per_program(
    pair_stats: DataFrame, programs: DataFrame, station_values: DataFrame
) -> DataFrame:
    """Add ``carried`` to each program: the sum of its stations' ``value``, weighted by row count."""
    joined_df = lookup_join(pair_stats, station_values, "station", "inner")
    return _union_and_sum(
        "program", programs, joined_df.selectExpr("program", "n * value AS carried")
    )


def _join_program_values(
    pair_stats: DataFrame, programs: DataFrame, program_values: DataFrame
) -> DataFrame:
    return lookup_join(
        pair_stats, program_values, "program", "inner", bounded_by=programs
    )


def _solve_station_effects(
    pair_stats: DataFrame, programs: DataFrame, weight: str, tolerance: float
) -> DataFrame:
    """Return each station's ``feed_rows`` and ``effect``, solved by preconditioned conjugate gradient."""
    program_means = programs.selectExpr("program", f"total / {weight} AS value")
    initial_residuals = _join_program_values(
        pair_stats, programs, program_means
    ).selectExpr("station", "n AS feed_rows", "total - n * value AS residual")
    stations = materialize(
        _union_and_sum("station", initial_residuals), "effects"
    ).withColumns(exprs(effect="0D", direction="0D", direction_image="0D"))
    scaled_residual = f"(residual / {weight})"
    scaled_residual_matvec = "(residual - echo)"
    previous = None
    for _ in range(MAX_STEPS):
        program_sums = _sum_per_program(
            pair_stats,
            programs,
            stations.selectExpr("station", f"{scaled_residual} AS value"),
        )
        program_values = program_sums.selectExpr(
            "program", f"carried / {weight} AS value"
        )
        cross_terms = _join_program_values(
            pair_stats, programs, program_values
        ).selectExpr("station", "n * value AS echo")
        stations, metrics = materialize_and_measure(
            _union_and_sum("station", stations, cross_terms),
            "effects",
            worst=f"coalesce(max(abs({scaled_residual})), 0D)",
            energy=f"sum(residual * {scaled_residual})",
            curvature=f"sum({scaled_residual_matvec} * {scaled_residual})",
        )
        if metrics["worst"] <= tolerance:
            return stations.select("station", "feed_rows", "effect")
        residual_norm_sq = metrics["energy"]
        beta = 0.0
        curvature = metrics["curvature"]
        if previous is not None:
            beta = residual_norm_sq / previous["energy"]
            curvature -= beta * residual_norm_sq / previous["step"]
        step_size = residual_norm_sq / curvature
        previous = {"energy": residual_norm_sq, "step": step_size}
        direction = f"({scaled_residual} + {beta!r}D * direction)"
        direction_matvec = f"({scaled_residual_matvec} + {beta!r}D * direction_image)"
        stations = stations.selectExpr(
            "station",
            "feed_rows",
            f"effect + {step_size!r}D * {direction} AS effect",
            f"residual - {step_size!r}D * {direction_matvec} AS residual",
            f"{direction} AS direction",
            f"{direction_matvec} AS direction_image",
        )
    raise ConvergenceError(
        f"the effects are not within {tolerance} after {MAX_STEPS} steps"
    )


def fit_rating_effects(
    airings: DataFrame, prior_rows: int = 5, tolerance: float = 8e-4
) -> DataFrame:
    """Return ``factor``, ``factor_value``, ``feed_rows`` and ``effect`` per station and per program.

    Within ``tolerance``, each effect equals the sum of its rows' partial residuals (centred log
    rating minus the other factor's effect), divided by ``feed_rows + prior_rows``.
    """
    household_airings = cast_measures(airings.where(IS_HOUSEHOLD), ["act_ratings"])
    pair_stats, metrics = materialize_and_measure(
        household_airings.selectExpr(
            "station", "air_program AS program", "ln(act_ratings) AS level"
        )
        .groupBy("station", "program")
        .agg(*aliased_columns(n="count(level)", total="sum(level)"))
        .where("n > 0 AND station IS NOT NULL AND program IS NOT NULL"),
        "effect-cells",
        mean="coalesce(try_divide(sum(total), sum(n)), 0D)",
    )
    pair_stats = pair_stats.withColumns(
        exprs(total=f"total - n * {metrics['mean']!r}D")
    )
    weight = f"(feed_rows + {prior_rows})"
    programs = materialize(
        _union_and_sum(
            "program", pair_stats.selectExpr("program", "n AS feed_rows", "total")
        ),
        "effects",
    )
    with temporary_scratch(airings.sparkSession) as scratch:
        stations = _solve_station_effects(pair_stats, programs, weight, tolerance)
        scratch.keep_latest()
    programs = _sum_per_program(
        pair_stats, programs, stations.selectExpr("station", "effect AS value")
    )
    program_effect = f"(total - carried) / {weight}"
    return stations.selectExpr(
        "'station' AS factor", "station AS factor_value", "feed_rows", "effect"
    ).union(programs.selectExpr("'program'", "program", "feed_rows", program_effect))
