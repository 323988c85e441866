"""Additive model that predicts a numeric target as a sum of effects, one per categorical factor.

Ratings are roughly multiplicative in audience, hour, station and program, so log ratings suit an
additive model. Effects are stored as one DataFrame per factor, so the model scales to any number
of stations and programs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.joins import size_aware_join
from airtally.sources.storage import materialize, materialize_and_measure

# Shrink each effect toward 0 by adding this many pseudo-observations with a residual of 0.
PRIOR_ROWS = 2


def _add_effects(
    df: DataFrame, factor: str, effects_df: DataFrame, targets: Sequence[str]
) -> DataFrame:
    prediction_exprs = {
        f"expected_{t}": f"expected_{t} + coalesce(effect_{t}, 0)" for t in targets
    }
    joined_df = size_aware_join(df, effects_df, factor).withColumns(
        exprs(**prediction_exprs)
    )
    return joined_df.drop(*(f"effect_{t}" for t in targets))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: each target's global mean and, per factor, a table of effects on all targets."""

    means: Mapping[str, float]
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add non-null ``expected_<target>`` columns. Null or unseen factor values have no effect."""
        mean_exprs = {
            f"expected_{target}": f"{mean!r}D" for target, mean in self.means.items()
        }
        df = df.withColumns(exprs(**mean_exprs))
        for factor, effects_df in self.effects.items():
            df = _add_effects(df, factor, effects_df, list(self.means))
        return df


def fit_additive(
    df: DataFrame,
    targets: Sequence[str],
    factors: Sequence[str],
    key_columns: Sequence[str],
) -> AdditiveModel:
    """Fit each factor in turn to the residuals of the previous factors, ignoring null targets.

    Rows are deduplicated on the factors, targets and ``key_columns``, then weighted equally. The
    input is scanned once and aggregated to means per combination of factor values. List
    coarse-grained factors first.
    """
    observations = df.select(
        *dict.fromkeys([*factors, *targets, *key_columns])
    ).distinct()
    agg_exprs = {f"weight_{t}": f"count({t})" for t in targets} | {
        t: f"avg({t})" for t in targets
    }
    group_stats, means = materialize_and_measure(
        observations.groupBy(*factors).agg(*aliased_columns(**agg_exprs)),
        "model-cells",
        **{
            t: f"coalesce(try_divide(sum(weight_{t} * {t}), sum(weight_{t})), 0D)"
            for t in targets
        },
    )
    effect_template = "sum(weight_{0} * ({0} - expected_{0})) / (sum(weight_{0}) + {1})"
    effect_exprs = {
        f"effect_{t}": effect_template.format(t, PRIOR_ROWS) for t in targets
    }
    group_stats = AdditiveModel(means, {}).predict(group_stats)
    effects = {}
    for factor in factors:
        effects_df = group_stats.groupBy(factor).agg(*aliased_columns(**effect_exprs))
        effects[factor] = materialize(effects_df, "model-effects")
        group_stats = _add_effects(group_stats, factor, effects[factor], targets)
    return AdditiveModel(means, effects)
