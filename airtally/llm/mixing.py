"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its word count, every document is included twice. The remaining
0.4 is sampled with unequal inclusion probabilities, which grow with the square root of document
length so that short documents are the least likely to be repeated. The sample size is fixed up
front as the sum of the probabilities, and the documents with the lowest ratio of random odds to
inclusion odds are selected.

Fixing the document count does not fix the word count, so several samples are drawn and the one
closest to the target is kept. Each sample is defined by one cutoff rank per source. Cutoffs are
found with histograms, which avoids sorting a source in a single task or shuffling any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.documents import doc_id, row_struct, text_or_empty
from airtally.llm.steps import store
from airtally.llm.words import Words, text_slices
from airtally.sources.storage import temporary_scratch

# The recipe has one row per source and is broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 200_000

type Source = str | None
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

_SAMPLING_WEIGHT = "sqrt(size)"
_INCLUSION_PROBABILITY = f"least(1D, scale * {_SAMPLING_WEIGHT})"


def allocate_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's ``max_repeats``."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    words_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = words_left * active_weights[source] / weight_left
        targets[source] = min(share, Fraction(max_repeats * sizes[source]))
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def _compute_doc_sizes(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in text_slices(texts):
            counts[row_slice] = Words(texts[row_slice]).counts
        return pa.array(counts)

    return docs.select(
        *passthrough_cols,
        col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"),
        xxhash64(doc_id(), text_or_empty()).alias("ticket"),
    )


def _join_source_stats(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    lookup = broadcast(source_stats.withColumnRenamed("source", "listed"))
    return df.join(lookup, expr("source <=> listed"), "left").drop("listed")


def _pareto_rank(seed: int) -> str:
    """Return SQL for a document's Pareto ranking variable Q in a ``draw``, as Q / (1 + Q)."""
    uniform = (
        f"((shiftrightunsigned(xxhash64({seed}L, draw, ticket), 12) + 0.5D) / {2**52}D)"
    )
    numerator = f"{uniform} * (1 - {_INCLUSION_PROBABILITY})"
    return f"{numerator} / ({numerator} + (1 - {uniform}) * {_INCLUSION_PROBABILITY})"


def _with_probabilities(sizes: DataFrame, recipe: DataFrame) -> DataFrame:
    """Add the ``scale`` that yields ``remainder`` words in expectation, and the sample size ``n``.

    Long documents have their inclusion probability capped at 1. Each candidate length threshold
    for the cap gives a lower bound on the scale, and the correct threshold gives the exact value.
    """
    size_counts = (
        sizes.where("size > 0")
        .groupBy("source", "size")
        .agg(*aliased_columns(documents="count(*)"))
    )
    window = "OVER (PARTITION BY source ORDER BY size)"
    capped_words = f"source_size - sum(documents * size) {window}"
    scale_bound = f"(remainder - ({capped_words})) / sum(documents * size * {_SAMPLING_WEIGHT}) {window}"
    sampling_params = (
        _join_source_stats(size_counts, recipe)
        .where("remainder > 0")
        .withColumns(exprs(guess=scale_bound))
        .withColumns(exprs(scale="max(guess) OVER (PARTITION BY source)"))
        .withColumns(
            exprs(expected=f"sum(documents * {_INCLUSION_PROBABILITY}) {window}")
        )
        .groupBy("source")
        .agg(
            *aliased_columns(
                scale="max(scale)",
                n="bigint(round(max(expected)))",
                bins="greatest(512, ceil(sqrt(sum(documents))))",
            )
        )
    )
    return _join_source_stats(recipe, sampling_params)


def _with_cutoffs(
    sizes: DataFrame, recipe: DataFrame, seed: int, draws: int
) -> DataFrame:
    """Add the ``draw`` closest to the remainder, and its n-th smallest rank as ``cutoff``."""
    eligible = _join_source_stats(sizes, recipe).where("size > 0 AND n > 0")
    rank_cols = exprs(
        rank=_pareto_rank(seed), bin=f"floor({_pareto_rank(seed)} * bins)"
    )
    window = "OVER (PARTITION BY source, draw ORDER BY bin)"
    abs_error = "abs(words_below + words * needed / documents - remainder)"
    best_draws = (
        eligible.withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .withColumns(rank_cols)
        .groupBy("source", "n", "remainder", "draw", "bin")
        .agg(*aliased_columns(documents="count(*)", words="sum(size)"))
        .withColumns(
            exprs(
                needed=f"n - sum(documents) {window} + documents",
                words_below=f"sum(words) {window} - words",
            )
        )
        .where("needed BETWEEN 1 AND documents")
        .groupBy("source")
        .agg(
            *aliased_columns(
                best=f"min(struct({abs_error} AS miss, draw, bin, needed))"
            )
        )
        .selectExpr("source", "best.draw", "best.bin AS last_bin", "best.needed")
    )
    cutoffs = (
        _join_source_stats(eligible, best_draws)
        .withColumns(rank_cols)
        .where("bin = last_bin")
        .withColumns(
            exprs(position="row_number() OVER (PARTITION BY source ORDER BY rank)")
        )
        .where("position = needed")
        .selectExpr("source", "draw", "rank AS cutoff")
    )
    return _join_source_stats(recipe, store(cutoffs, "cutoffs"))


@dataclass(frozen=True)
class MixPlan:
    """The number of copies to emit of each document in the corpus passed to :func:`plan_mix`."""

    recipe: DataFrame
    seed: int

    def _copies(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        sampled = f"IF(size > 0 AND {_pareto_rank(self.seed)} <= cutoff, 1, 0)"
        copies = f"IF(size > 0, coalesce(whole_copies, 0), 0) + {sampled}"
        return _join_source_stats(
            _compute_doc_sizes(docs, passthrough_col), self.recipe
        ).withColumns(exprs(copies=copies))

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``copies`` and words ``taken``, with its source's size and target."""
        return self._copies(docs, doc_id()).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each full row emitted once per allocated copy."""
        allocated = self._copies(docs, row_struct())
        return allocated.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    draws: int = 32,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, weighted by ``source``.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    in code-point order, null last. Null is treated as a regular source. Sources without a weight
    and documents without words are excluded. No document appears more than ``max_repeats`` times.

    The random odds are a hash of the seed, id and text, so sampling is deterministic and tolerates
    null ids. Rows with the same id, text and source all count toward that source and get the same
    number of copies.
    """
    spark = docs.sparkSession
    with temporary_scratch(spark) as scratch:
        sizes = store(_compute_doc_sizes(docs), "sizes")
        source_sizes = dict(sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
        if callable(weights):
            weights = weights(
                sorted(source_sizes, key=lambda source: (source is None, source))
            )
        total = Fraction(share) * sum(source_sizes.values())
        targets = allocate_source_targets(source_sizes, weights, total, max_repeats)
        allocations = [
            divmod(targets[source], size or 1) for source, size in source_sizes.items()
        ]
        recipe = pa.table(
            {
                "source": pa.array(source_sizes.keys(), pa.string()),
                "source_size": pa.array(source_sizes.values(), pa.int64()),
                "target": pa.array(map(float, targets.values()), pa.float64()),
                "whole_copies": pa.array(
                    [copies for copies, _ in allocations], pa.int32()
                ),
                "remainder": pa.array(
                    [float(remainder) for _, remainder in allocations], pa.float64()
                ),
            }
        )
        recipe = store(
            _with_probabilities(sizes, spark.createDataFrame(recipe)), "recipe"
        )
        recipe = store(_with_cutoffs(sizes, recipe, seed, draws), "recipe")
        scratch.keep_latest()
    return MixPlan(recipe, seed)
