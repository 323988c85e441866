"""Document-level quality rules and host-level quality filtering.

If a host serves mostly low-quality documents, all of its documents are rejected. Each host's
failure rate is shrunk toward the global rate using a beta prior fitted to the corpus, so that a
small sample, such as two failures in three pages, does not get a host blocked.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.arrays import span_mask, mix64, run_starts
from airtally.llm.documents import doc_id, text_or_empty
from airtally.llm.steps import store, materialize_with_metrics
from airtally.llm.words import Words, chunk_batches
from airtally.operators.joins import size_aware_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length, document repetition and host failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_host_failure_rate: float = 0.5


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    doc_indices = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()
    line_keys = np.sort(
        doc_indices << 32
        | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(line_keys[~run_starts(line_keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices, starts = words.windows(REPEAT_WORDS)
    window_hashes = words.gram_hashes(REPEAT_WORDS)[starts] + mix64(
        doc_indices.view(np.uint64)
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(~run_starts(window_hashes[order]))
    starts = starts[order[np.append(duplicate_indices, duplicate_indices - 1)]]
    return words.count_words(span_mask(len(words), starts, starts + REPEAT_WORDS))


def _compute_measures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        excluded_bytes = words.count_bytes(~words.in_word | (words.data >> 6 == 0b10))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "host": chunk["host"],
                "n_words": words.counts,
                "word_chars": np.diff(words.byte_offsets) - excluded_bytes,
                "n_symbols": words.count_bytes(_IS_SYMBOL[words.data]),
                "n_dup_lines": _count_duplicate_lines(chunk["text"]),
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def fit_beta_prior(
    hosts: int,
    documents: float,
    failures: float,
    squared_documents: float,
    weighted_squares: float,
) -> tuple[float, float]:
    """Estimate ``(alpha, beta)`` for host failure rates by the beta-binomial method of moments.

    The last two arguments are the sums of ``documents ** 2`` and ``failures ** 2 / documents``
    over all hosts. The prior strength is at least one document, and equals the corpus size when
    the hosts show no overdispersion.
    """
    if not hosts:
        return 0.5, 0.5
    mean = failures / documents
    expected_variation = mean * (1 - mean) * (hosts - 1)
    excess_variation = weighted_squares - mean * failures - expected_variation
    max_excess = (
        mean * (1 - mean) * (documents - squared_documents / documents)
        - expected_variation
    )
    strength = (
        min(max(max_excess / excess_variation - 1, 1), documents)
        if excess_variation > 1e-9
        else documents
    )
    return mean * strength, (1 - mean) * strength


def evaluate_quality(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, marking a row as kept if both it and its ``host`` pass the rules.

    Output columns: ``doc_id``; ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in
    a 5-gram repeated within the text); ``base_failed``; ``kept``; and ``host`` with its smoothed
    ``host_failure_rate`` and ``host_blocked``.

    Null text has no words and fails. Rows with a null host get only the document-level checks.
    Every row counts toward its host, including duplicates, and null ids are passed through. The
    text column is not shuffled.
    """
    host = col(host) if isinstance(host, str) else host
    input_df = docs.select(doc_id(), host.cast("string").alias("host"), text_or_empty())
    schema = ", ".join(
        ["doc_id long, host string", *(f"{name} long" for name in MEASURES)]
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    failure_columns = exprs(
        base_failed=f"n_words < {rules.min_words} OR {is_repetitive}"
    )
    doc_metrics = store(
        input_df.mapInArrow(_compute_measures, schema).withColumns(failure_columns),
        "quality",
    )

    count_exprs = aliased_columns(
        documents="count(*)", failures="count_if(base_failed)"
    )
    host_counts, moments = materialize_with_metrics(
        doc_metrics.where("host IS NOT NULL").groupBy("host").agg(*count_exprs),
        "hosts",
        hosts="count(*)",
        documents="sum(documents)",
        failures="sum(failures)",
        squared_documents="sum(pow(documents, 2))",
        weighted_squares="sum(pow(failures, 2) / documents)",
    )
    alpha, beta = fit_beta_prior(**moments)
    smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    host_rates = host_counts.select("host", smoothed_rate.alias("host_failure_rate"))
    is_blocked = f"coalesce(host_failure_rate > {rules.max_host_failure_rate}, false)"
    return size_aware_join(
        doc_metrics, host_rates, "host", salt_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        *MEASURES,
        "base_failed",
        f"NOT (base_failed OR {is_blocked}) AS kept",
        "host",
        "host_failure_rate",
        f"{is_blocked} AS host_blocked",
    )
