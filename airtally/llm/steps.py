"""Shared operator steps for materializing results and finding rows with duplicate keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from airtally.functions.sql import aliased_columns
from airtally.operators.joins import size_aware_join
from airtally.session import changed_settings
from airtally.sources.storage import materialize, materialize_and_measure

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so a pipeline only needs enough disk space
    for its largest step rather than for all steps combined.
    """
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, purpose)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize like :func:`store`, computing SQL aggregates over all rows in the same write."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize_and_measure(df, purpose, **metrics)


def find_duplicate_key_rows(
    df: DataFrame, key: str, order_by: Sequence[str], *, bounded_by: DataFrame
) -> DataFrame:
    """Return rows with duplicate keys, flagging each key's first by ``order_by`` as ``is_first``.

    The first position is partially aggregated before the shuffle and joined back with a salted
    join, so arbitrarily skewed keys are supported.
    """
    position = f"struct({', '.join(order_by)})"
    first_occurrences = (
        df.groupBy(key)
        .agg(*aliased_columns(first_place=f"min({position})", occurrences="count(*)"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    duplicates = size_aware_join(
        df,
        first_occurrences,
        key,
        "inner",
        salts=4,
        salt_by=order_by,
        bounded_by=bounded_by,
    )
    return duplicates.selectExpr(*df.columns, f"{position} = first_place AS is_first")


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once as ``name`` in ``body``, even inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
