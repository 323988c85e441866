"""Detect and remove duplicate rows: those with identical raw strings in all feed columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import evaluate_once
from airtally.operators.joins import bloom_might_contain
from airtally.schema import FEED_COLUMNS


def row_digest(values: Iterable[str]) -> str:
    """Return SQL for the SHA-256 of the values as strings, distinguishing null from ''."""
    # Bytes FE and FF never occur in UTF-8, so they are safe as a null marker and field separator.
    fields = ", ".join(f"coalesce(string({value}), string(X'FE'))" for value in values)
    # The digest is never null. Marking it non-nullable stops joins recomputing it for a null check.
    return f"coalesce(unhex(sha2(concat_ws(string(X'FF'), {fields}), 256)), X'')"


def copies_per_file(airings: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and minimum ``row_id`` per ``digest`` and ``file_name``.

    A 32-byte digest is shuffled instead of 33 string columns, and duplicates are counted map-side,
    so even a heavily duplicated row does not skew the shuffle.
    """
    return (
        airings.selectExpr(
            f"{row_digest(FEED_COLUMNS)} AS digest", "file_name", "row_id"
        )
        .groupBy("digest", "file_name")
        .agg(*aliased_columns(copies="count(*)", row_id="min(row_id)"))
    )


def deduplicate_airings(airings: DataFrame, *, whole_rows: bool = False) -> DataFrame:
    """Deduplicate airings, keeping the lowest ``row_id``, and add ``copies`` and ``files`` counts.

    Most rows are unique, so an 8-byte fingerprint selects candidate duplicates and only those are
    shuffled. With ``whole_rows``, the comparison reuses that shuffle, which saves a scan. Use it
    only if the caller keeps every column; otherwise column pruning leaves too few in the shuffle
    to compare.
    """
    fingerprint = f"xxhash64({', '.join(FEED_COLUMNS)})"
    repeated = (
        airings.groupBy(*aliased_columns(fingerprint=fingerprint))
        .count()
        .where("count > 1")
    )
    is_candidate = bloom_might_contain("_fingerprint", repeated.select("fingerprint"))
    fingerprinted = evaluate_once(airings, "_fingerprint", fingerprint)
    unique = fingerprinted.where(~is_candidate).drop("_fingerprint")
    unique = unique.withColumns(exprs(copies="1L", files="1L"))
    candidates = fingerprinted.where(is_candidate).drop("_fingerprint")
    if whole_rows:
        # Partition by the keys of the null-safe join below so that it needs no extra shuffle.
        candidates = candidates.repartition(
            expr("coalesce(row_id, 0)"), expr("row_id IS NULL")
        )
    first_ids = (
        copies_per_file(candidates)
        .groupBy("digest")
        .agg(
            *aliased_columns(
                first_id="min(row_id)", copies="sum(copies)", files="count(*)"
            )
        )
        .where("first_id IS NOT NULL")
        .drop("digest")
    )
    # With a plain =, Spark would filter null ids on one side only, forcing a scan for each side.
    is_first = expr("row_id <=> first_id")
    # Force a sort-merge join: both sides grow with the input, but Spark would broadcast one based
    # on its compressed size.
    return (
        candidates.join(first_ids.hint("merge"), is_first)
        .drop("first_id")
        .unionByName(unique)
    )
