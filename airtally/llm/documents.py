"""Helpers for keying documents with null or duplicate ids and preserving their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

# Document sort key: the id (nulls last), then a hash of the text.
DOC_KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the non-null :data:`DOC_KEY` columns, derived from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return docs.select(doc_id(), text_or_empty())


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
