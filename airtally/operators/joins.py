"""Skew-tolerant joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    coalesce,
    expr,
    get,
    lit,
    map_entries,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from airtally.functions.sql import is_in, aliased_columns

BROADCAST_LIMIT_SETTING = "spark.airtally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# Maximum decoded size as a multiple of the broadcast limit, which is measured in on-disk bytes.
DECODED_SIZE_FACTOR = 4
BLOOM_WORDS = 1 << 19

_SLOT_BYTES = 8


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the broadcast limit.

    The estimate is based on input file sizes and ignores any reduction from filters or
    aggregations. A table without size statistics is treated as too large.
    """
    estimate = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= _get_broadcast_limit(table)


def _value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes: a fixed-width slot plus any variable-length payload."""
    match dtype:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (_value_bytes(value[f.name], f.dataType) for f in dtype), lit(0)
            )
        case ArrayType():
            sizes = transform(value, lambda item: _value_bytes(item, dtype.elementType))
            payload_bytes = aggregate(
                sizes, lit(0).cast("long"), lambda acc, size: acc + size
            )
        case MapType():
            entry_type = (
                StructType().add("key", dtype.keyType).add("value", dtype.valueType)
            )
            payload_bytes = _value_bytes(map_entries(value), ArrayType(entry_type))
        case _:
            payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("long") + _SLOT_BYTES


def estimate_decoded_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size, excluding padding. Triggers a full scan."""
    return table.agg(F.sum(_value_bytes(struct("*"), table.schema))).first()[0] or 0


def fits_when_decoded(table: DataFrame) -> bool:
    """Return whether the table passes :func:`fits_broadcast` and is also small once decoded.

    The decoded size may be up to :data:`DECODED_SIZE_FACTOR` times the broadcast limit. Repetitive
    data compresses so well that file size does not bound memory use. Only tables that pass the
    estimate are measured, so the extra scan is always cheap.
    """
    max_decoded_bytes = DECODED_SIZE_FACTOR * _get_broadcast_limit(table)
    return fits_broadcast(table) and estimate_decoded_bytes(table) <= max_decoded_bytes


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a table within the broadcast limit to one partition to avoid a groupBy shuffle."""
    return table.coalesce(1) if fits_broadcast(table) else table


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    bounded_by: DataFrame | None = None,
    salts: int = 16,
    salt_by: Sequence[str] = (),
    is_small: Callable[[DataFrame], bool] = fits_broadcast,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional SQL ``condition``. Null keys never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. A lookup within the broadcast limit is
    broadcast, so ``rows`` is not shuffled. A larger one is replicated ``salts`` times and joined
    on salted keys, spreading a hot key over several partitions that adaptive query execution can
    split further. Use few salts if the lookup may be about as large as ``rows``. By default the
    salt comes from the partition ID, which spreads even identical rows. Hashing the ``salt_by``
    columns instead lets Spark push later filters below the shuffle.

    Spark overestimates the size of anything derived from a large table. Pass a table known to be
    at least as large as the lookup as ``bounded_by`` to have ``is_small`` check it instead.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be the preserved side of a {how!r} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_small(lookup if bounded_by is None else bounded_by):
        lookup = broadcast(lookup)
    else:
        salt_source = (
            f"xxhash64({', '.join(salt_by)})" if salt_by else "spark_partition_id()"
        )
        rows = rows.withColumn("_salt", expr(f"int(pmod({salt_source}, {salts}))"))
        lookup = lookup.withColumn("_salt", expr(f"explode(sequence(0, {salts - 1}))"))
        keys.append("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [f"{key} = {alias}" for key, alias in aliases.items()]
    if condition:
        predicates.append(f"({condition})")
    joined = rows.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    )
    return joined.drop("_salt", *aliases.values())


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    **options: Any,
) -> DataFrame:
    """Run :func:`lookup_join` with :func:`fits_when_decoded`, for lookups that grow with input."""
    return lookup_join(rows, lookup, keys, how, is_small=fits_when_decoded, **options)


def filter_by_membership(
    rows: DataFrame, column: str, listed: DataFrame | Collection[str]
) -> DataFrame:
    """Keep the rows whose ``column`` value is in a collection or in a DataFrame's same column."""
    if isinstance(listed, DataFrame):
        return lookup_join(rows, listed.select(column), column, "semi")
    return rows.where(is_in(column, listed))


def _bloom_word_and_mask(value: str) -> tuple[str, str]:
    """Return SQL for a value's word index in a Bloom filter and its bit mask within that word."""
    mask = " | ".join(f"shiftleft(1L, hash({value}, {seed}) & 63)" for seed in range(3))
    return f"pmod(xxhash64({value}), {BLOOM_WORDS})", mask


def bloom_might_contain(value: str, listed: DataFrame) -> Column:
    """Test the SQL expression ``value`` against a Bloom filter of a single-column DataFrame.

    This filters rows without shuffling them. False positives are possible; false negatives are
    not. The filter is fixed at :data:`BLOOM_WORDS` words, so a larger ``listed`` only raises the
    false positive rate.
    """
    word, mask = _bloom_word_and_mask("_value")
    masks = listed.toDF("_value").select(*aliased_columns(word=word, bits=mask))
    zeros = listed.sparkSession.range(BLOOM_WORDS).select(
        *aliased_columns(word="id", bits="0L")
    )
    words = (
        masks.union(zeros).groupBy("word").agg(*aliased_columns(bits="bit_or(bits)"))
    )
    bloom = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    word, mask = map(expr, _bloom_word_and_mask(value))
    return mask.bitwiseAND(bitwise_not(get(bloom, word.cast("int")))) == 0


def filter_by_membership_with_bloom(
    rows: DataFrame, column: str, listed: DataFrame
) -> DataFrame:
    """Run :func:`filter_by_membership`, prefiltering to avoid shuffling wide, unmatched rows.

    If ``listed`` is too large to broadcast, a Bloom filter of it is applied first. The filter has
    at most :data:`BLOOM_WORDS` rows, and each value sets three bits in one of them.
    """
    if not fits_broadcast(listed.select(column)):
        word, mask = _bloom_word_and_mask(column)
        bloom = listed.groupBy(*aliased_columns(_word=word)).agg(
            *aliased_columns(_bits=f"bit_or({mask})")
        )
        might_match = expr(f"{word} = _word AND (({mask}) & ~_bits) = 0")
        rows = rows.join(broadcast(bloom), might_match, "semi")
    return filter_by_membership(rows, column, listed)


def mark_listed(rows: DataFrame, value: str, listed: DataFrame, name: str) -> DataFrame:
    """Add a non-null flag for whether the SQL ``value`` is in a single-column DataFrame."""
    lookup = listed.toDF("_value").distinct().selectExpr("_value", f"true AS {name}")
    joined = lookup_join(rows.withColumn("_value", expr(value)), lookup, "_value")
    return joined.withColumn(name, expr(f"{name} IS NOT NULL")).drop("_value")
