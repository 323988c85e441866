"""Transformations that add, cast or reorder columns without adding or dropping rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions import labels
from airtally.functions.calendar import week_start
from airtally.functions.parsing import (
    format_date,
    number_or_zero,
    parse_date,
    parse_number,
    parse_time,
)
from airtally.functions.sql import exprs
from airtally.functions.text import trimmed
from airtally.schema import HEADER_TO_COLUMN, CONFORMED_COLUMNS, MEASURE_COLUMNS


def evaluate_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace a column, preventing Spark from re-evaluating an expensive expression.

    Predicate pushdown inlines a column's expression into every filter that references it, so a
    range check on a parsed date would parse it four times. Exploding a single-element array acts
    as a pushdown barrier for filters on the generated column.
    """
    computed = rows.withColumn(name, expr(expression))
    return computed.withColumn(name, expr(f"explode(array({name}))"))


def get_string_columns(rows: DataFrame) -> set[str]:
    """Return the names of the string columns."""
    return {name for name, dtype in rows.dtypes if dtype == "string"}


def normalize_headers(
    rows: DataFrame, columns: Mapping[str, str] = HEADER_TO_COLUMN
) -> DataFrame:
    """Trim the column names, then rename known headers. Matching is case-sensitive."""
    return rows.toDF(
        *(columns.get(name.strip(), name.strip()) for name in rows.columns)
    )


def conform_schema(
    rows: DataFrame, columns: Sequence[str] = CONFORMED_COLUMNS
) -> DataFrame:
    """Select the given columns in order, filling missing ones with '' rather than null."""
    existing = set(rows.columns)
    return rows.selectExpr(
        *(name if name in existing else f"'' AS {name}" for name in columns)
    )


def trim_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the given columns."""
    return rows.withColumns(exprs(**{name: trimmed(name) for name in columns}))


def parse_air_date(rows: DataFrame) -> DataFrame:
    """Parse ``air_date`` as a date if it is still a string."""
    if "air_date" not in get_string_columns(rows):
        return rows
    return evaluate_once(rows, "air_date", parse_date("air_date"))


def parse_air_seconds(rows: DataFrame) -> DataFrame:
    """Add ``air_second``, the air time in seconds since midnight, unless it already exists."""
    if "air_second" in rows.columns:
        return rows
    return rows.withColumns(exprs(air_second=parse_time("air_time")))


def cast_measures(
    rows: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast the given string columns to double. Unparseable values become null."""
    string_cols = get_string_columns(rows)
    return rows.withColumns(
        exprs(**{c: parse_number(c) for c in columns if c in string_cols})
    )


def zero_fill(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, replacing null or unparseable values with 0."""
    string_cols = get_string_columns(rows)
    filled = {
        c: number_or_zero(c) if c in string_cols else f"coalesce({c}, 0D)"
        for c in columns
    }
    return rows.withColumns(exprs(**filled))


def format_air_date(rows: DataFrame) -> DataFrame:
    """Format ``air_date`` as a zero-padded MM/DD/YYYY string."""
    return rows.withColumns(exprs(air_date=format_date("air_date")))


def with_week_start(rows: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday on or before the parsed ``air_date``.

    The feed's own ``week_of`` is unreliable.
    """
    return rows.withColumns(exprs(week_start=week_start("air_date")))


def with_designation(rows: DataFrame) -> DataFrame:
    """Add ``designation``, the creative type derived from ``air_isci``."""
    return rows.withColumns(exprs(designation=labels.designation("air_isci")))


def with_daily_average(rows: DataFrame) -> DataFrame:
    """Add ``avg_day``, the numeric ``air_count`` divided by 7 regardless of period length."""
    return rows.withColumns(exprs(avg_day=labels.daily_average("air_count")))


def with_owner_labels(rows: DataFrame) -> DataFrame:
    """Add ``unassigned_flag`` and ``owner_label`` from ``group_owner``."""
    return rows.withColumns(
        exprs(
            unassigned_flag=labels.unassigned_flag("group_owner"),
            owner_label=labels.owner_label("group_owner"),
        )
    )


def with_market_labels(rows: DataFrame, *, padded: bool) -> DataFrame:
    """Add ``rk_mkt``, the market's rank and name: ``7-Alder``, or ``007 -Alder`` if padded.

    The padded label sorts lexicographically by rank. ``padded`` also adds the intermediate columns
    ``mkt_rank00`` and ``mkt_rank_right``, plus ``mkt_rk`` (``Alder 7``), which sorts by name.
    """
    rank = labels.format_market_rank("mkt_rank")
    market = "coalesce(market, '')"
    if not padded:
        return rows.withColumns(exprs(rk_mkt=f"concat({rank}, '-', {market})"))
    prefixed_rank = f"concat('00', {rank})"
    padded_rank = f"substr({prefixed_rank}, -3)"
    return rows.withColumns(
        exprs(
            mkt_rk=f"concat({market}, ' ', {rank})",
            mkt_rank00=prefixed_rank,
            mkt_rank_right=padded_rank,
            rk_mkt=f"concat({padded_rank}, ' -', {market})",
        )
    )
