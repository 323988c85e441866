"""Row-level validation and profiling of feed data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally.errors import RowCountError
from airtally.functions.calendar import week_start, weekday_name
from airtally.functions.labels import DESIGNATION_POSITION
from airtally.functions.parsing import parse_date, parse_number, parse_time
from airtally.functions.sql import array_literal, exprs, aliased_columns
from airtally.functions.text import is_blank, normalize_code, trimmed
from airtally.operators.columns import evaluate_once, parse_air_date
from airtally.operators.joins import lookup_join
from airtally.schema import DATE_COLUMNS, FEED_COLUMNS, MEASURE_COLUMNS
from airtally.sources.sinks import write_table

log = logging.getLogger(__name__)

_BAD_NUMBER = " OR ".join(
    f"({parse_number(column)} IS NULL AND NOT {is_blank(column)})"
    for column in MEASURE_COLUMNS
)

# Rule name -> failure condition, in the order that errors are reported. _day is the parsed date.
VALIDATION_RULES = {
    "product": is_blank("product"),
    "station": is_blank("station"),
    "date": "_day IS NULL",
    "time": f"{parse_time('air_time')} IS NULL",
    "number": _BAD_NUMBER,
    "weekday": f"_day IS NOT NULL AND air_day IS DISTINCT FROM {weekday_name('_day')}",
    "week": f"_day IS NOT NULL AND {parse_date('week_of')} IS DISTINCT FROM {week_start('_day')}",
    "isci": f"coalesce(length(air_isci), 0) < {DESIGNATION_POSITION}",
}

_COLUMNS_BY_PARSER = {
    parse_date: DATE_COLUMNS,
    parse_time: ("air_time",),
    parse_number: MEASURE_COLUMNS,
}


def with_validation_errors(airings: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the ``VALIDATION_RULES`` that a row fails; empty if valid."""
    error_exprs = ", ".join(
        f"IF({condition}, '{name}', '')" for name, condition in VALIDATION_RULES.items()
    )
    dated_airings = evaluate_once(airings, "_day", parse_date("air_date"))
    return evaluate_once(
        dated_airings, "faults", f"array_remove(array({error_exprs}), '')"
    ).drop("_day")


@dataclass(frozen=True)
class ValidationResult:
    """The written rows: valid ones in ``clean``, invalid ones with ``faults`` in ``quarantine``."""

    clean: DataFrame
    quarantine: DataFrame


def validate(airings: DataFrame, path: str) -> ValidationResult:
    """Partition the rows into ``verdict=clean`` and ``verdict=quarantine`` under ``path``.

    Writes both in one pass, values unchanged. Raises if the input and output row counts differ.
    """
    verdict = exprs(verdict="IF(size(faults) = 0, 'clean', 'quarantine')")
    written_df = write_table(
        with_validation_errors(airings).withColumns(verdict), path, ["verdict"]
    )
    written_counts = dict(written_df.groupBy("verdict").count().collect())
    if sum(written_counts.values()) != (input_count := airings.count()):
        raise RowCountError(f"read {input_count} rows but wrote {written_counts}")
    log.info(
        "Of %d rows, %d went to the quarantine",
        input_count,
        written_counts.get("quarantine", 0),
    )
    return ValidationResult(
        clean=written_df.where("verdict = 'clean'").drop("verdict", "faults"),
        quarantine=written_df.where("verdict = 'quarantine'").drop("verdict"),
    )


def profile_columns(airings: DataFrame) -> DataFrame:
    """Profile each feed column for nulls, blanks, padding, cardinality, length and parse failures.

    One scan counts every column's values. String checks then run per distinct value, not per row.
    """

    def is_one_of(columns: tuple[str, ...]) -> str:
        return f"position IN ({', '.join(str(FEED_COLUMNS.index(c)) for c in columns)})"

    is_blank_value = is_blank("value")
    parse_failure_cases = " ".join(
        f"WHEN {is_one_of(columns)} THEN IF(NOT {is_blank_value} AND {parser('value')} IS NULL, n, 0)"
        for parser, columns in _COLUMNS_BY_PARSER.items()
    )
    value_counts = (
        airings.selectExpr(
            f"posexplode(array({', '.join(FEED_COLUMNS)})) AS (position, value)"
        )
        .groupBy("position", "value")
        .agg(*aliased_columns(n="count(*)"))
    )
    column_placeholders = airings.sparkSession.range(
        0, len(FEED_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0L AS n")
    return (
        value_counts.unionByName(column_placeholders)
        .groupBy("position")
        .agg(
            *aliased_columns(
                column_name=f"{array_literal(FEED_COLUMNS)}[position]",
                null_rows="sum(IF(value IS NULL, n, 0))",
                blank_rows=f"sum(IF(value IS NOT NULL AND {is_blank_value}, n, 0))",
                padded_rows=f"sum(IF(NOT {is_blank_value} AND value <> {trimmed('value')}, n, 0))",
                distinct_values="count(value)",
                max_chars="bigint(max(length(value)))",
                unreadable_rows=f"sum(CASE {parse_failure_cases} END)",
            )
        )
        .drop("position")
    )


def untracked_products(airings: DataFrame, tracked_products: DataFrame) -> DataFrame:
    """Summarize products excluded by the allow-list; ``likely_code`` suggests a corrected code."""
    tracked_codes = tracked_products.select("product")
    untracked_stats = (
        parse_air_date(lookup_join(airings, tracked_codes, "product", "anti"))
        .groupBy("product")
        .agg(
            *aliased_columns(
                feed_rows="count(*)",
                files="count(DISTINCT file_name)",
                stations="count(DISTINCT station)",
                first_date="min(air_date)",
                last_date="max(air_date)",
                tidied=normalize_code("product"),
            )
        )
    )
    candidate_codes = tracked_codes.selectExpr(
        "product AS tidied", "product AS likely_code"
    ).distinct()
    return lookup_join(untracked_stats, candidate_codes, "tidied").drop("tidied")
