"""Strict parsers for feed dates, times and numbers. Invalid input yields null.

Spark's casts accept more than the feed format allows (``' 5 '``, ``1d``, ``NaN``), so each parser
validates the format first.
"""

from collections.abc import Collection
from datetime import date

from airtally.functions.text import SPACE

REPORT_DATE_FORMAT = "MM/dd/yyyy"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_DATE = rf"{SPACE}*+(\d\d?)/(\d\d?)/(?!0000)(\d\d\d\d){SPACE}*+\z"
_NUMBER = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_INTEGER = r"^[+-]?+\d++\z"
_NEVER_MATCH = "(?!)"


def _time_pattern_24h(hour_pattern: str) -> str:
    return rf"(?:{hour_pattern}):[0-5]?\d(?::[0-5]?\d)?{SPACE}*+\z"


def _time_pattern_12h(hour_pattern: str, meridiem: str) -> str:
    return rf"(?:{hour_pattern}):[0-5]?\d:[0-5]?\d{SPACE}++[{meridiem}][Mm]{SPACE}*+\z"


def parse_date(text: str) -> str:
    """Parse a valid M/D/YYYY date, allowing zero padding and surrounding whitespace."""
    year_first = f"regexp_replace({text}, r'(?s)^(?:{_DATE}|.*)', '$3-$1-$2')"
    return f"try_cast(nullif({year_first}, '--') AS date)"


def date_pushdown_predicate(text: str, dates: Collection[date]) -> str:
    """Build a prefilter for Parquet pushdown that matches these dates in any supported format."""
    substrings = {
        f"{d.month}/{d.day:0{width}}/{d.year:04}" for d in dates for width in (1, 2)
    }
    return (
        "("
        + " OR ".join(f"contains({text}, '{part}')" for part in sorted(substrings))
        + ")"
    )


def parse_time(text: str) -> str:
    """Parse a time such as ``20:15``, ``20:15:00`` or ``8:15:00 PM`` into seconds since midnight.

    12-hour times must include seconds, so ``8:15 PM`` is invalid. ``24:00:00`` is also invalid.
    """
    pattern = (
        _time_pattern_24h(r"[01]?\d|2[0-3]")
        + "|"
        + _time_pattern_12h("0?[1-9]|1[0-2]", "AaPp")
    )
    time_part = (
        rf"nullif(regexp_extract({text}, r'^{SPACE}*+(?={pattern})([\d:]++)'), '')"
    )
    seconds = (
        f"int(CAST(concat('1970-01-01 ', {time_part}) AS timestamp_ntz) - {EPOCH})"
    )
    hour_modulus = f"IF(contains({text}, 'M') OR contains({text}, 'm'), 12, 24)"
    pm_offset = f"IF(contains({text}, 'P') OR contains({text}, 'p'), 12, 0)"
    return f"({seconds} % (3600 * {hour_modulus}) + 3600 * {pm_offset})"


def time_in_hours(text: str, hours: Collection[int]) -> str:
    """Check whether the text is a valid time in one of the given hours (0-23). Never null.

    Consistent with :func:`parse_time` but much cheaper, because most values are rejected on their
    first two characters.
    """

    def build_hour_pattern(numbers: list[int]) -> str:
        digits = "".join(str(n) for n in numbers if n < 10)
        single_digit_pattern = f"0?[{digits}]" if digits else _NEVER_MATCH
        return "|".join([single_digit_pattern, *(str(n) for n in numbers if n >= 10)])

    patterns = (
        _time_pattern_24h(build_hour_pattern(list(hours))),
        _time_pattern_12h(
            build_hour_pattern([hour or 12 for hour in hours if hour < 12]), "Aa"
        ),
        _time_pattern_12h(
            build_hour_pattern([hour - 12 or 12 for hour in hours if hour >= 12]), "Pp"
        ),
    )
    return f"coalesce({text} RLIKE r'^{SPACE}*+(?:{'|'.join(patterns)})', false)"


def parse_number(text: str) -> str:
    """Parse a finite decimal as a double, allowing a sign and exponent but no whitespace."""
    number = f"double(IF({text} RLIKE r'{_NUMBER}', {text}, NULL))"
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN.
    return f"nanvl({number} % double('Infinity'), NULL)"


def number_or_zero(text: str) -> str:
    """Parse a number with :func:`parse_number`, defaulting to 0 for invalid input."""
    return f"coalesce({parse_number(text)}, 0D)"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer, rejecting decimal notation such as ``1.0``."""
    return f"try_cast(IF({text} RLIKE r'{_INTEGER}', {text}, NULL) AS bigint)"


def format_date(day: str) -> str:
    """Format a date using the report date format."""
    return f"date_format({day}, '{REPORT_DATE_FORMAT}')"
