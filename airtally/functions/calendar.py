"""Broadcast week and time arithmetic. Times are local to the station and never converted."""

from collections.abc import Collection

from airtally.functions.parsing import EPOCH, time_in_hours
from airtally.functions.sql import literal
from airtally.periods import DateRange

DAY_SECONDS = 86_400

# Hours excluded from the report: 02:00:00 to 05:59:59.
OVERNIGHT_HOURS = (2, 3, 4, 5)


def week_start(day: str) -> str:
    """Return the Monday on or before the date."""
    return f"trunc({day}, 'week')"


def weekday_name(day: str) -> str:
    """Return the weekday abbreviation used in the feed, ``Mon`` to ``Sun``."""
    return f"elt(weekday({day}) + 1, 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')"


def in_period(day: str, period: DateRange) -> str:
    """Check whether the date is within the period. A null date yields null."""
    return f"({day} BETWEEN {literal(period.start)} AND {literal(period.end)})"


def date_sequence(start: str, end: str, step_days: int = 1) -> str:
    """Build an array of dates from ``start`` to ``end``, inclusive."""
    offsets = f"sequence(0, datediff({end}, {start}), {step_days})"
    return f"transform({offsets}, days_on -> date_add({start}, days_on))"


def is_overnight(time_text: str, hours: Collection[int] = OVERNIGHT_HOURS) -> str:
    """Check whether a raw feed time is overnight. An unparseable time yields false."""
    return time_in_hours(time_text, hours)


def to_epoch_seconds(day: str, second_of_day: str) -> str:
    """Combine a date and time of day into epoch seconds for exact ordering and subtraction."""
    return f"(unix_date({day}) * {DAY_SECONDS}L + {second_of_day})"


def epoch_seconds_to_timestamp(seconds: str) -> str:
    """Convert a :func:`to_epoch_seconds` value to a timestamp without time zone."""
    return f"({EPOCH} + make_dt_interval(0, 0, 0, {seconds}))"
