"""Date ranges and the default periods for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from airtally.errors import PeriodError


def monday_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise PeriodError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def week_of(cls, day: date) -> DateRange:
        """Return the Monday-to-Sunday week containing ``day``."""
        monday = monday_of(day)
        return cls(monday, monday + timedelta(days=6))

    def dates(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def mondays(self) -> list[date]:
        """Return the Monday of every week that overlaps the range."""
        first = monday_of(self.start)
        return [
            first + timedelta(weeks=n) for n in range((self.end - first).days // 7 + 1)
        ]


REPORT_WEEK = DateRange(date(2026, 6, 1), date(2026, 6, 7))
SEASON = DateRange(date(2026, 4, 20), date(2026, 6, 14))
LAST_WEEK = DateRange.week_of(SEASON.end)
