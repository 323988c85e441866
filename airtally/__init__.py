"""Reporting and analytics for TV promo airing logs, built on Apache Spark."""

from airtally.periods import DateRange
from airtally.sources.lookups import Lookups
from airtally.sources.tables import Tables

__all__ = ["DateRange", "Lookups", "Tables"]
__version__ = "0.1.0"
