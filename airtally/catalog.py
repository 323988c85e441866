"""Registry of predefined queries by name. Each takes a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airtally.analytics import queries as analytics
from airtally.dashboard import queries as dashboard
from airtally.models import queries as models
from airtally.plans import queries as plans
from airtally.quality import queries as quality
from airtally.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, dashboard, quality, analytics, models, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
