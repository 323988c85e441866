"""Pre-parsed airings, partitioned by week, for reports that run repeatedly.

The report and the analyses accept this table in place of the raw airings. They then skip parsing,
and a report reads only the partitions in its period.
"""

from pyspark.sql import DataFrame

from airtally.operators.columns import (
    cast_measures,
    parse_air_date,
    parse_air_seconds,
    with_designation,
    with_week_start,
)
from airtally.sources.sinks import write_table


def build_typed_airings(airings: DataFrame) -> DataFrame:
    """Parse dates and measures, and add ``air_second``, ``week_start`` and ``designation``."""
    return (
        airings.transform(parse_air_date)
        .transform(parse_air_seconds)
        .transform(cast_measures)
        .transform(with_week_start)
        .transform(with_designation)
    )


def store_typed_airings(airings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return it. Rows with a null date get their own partition.

    There is no shuffle, so a high-volume week is written by as many tasks as read it.
    """
    return write_table(build_typed_airings(airings), path, partition_by=["week_start"])
