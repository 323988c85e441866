"""Join airings to the station roster. Call signs match exactly; the roster is never trimmed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.sql import aliased_columns
from airtally.operators.joins import filter_by_membership, lookup_join


def get_roster_stations(roster: DataFrame) -> DataFrame:
    """Return the distinct non-null call signs on the roster."""
    return roster.select("station").where("station IS NOT NULL").distinct()


def count_roster_groups(roster: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group the roster by the given columns and count each group's rows as ``roster_rows``."""
    return roster.groupBy(*columns).agg(*aliased_columns(roster_rows="count(*)"))


def on_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the rows whose station is on the roster. Duplicate roster entries add no rows."""
    return filter_by_membership(rows, "station", roster)


def join_roster(
    roster: DataFrame, promos: DataFrame, keys: Sequence[str] = ("station",)
) -> DataFrame:
    """Left join the roster to the promos.

    Spark can only run an outer join that preserves the small side by shuffling the promos by
    station, which sends the busiest station to a single task. To avoid that skew, this uses an
    inner lookup join, then appends the unmatched roster rows found by a second, key-only scan.
    """
    matched = lookup_join(promos, roster, keys, "inner")
    unmatched = roster.join(promos.select(*keys).distinct(), list(keys), "anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
