"""Assign dayparts using the first rule that matches an airing's network, zone, day and time.

Rules overlap, so a plain range join would duplicate airings and need a shuffle to select the first
match. Instead, the rules are split into non-overlapping segments up front, each resolved to its
first matching rule. An airing then joins to at most one segment.
"""

from pyspark.sql import DataFrame

from airtally.functions.calendar import DAY_SECONDS
from airtally.functions.parsing import parse_time
from airtally.functions.sql import exprs, aliased_columns
from airtally.functions.text import trimmed
from airtally.operators.columns import parse_air_seconds
from airtally.operators.joins import coalesce_if_small, lookup_join

RULE_KEYS = ("network", "time_zone", "air_day")


def parse_daypart_rules(dayparts: DataFrame) -> DataFrame:
    """Trim the rule keys and parse the start and end times to seconds. Labels are unchanged."""
    return coalesce_if_small(dayparts).select(
        "line_no",
        *aliased_columns(**{key: trimmed(key) for key in RULE_KEYS}),
        *aliased_columns(
            start_sec=parse_time("start_time"), end_sec=parse_time("end_time")
        ),
        "daypart",
    )


def build_day_segments(rules: DataFrame) -> DataFrame:
    """Split each key's day into non-overlapping segments at the rule boundaries.

    Returns one row per key and segment (``from_sec`` to ``to_sec``), with the ``rule_line_no`` and
    ``daypart`` of the first rule that covers it. Both are null in a gap, and gaps are never
    adjacent. A rule that wraps past midnight or has an unparseable boundary covers nothing.
    """
    valid_rule = (
        "IF(start_sec <= end_sec, struct(line_no, start_sec, end_sec, daypart), NULL)"
    )
    exclusive_ends = "transform(rules.end_sec, second -> second + 1)"
    bounds = f"concat(array(0, {DAY_SECONDS}), rules.start_sec, {exclusive_ends})"
    first_rule = (
        "get(filter(rules, r -> r.start_sec <= from_sec AND from_sec <= r.end_sec), 0)"
    )
    return (
        rules.groupBy(*RULE_KEYS)
        .agg(*aliased_columns(rules=f"sort_array(collect_list({valid_rule}))"))
        .dropna(subset=list(RULE_KEYS))
        .selectExpr("*", f"sort_array(array_distinct({bounds})) AS cuts")
        .selectExpr(
            "*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (cut, from_sec)"
        )
        .selectExpr(
            *RULE_KEYS,
            "from_sec",
            "cuts[cut + 1] - 1 AS to_sec",
            f"{first_rule} AS rule",
        )
        .selectExpr(
            *RULE_KEYS,
            "from_sec",
            "to_sec",
            "rule.line_no AS rule_line_no",
            "rule.daypart",
        )
    )


def join_segment(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join each row to the day segment that contains its air time.

    The hour is part of the join key, so each row is compared with only a few segments regardless
    of how many rules its key has.
    """
    hours = "explode(sequence(from_sec DIV 3600, to_sec DIV 3600))"
    return lookup_join(
        parse_air_seconds(rows).withColumns(exprs(_hour="air_second DIV 3600")),
        segments.withColumns(exprs(_hour=hours)),
        [*RULE_KEYS, "_hour"],
        condition="air_second BETWEEN from_sec AND to_sec",
    ).drop("_hour")


def assign_daypart(rows: DataFrame, dayparts: DataFrame) -> DataFrame:
    """Add ``daypart``, or '' if no rule or label applies. Requires a ``time_zone`` column."""
    return (
        join_segment(rows, build_day_segments(parse_daypart_rules(dayparts)))
        .withColumns(exprs(daypart="coalesce(daypart, '')"))
        .drop("from_sec", "to_sec", "rule_line_no")
    )
