"""Daypart rule checks: invalid rules, overlaps, coverage gaps and unassigned airings."""

from pyspark.sql import DataFrame

from airtally.functions.calendar import DAY_SECONDS
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import parse_air_seconds
from airtally.operators.dayparts import (
    RULE_KEYS,
    build_day_segments,
    parse_daypart_rules,
    join_segment,
)
from airtally.operators.joins import lookup_join
from airtally.operators.lookups import join_timezone


def rule_status(dayparts: DataFrame) -> DataFrame:
    """Return each rule with its bounds in seconds and a status showing whether it is usable."""
    status_expr = f"""
        CASE
            WHEN {" OR ".join(f"{key} IS NULL" for key in RULE_KEYS)} THEN 'no_key'
            WHEN start_sec IS NULL OR end_sec IS NULL THEN 'bad_time'
            WHEN start_sec > end_sec THEN 'wraps'
            WHEN coalesce(daypart, '') = '' THEN 'no_label'
            ELSE 'ok'
        END"""
    rules = parse_daypart_rules(dayparts).withColumnRenamed("line_no", "rule_order")
    return rules.withColumns(exprs(rule_status=status_expr))


def explain_assignment(
    airings: DataFrame, markets: DataFrame, dayparts: DataFrame
) -> DataFrame:
    """Return each airing's daypart and matching rule; ``outcome`` explains unmatched airings."""
    segments = build_day_segments(parse_daypart_rules(dayparts))
    outcome_expr = """
        CASE
            WHEN rule_line_no IS NOT NULL THEN 'matched'
            WHEN air_second IS NULL THEN 'no_time'
            WHEN time_zone IS NULL THEN 'no_zone'
            WHEN from_sec IS NULL THEN 'no_rules'
            ELSE 'gap'
        END"""
    return join_segment(join_timezone(airings, markets), segments).select(
        "row_id",
        "time_zone",
        "air_second",
        "rule_line_no",
        *aliased_columns(daypart="coalesce(daypart, '')", outcome=outcome_expr),
    )


def _count_airings_per_segment(
    airings: DataFrame, markets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count ``feed_rows`` per segment. A key with airings but no rules yields a full-day gap."""
    keyed_airings = parse_air_seconds(
        join_timezone(airings, markets).dropna(subset=list(RULE_KEYS))
    )
    # Default null times to midnight so their keys are retained, but exclude them from the count.
    timed_airings = keyed_airings.withColumns(
        exprs(counted="air_second IS NOT NULL", air_second="coalesce(air_second, 0)")
    )
    segment_cols = (*RULE_KEYS, "from_sec", "to_sec", "rule_line_no")
    return (
        join_segment(timed_airings, segments)
        .fillna({"from_sec": 0, "to_sec": DAY_SECONDS - 1})
        .select(*segment_cols, "counted")
        .unionByName(segments.select(*segment_cols), allowMissingColumns=True)
        .groupBy(*segment_cols)
        .agg(*aliased_columns(feed_rows="count_if(counted)"))
    )


def find_coverage_gaps(
    airings: DataFrame, markets: DataFrame, dayparts: DataFrame
) -> DataFrame:
    """Return the time ranges that no rule covers, with the airing count for each."""
    segment_counts = _count_airings_per_segment(
        airings, markets, build_day_segments(parse_daypart_rules(dayparts))
    )
    return segment_counts.where("rule_line_no IS NULL").drop("rule_line_no")


def _find_overlapping_pairs(rules: DataFrame) -> DataFrame:
    """Find overlapping rule pairs with a point-in-interval join: one always starts in the other."""
    rule_struct = "struct(line_no, daypart, start_sec, end_sec)"
    valid_ranges = rules.where("start_sec <= end_sec")
    start_points = valid_ranges.selectExpr(
        *RULE_KEYS, f"{rule_struct} AS later", "start_sec DIV 3600 AS hour"
    )
    hourly_bins = valid_ranges.selectExpr(
        *RULE_KEYS,
        f"{rule_struct} AS earlier",
        "explode(sequence(start_sec DIV 3600, end_sec DIV 3600)) AS hour",
    )
    overlap_condition = (
        "later.start_sec <= earlier.end_sec"
        " AND (later.start_sec, later.line_no) > (earlier.start_sec, earlier.line_no)"
    )
    pairs = lookup_join(
        start_points,
        hourly_bins,
        [*RULE_KEYS, "hour"],
        "inner",
        condition=overlap_condition,
    )
    first_rule = "least(earlier, later)"
    second_rule = "greatest(earlier, later)"
    return pairs.select(
        *RULE_KEYS,
        *aliased_columns(
            first_line_no=f"{first_rule}.line_no",
            second_line_no=f"{second_rule}.line_no",
            first_daypart=f"{first_rule}.daypart",
            second_daypart=f"{second_rule}.daypart",
            from_sec="later.start_sec",
            to_sec="least(earlier.end_sec, later.end_sec)",
        ),
    )


def find_rule_overlaps(
    airings: DataFrame, markets: DataFrame, dayparts: DataFrame
) -> DataFrame:
    """Return pairs of overlapping rules, with the number of airings that match both.

    An overlap consists of consecutive whole segments, so its count is the difference of two
    running totals. This avoids joining the airings to the pairs.
    """
    rules = parse_daypart_rules(dayparts)
    running_total_expr = (
        f"sum(feed_rows) OVER (PARTITION BY {', '.join(RULE_KEYS)} ORDER BY to_sec)"
    )
    running_totals = _count_airings_per_segment(
        airings, markets, build_day_segments(rules)
    ).selectExpr(*RULE_KEYS, "to_sec AS bound", f"{running_total_expr} AS rows_so_far")
    pairs = _find_overlapping_pairs(rules)
    return (
        pairs.selectExpr("*", "stack(2, to_sec, 1, from_sec - 1, -1) AS (bound, sign)")
        .join(running_totals, [*RULE_KEYS, "bound"], "left")
        .groupBy(*pairs.drop(*RULE_KEYS).columns)
        .agg(*aliased_columns(feed_rows="sum(sign * coalesce(rows_so_far, 0))"))
    )
