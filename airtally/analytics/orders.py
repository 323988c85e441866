"""Delivery and compliance checks that compare airings with their orders."""

from pyspark.sql import DataFrame

from airtally.functions.parsing import parse_number, parse_time
from airtally.functions.sql import exprs, aliased_columns
from airtally.functions.text import trimmed_or_null
from airtally.operators.columns import evaluate_once, parse_air_seconds, zero_fill

# The delivery index is null below this threshold, to avoid dividing by a near-zero value.
MIN_EXPECTED_TRP = 1e-6


def estimate_delivery(airings: DataFrame) -> DataFrame:
    """Ordered against delivered units and rating points per estimate, market and audience.

    Pass undated rows too: they are the orders that never aired.
    """
    index_expr = (
        f"IF(expected_trp < {MIN_EXPECTED_TRP}, NULL, try_divide(trp, expected_trp))"
    )
    return (
        zero_fill(airings, ["buy_count", "air_count", "est_ratings", "act_ratings"])
        .groupBy("product", "estimate", "market_code", "demo")
        .agg(
            *aliased_columns(
                ordered_units="sum(buy_count)",
                aired_units="sum(air_count)",
                expected_trp="sum(est_ratings)",
                trp="sum(act_ratings)",
                missed_rows="count_if(buy_count > 0 AND air_count = 0)",
                bonus_rows="count_if(buy_count = 0 AND air_count > 0)",
            )
        )
        .selectExpr("*", f"{index_expr} AS delivery_index")
    )


def buy_compliance(dated_airings: DataFrame) -> DataFrame:
    """Return airings whose day, time, creative or length does not match the order.

    The ordered time range is start-inclusive and end-exclusive, and wraps past midnight if the end
    is not after the start. A check with missing or malformed inputs does not flag a violation.
    """
    parsed_df = parse_air_seconds(dated_airings).withColumns(
        exprs(
            opens=parse_time("substring_index(buy_fm_to, '-', 1)"),
            closes=parse_time("substr(buy_fm_to, instr(buy_fm_to, '-') + 1)"),
        )
    )
    is_early = "air_second < opens"
    is_late = "air_second >= closes"
    checks = {
        "wrong_day": "length(buy_rotation) = 7"
        " AND substr(buy_rotation, weekday(air_date) + 1, 1) = '-'",
        "wrong_time": "contains(buy_fm_to, '-')"
        f" AND IF(opens < closes, {is_early} OR {is_late}, {is_early} AND {is_late})",
        "wrong_creative": "buy_commercial <> air_isci"
        f" AND {trimmed_or_null('buy_commercial')} <> {trimmed_or_null('air_isci')}",
        "wrong_length": "length_of_spot <> string(duration_cml)"
        f" AND {parse_number('length_of_spot')} <> {parse_number('string(duration_cml)')}",
    }
    flags = ", ".join(
        f"coalesce({check}, false) AS {name}" for name, check in checks.items()
    )
    return (
        evaluate_once(parsed_df, "flags", f"struct({flags})")
        .select("row_id", "station", "product", "air_date", "flags.*")
        .where(" OR ".join(checks))
    )
