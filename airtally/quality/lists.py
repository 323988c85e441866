"""Lookup table checks: conflicting entries and missing keys."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from airtally.functions.sql import array_literal, literal, aliased_columns
from airtally.functions.text import trimmed
from airtally.operators.columns import parse_air_date
from airtally.operators.joins import lookup_join
from airtally.sources.lookups import Lookups
from airtally.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Lookup name -> (key column, main value column).
KEYED_LOOKUPS = {
    "station_owners": ("station", "group_owner"),
    "markets": ("market_code", "time_zone"),
    "weekbreaks": ("air_day", "weekbreak"),
    "product_translations": ("product", "show_name"),
}


def find_lookup_conflicts(lookup_dfs: Mapping[str, DataFrame | None]) -> DataFrame:
    """Return the effective (first) value, line count and distinct value count per lookup key."""

    def normalize_lookup(name: str, df: DataFrame) -> DataFrame:
        key_col, value_col = KEYED_LOOKUPS[name]
        value_expr = trimmed(value_col) if value_col in df.columns else "string(NULL)"
        return df.select(
            "line_no",
            *aliased_columns(
                lookup_name=literal(name), lookup_key=trimmed(key_col), text=value_expr
            ),
        )

    normalized_dfs = [
        normalize_lookup(name, df) for name, df in lookup_dfs.items() if df is not None
    ]
    return (
        reduce(DataFrame.unionByName, normalized_dfs)
        .where("lookup_key IS NOT NULL")
        .groupBy("lookup_name", "lookup_key")
        .agg(
            *aliased_columns(
                lookup_value="min_by(text, line_no)",
                line_count="count(*)",
                value_count="count(DISTINCT struct(text))",
            )
        )
    )


def find_missing_keys(airings: DataFrame, lookups: Lookups) -> DataFrame:
    """Return join keys in the airings that have no lookup match, with row counts and date ranges.

    A single scan counts the keys for all lookups. Logs a warning for each lookup with missing keys.
    """
    key_cols = {"roster": "station"} | {
        name: key for name, (key, _) in KEYED_LOOKUPS.items()
    }
    lookup_dfs = {
        name: df for name in key_cols if (df := getattr(lookups, name)) is not None
    }
    key_dfs = [
        df.select(
            *aliased_columns(
                lookup_name=literal(name),
                missing_key=(
                    key_cols[name] if name == "roster" else trimmed(key_cols[name])
                ),
            )
        )
        for name, df in lookup_dfs.items()
    ]
    unpivot_expr = (
        f"posexplode(array({', '.join(key_cols[name] for name in lookup_dfs)}))"
    )
    airing_keys = (
        parse_air_date(airings)
        .selectExpr("air_date", f"{unpivot_expr} AS (position, missing_key)")
        .groupBy("position", "missing_key")
        .agg(
            *aliased_columns(
                feed_rows="count(*)",
                first_date="min(air_date)",
                last_date="max(air_date)",
            )
        )
        .selectExpr(f"{array_literal(lookup_dfs)}[position] AS lookup_name", "*")
        .drop("position")
    )
    lookup_keys = reduce(DataFrame.unionByName, key_dfs)
    missing_keys = checkpoint(
        lookup_join(airing_keys, lookup_keys, ["lookup_name", "missing_key"], "anti")
    )
    summary = missing_keys.groupBy("lookup_name").agg(
        *aliased_columns(keys="count(*)", rows="sum(feed_rows)")
    )
    for name, key_count, row_count in sorted(summary.collect()):
        log.warning(
            "The %s list lacks %d keys, which affects %d rows",
            name,
            key_count,
            row_count,
        )
    return missing_keys
