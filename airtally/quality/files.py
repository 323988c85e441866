"""Raw feed file checks: size, age, headers and field counts."""

from pyspark.sql import DataFrame

from airtally.functions.delimited import split_raw_fields
from airtally.functions.sql import array_literal, exprs, aliased_columns
from airtally.functions.text import is_blank
from airtally.operators.filters import AllowList, mark_tracked
from airtally.plans.refresh import mark_latest_batch
from airtally.schema import FEED_COLUMNS
from airtally.sources.feeds import FeedRules, FeedSource
from airtally.sources.ingest import file_status, parse_lines


def feed_manifest(listing: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Flag whether each listed file is large enough to load and belongs to the latest batch."""
    return mark_latest_batch(listing, rules).selectExpr(
        "file_name",
        "size_bytes AS body_bytes",
        "modified_at",
        f"{rules.is_large_enough('size_bytes')} AS large_enough",
        "in_latest_batch",
    )


def get_feed_file_status(source: FeedSource, allow_list: AllowList) -> DataFrame:
    """Return each file's load status with its ``data_lines`` and ``tracked_rows`` counts."""
    lines = mark_tracked(parse_lines(source), allow_list)
    statuses = file_status(source, lines, tracked_rows="count_if(loadable AND tracked)")
    return statuses.drop("file_bytes")


def near_empty_files(vendor: FeedSource, held_listing: DataFrame) -> DataFrame:
    """Return the vendor files and stored files that a refresh would exclude as near-empty.

    The rule targets header-only files but also matches a small file with one data row;
    ``loses_data`` flags those.
    """
    rules = vendor.rules
    delivered_files = (
        vendor.lines()
        .groupBy("file_name", "file_bytes")
        .agg(*aliased_columns(data_lines="count_if(line_number > 1)"))
        .selectExpr("'drop' AS folder", "*")
    )
    stored_files = held_listing.where(rules.is_feed_name("file_name")).selectExpr(
        "'held' AS folder", "file_name", "size_bytes AS file_bytes", "data_lines"
    )
    return (
        delivered_files.unionByName(stored_files)
        .where(rules.is_near_empty("file_bytes", "data_lines"))
        .withColumns(exprs(loses_data="data_lines = 1"))
    )


def detect_header_drift(source: FeedSource) -> DataFrame:
    """Return one row per header layout, with its missing feed columns and unrecognized names."""
    missing_expr = f"sort_array(array_except({array_literal(FEED_COLUMNS)}, columns))"
    unknown_expr = (
        "sort_array(array_distinct(filter(names, (name, n) -> columns[n] IS NULL)))"
    )
    return (
        source.headers()
        .where(f"NOT {is_blank('header')}")
        .withColumns(exprs(layout=r"array_join(names, '\t')"))
        .groupBy("layout")
        .agg(
            *aliased_columns(
                files="count(*)",
                first_file="min(file_name)",
                header="min_by(struct(names, columns, clashes), file_name)",
            )
        )
        .select("*", "header.*")
        .withColumns(exprs(missing_columns=missing_expr, unknown_names=unknown_expr))
        .select(
            "layout",
            "files",
            "first_file",
            "missing_columns",
            "unknown_names",
            "clashes",
        )
    )


def ragged_lines(source: FeedSource) -> DataFrame:
    """Return lines whose field count differs from the header's. Loading truncates or pads them."""
    return (
        source.lines()
        .where("line_number > 1")
        .selectExpr(
            "file_name",
            "line_number",
            "size(names) AS header_fields",
            f"size({split_raw_fields('line')}) AS line_fields",
            "line AS line_text",
        )
        .where("line_fields <> header_fields")
    )
