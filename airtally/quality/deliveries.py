"""Cross-delivery checks: late-arriving rows, restatements and duplicates across files."""

from pyspark.sql import DataFrame

from airtally.functions.calendar import to_epoch_seconds, epoch_seconds_to_timestamp
from airtally.functions.parsing import parse_number
from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.columns import with_week_start, zero_fill
from airtally.operators.copies import copies_per_file
from airtally.operators.graphs import find_connected_components
from airtally.operators.joins import size_aware_join
from airtally.sources.feeds import FeedSource
from airtally.sources.ingest import parse_lines
from airtally.sources.storage import materialize

AIRING_KEY = ("file_name", "station", "air_date", "air_time", "product", "demo")


def find_late_deliveries(
    promos: DataFrame, held_files: DataFrame, due_days: int = 9
) -> DataFrame:
    """Count the rows that arrived after the weekly report was due, per week and product.

    The report is due at 00:00, ``due_days`` after the week's Monday. Rows whose file is not in
    ``held_files`` have no arrival time and are never counted as late.
    """
    due_at = epoch_seconds_to_timestamp(
        to_epoch_seconds(f"date_add(week_start, {due_days})", "0")
    )
    is_late = f"received_at > {due_at}"
    return (
        zero_fill(with_week_start(promos), ["act_ratings"])
        .groupBy("file_name", "week_start", "product")
        .agg(*aliased_columns(file_rows="count(*)", trp="sum(act_ratings)"))
        .join(held_files, "file_name", "left")
        .groupBy("week_start", "product")
        .agg(
            *aliased_columns(
                feed_rows="sum(file_rows)",
                late_rows=f"sum(IF({is_late}, file_rows, 0))",
                unlisted_rows="sum(IF(received_at IS NULL, file_rows, 0))",
                late_trp=f"sum(IF({is_late}, trp, 0))",
                last_received_at="max(received_at)",
            )
        )
    )


def restated_ratings(
    airings: DataFrame, held_files: DataFrame, vendor: FeedSource
) -> DataFrame:
    """Return the airings that a redelivered file adds, removes or rates differently.

    Every redelivery with a valid header is compared, regardless of age or size. ``same_size``
    flags changes that a refresh would miss because it only compares file sizes.
    """
    redelivered_files = materialize(
        vendor.listing()
        .withColumnRenamed("size_bytes", "offered_bytes")
        .join(held_files, "file_name")
        .join(vendor.headers().where("NOT clashes"), "file_name", "semi")
        .selectExpr(
            "file_name", "coalesce(offered_bytes, 0) = size_bytes AS same_size"
        ),
        "redelivered",
    )
    existing_rows = size_aware_join(airings, redelivered_files, "file_name", "semi")
    incoming_rows = parse_lines(vendor.only(redelivered_files)).where("line_number > 1")
    rating_expr = f"{parse_number('act_ratings')} AS rating"
    change_kind_expr = """
        CASE
            WHEN old_rows = 0 THEN 'added'
            WHEN new_rows = 0 THEN 'withdrawn'
            ELSE 'restated'
        END"""
    changes = (
        existing_rows.selectExpr(*AIRING_KEY, rating_expr, "false AS is_new")
        .unionByName(
            incoming_rows.selectExpr(*AIRING_KEY, rating_expr, "true AS is_new")
        )
        .groupBy(*AIRING_KEY)
        .agg(
            *aliased_columns(
                old_rows="count_if(NOT is_new)",
                new_rows="count_if(is_new)",
                old_rating="max(IF(is_new, NULL, rating))",
                new_rating="max(IF(is_new, rating, NULL))",
            )
        )
        .where("old_rows <> new_rows OR old_rating IS DISTINCT FROM new_rating")
        .withColumns(exprs(change_kind=change_kind_expr))
    )
    return size_aware_join(changes, redelivered_files, "file_name", "inner")


def overlapping_file_groups(airings: DataFrame) -> DataFrame:
    """Group files that share duplicate rows, directly or transitively.

    Each file is linked only to the first file by name that contains the same row, so a row found
    in n files produces n edges rather than one per pair.
    """
    copy_counts = copies_per_file(airings)
    shared_digests = (
        copy_counts.groupBy("digest")
        .agg(
            *aliased_columns(
                first_file="min(file_name)", in_other_files="sum(copies) > max(copies)"
            )
        )
        .where("in_other_files")
    )
    edges = materialize(
        size_aware_join(copy_counts, shared_digests, "digest", salts=4)
        .groupBy("file_name", "first_file")
        .agg(*aliased_columns(shared_rows="sum(IF(in_other_files, copies, 0))")),
        "file-links",
    )
    components = find_connected_components(
        edges.where("file_name <> first_file").drop("shared_rows")
    )
    component_sizes = components.groupBy("root").agg(
        *aliased_columns(group_files="count(*) + 1")
    )
    files = (
        edges.groupBy("file_name")
        .agg(*aliased_columns(shared_rows="sum(shared_rows)"))
        .join(components.withColumnRenamed("node", "file_name"), "file_name", "left")
        .withColumns(exprs(root="coalesce(root, file_name)"))
    )
    return size_aware_join(files, component_sizes, "root").selectExpr(
        "file_name",
        "root AS group_file",
        "coalesce(group_files, 1) AS group_files",
        "shared_rows",
    )
