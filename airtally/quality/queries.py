"""Entry points for running the data quality checks on a data directory.

Queries that write data take an optional ``output`` path, which defaults to shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.copies import deduplicate_airings
from airtally.periods import SEASON, DateRange
from airtally.plans.refresh import build_initial_listing
from airtally.quality import dayparts, deliveries, files, lists, rows, spots, stations
from airtally.sources.ingest import skipped_files
from airtally.sources.sinks import write_table
from airtally.sources.storage import checkpoint, new_scratch_dir
from airtally.sources.tables import Tables


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendor files with actual size, modification time, and size and latest-batch flags."""
    file_contents = Tables(spark, data_dir).vendor_files().bodies()
    return files.feed_manifest(
        file_contents.selectExpr("file_name", "file_bytes AS size_bytes", "modified_at")
    )


def feed_file_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each vendor file's load status and row counts; write skipped files with reasons."""
    tables = Tables(spark, data_dir)
    statuses = checkpoint(
        files.get_feed_file_status(tables.vendor_files(), tables.tracked_products)
    )
    write_table(
        skipped_files(statuses), output or new_scratch_dir(spark, "skipped-files")
    )
    return statuses


def near_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-empty files that a refresh would exclude, flagging those with a data row."""
    tables = Tables(spark, data_dir)
    held_listing = build_initial_listing(tables.held_files, tables.airings)
    return files.near_empty_files(tables.vendor_files(), held_listing)


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's header layouts with their missing, unknown or conflicting columns."""
    return files.detect_header_drift(Tables(spark, data_dir).vendor_files())


def ragged_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor lines that would be truncated or padded on load, by file and line number."""
    return files.ragged_lines(Tables(spark, data_dir).vendor_files())


def late_delivery_restatement(
    spark: SparkSession, data_dir: str, due_days: int = 9
) -> DataFrame:
    """Count the rows that arrived after their report was due, per week and product."""
    tables = Tables(spark, data_dir)
    return deliveries.find_late_deliveries(tables.promos(), tables.held_files, due_days)


def restated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airings that redelivered files add, remove or rate differently."""
    tables = Tables(spark, data_dir)
    return deliveries.restated_ratings(
        tables.airings, tables.held_files, tables.vendor_files()
    )


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored files that share duplicate rows."""
    return deliveries.overlapping_file_groups(Tables(spark, data_dir).airings)


def airing_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined rows separately, and return each quarantined row's errors."""
    airings = Tables(spark, data_dir).airings
    validation = rows.validate(airings, output or new_scratch_dir(spark, "validation"))
    return validation.quarantine.select("row_id", "file_name", "faults")


def airing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column for nulls, blanks, padding, cardinality and parse failures."""
    return rows.profile_columns(Tables(spark, data_dir).airings)


def untracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows excluded by the allow-list, to reveal new products and misspelled codes."""
    tables = Tables(spark, data_dir)
    return rows.untracked_products(tables.airings, tables.tracked_products)


def repeated_row_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the airings and write the result."""
    deduplicated = deduplicate_airings(Tables(spark, data_dir).airings, whole_rows=True)
    return write_table(deduplicated, output or new_scratch_dir(spark, "unique-airings"))


def inconsistent_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spots whose per-demographic rows are incomplete or conflicting."""
    return spots.inconsistent_spots(Tables(spark, data_dir).dated_airings())


def double_detections(
    spark: SparkSession, data_dir: str, max_gap: int = 5
) -> DataFrame:
    """Return airings counted as multiple spots because they were detected seconds apart."""
    return spots.double_detections(Tables(spark, data_dir).dated_airings(), max_gap)


def station_volume_anomalies(
    spark: SparkSession, data_dir: str, period: DateRange = SEASON, min_score: float = 4
) -> DataFrame:
    """Return the days on which a station's spot count is unusually high or low."""
    return spots.detect_volume_anomalies(
        Tables(spark, data_dir).tracked_airings(), period, min_score
    )


def daypart_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airing's daypart and matching rule, or the reason it is unmatched."""
    tables = Tables(spark, data_dir)
    return dayparts.explain_assignment(tables.airings, tables.markets, tables.dayparts)


def daypart_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping daypart rules, with the number of airings that match both."""
    tables = Tables(spark, data_dir)
    return dayparts.find_rule_overlaps(tables.airings, tables.markets, tables.dayparts)


def daypart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that no daypart rule covers, with the airing count for each."""
    tables = Tables(spark, data_dir)
    return dayparts.find_coverage_gaps(tables.airings, tables.markets, tables.dayparts)


def missing_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations, markets, day names and products in tracked airings with no lookup match."""
    tables = Tables(spark, data_dir)
    return lists.find_missing_keys(tables.tracked_airings(), tables)


def silent_station_weeks(
    spark: SparkSession, data_dir: str, period: DateRange = SEASON
) -> DataFrame:
    """Return the weeks in which a roster station has no promos, with filtered-out row counts."""
    tables = Tables(spark, data_dir)
    return stations.find_silent_weeks(
        tables.airings, tables.tracked_products, tables.roster, period
    )


def roster_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate roster entries inflate the report."""
    tables = Tables(spark, data_dir)
    return stations.measure_double_counting(tables.promos(), tables.roster)


def owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the roster and the owner lookup, with affected spot counts."""
    tables = Tables(spark, data_dir)
    return stations.owner_mismatches(
        tables.dated_airings(), tables.roster, tables.station_owners
    )


def call_sign_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map former call signs to current ones and count the airings that this would recover."""
    tables = Tables(spark, data_dir)
    return stations.call_sign_lineage(
        tables.roster_changes, tables.roster, tables.airings
    )
