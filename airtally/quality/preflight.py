"""Preflight checks on a report's input files. Each result is empty if its check passes."""

from pyspark.sql import DataFrame

from airtally.quality.dayparts import rule_status
from airtally.quality.files import detect_header_drift, ragged_lines
from airtally.quality.lists import KEYED_LOOKUPS, find_lookup_conflicts
from airtally.sources.feeds import FeedSource
from airtally.sources.ingest import file_status, skipped_files
from airtally.sources.lookups import LookupFolder


def run_lookup_checks(lookups: LookupFolder) -> dict[str, DataFrame]:
    """Check for lookup keys with conflicting values and rules that can never assign a daypart."""
    return {
        "list_conflicts": find_lookup_conflicts(
            lookups.read_many(*KEYED_LOOKUPS)
        ).where("value_count > 1"),
        "dead_rules": rule_status(lookups.read("dayparts")).where(
            "rule_status <> 'ok'"
        ),
    }


def run_feed_checks(source: FeedSource) -> dict[str, DataFrame]:
    """Check for files that would be skipped, header drift and lines with the wrong field count."""
    has_header_drift = "clashes OR size(missing_columns) + size(unknown_names) > 0"
    return {
        "skipped_files": skipped_files(file_status(source, source.lines())),
        "unusual_headers": detect_header_drift(source).where(has_header_drift),
        "ragged_lines": ragged_lines(source),
    }
