"""Shared interface and helpers for folder-backed and table-backed feed sources.

A source's ``listing`` returns one row per feed file without reading its content. Its ``lines``
returns one row per header or data line. Each row carries its file's header layout, so files with
different layouts can be parsed in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions import delimited
from airtally.functions.sql import exprs, literal
from airtally.functions.text import is_blank
from airtally.operators.columns import evaluate_once
from airtally.schema import CONFORMED_COLUMNS

# Files up to this size are parsed by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
LINES_PER_CHUNK = 5000

HEADER_COLUMNS = (
    "file_name",
    "file_bytes",
    "header",
    "names",
    "columns",
    "clashes",
    "positions",
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class FeedRules:
    """The file name pattern and thresholds that jobs apply to feed files."""

    prefix: str = "S_All_6_"
    suffix: str = ".txt"
    too_small_bytes: int = 400
    """Files up to this size are treated as header-only and are not loaded."""
    near_empty_bytes: int = 500
    """A refresh excludes files up to this size that have at most one data line."""
    batch_seconds: int = 86_400
    """Files modified within this many seconds of the newest file belong to the latest batch."""

    @property
    def glob(self) -> str:
        """The glob pattern for feed file names."""
        return f"{self.prefix}*{self.suffix}"

    def is_feed_name(self, name: str) -> str:
        """Return a SQL predicate for file names that match :attr:`glob` (case-sensitive)."""
        after_prefix = f"substr({name}, {len(self.prefix) + 1})"
        has_prefix = f"startswith({name}, {literal(self.prefix)})"
        return f"({has_prefix} AND endswith({after_prefix}, {literal(self.suffix)}))"

    def is_large_enough(self, size: str) -> str:
        """Return a SQL predicate for files large enough to load."""
        return f"({size} > {self.too_small_bytes})"

    def is_near_empty(self, size: str, data_lines: str) -> str:
        """Return a SQL predicate for near-empty files, which a refresh excludes."""
        return f"({size} <= {self.near_empty_bytes} AND {data_lines} <= 1)"


class FeedSource(Protocol):
    """Interface for reading a set of feed files."""

    rules: FeedRules

    def listing(self) -> DataFrame:
        """List ``file_name``, ``size_bytes`` and ``modified_at``. The last two may be null."""

    def headers(self) -> DataFrame:
        """Return ``file_name``, actual ``file_bytes`` and header layout for each readable file.

        The layout consists of the ``header`` line, its trimmed ``names``, the ``columns`` they map
        to, a ``clashes`` flag for duplicates, and the ``positions`` of the conformed columns.
        """

    def lines(self) -> DataFrame:
        """Return the columns of :meth:`headers` plus ``line_number`` and ``line``.

        Line 1 is the header and is present for every readable file. Subsequent blank lines are
        dropped but still count toward line numbers.
        """

    def only(self, files: DataFrame, modified_since: str | None = None) -> FeedSource:
        """Return this source restricted to the ``file_name`` values in ``files``.

        ``modified_since`` is a timestamp string that the source may use to prune older files. The
        caller guarantees that all requested files are listed as modified at or after that time.
        """


def strip_carriage_return(line: str) -> str:
    """Return SQL that strips the trailing CR left by a CRLF line ending."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def with_header_layout(files: DataFrame) -> DataFrame:
    """Add the layout columns parsed from ``header``. See :meth:`FeedSource.headers`."""
    files = evaluate_once(files, "names", delimited.header_names("header"))
    files = evaluate_once(files, "columns", delimited.header_columns("names"))
    return files.withColumns(
        exprs(
            clashes=delimited.has_duplicate_headers("names", "columns"),
            positions=delimited.field_positions("columns", CONFORMED_COLUMNS),
        )
    )


def with_body_headers(bodies_df: DataFrame) -> DataFrame:
    """Add the header and its layout to rows that contain a file's entire ``body``."""
    first_line = rf"regexp_replace(substring_index(body, '\n', 1), r'^{BYTE_ORDER_MARK}|\r\z', '')"
    return with_header_layout(bodies_df.withColumns(exprs(header=first_line)))


def number_and_filter_lines(lines: DataFrame, line_number: str) -> DataFrame:
    """Number raw lines with a SQL expression, keeping the header and non-blank data lines."""
    return lines.selectExpr(
        *HEADER_COLUMNS,
        f"{line_number} AS line_number",
        f"{strip_carriage_return('line')} AS line",
    ).where(f"line_number = 1 OR NOT {is_blank('line')}")


def split_body_lines(bodies_df: DataFrame, *, spread: bool = False) -> DataFrame:
    """Explode file bodies into lines. ``spread`` repartitions each file's lines across tasks."""
    lines_df = with_body_headers(bodies_df).selectExpr(
        *HEADER_COLUMNS, r"posexplode(split(body, '\n')) AS (line_index, line)"
    )
    if spread:
        lines_df = lines_df.repartition(
            "file_name", expr(f"line_index DIV {LINES_PER_CHUNK}")
        )
    return number_and_filter_lines(lines_df, "line_index + 1L")
