"""Parse fields and headers from tab-delimited lines.

Spark's CSV reader maps columns by position, so it cannot read files with different headers in one
scan. These expressions split each line and map its fields by name, using its own file's header.

A double-quoted field may contain tabs and doubled quotes. An unquoted empty field is null, and a
quoted one is the empty string.
"""

from collections.abc import Sequence

from airtally.functions.sql import array_literal
from airtally.functions.text import trimmed
from airtally.schema import HEADER_TO_COLUMN

_FIELD = r'("(?:[^"]++|"")*+"|[^\t]*+)\t'


def split_raw_fields(line: str) -> str:
    """Split a line into fields, keeping quotes. Most lines have no quotes and skip the regex."""
    regex_split = rf"regexp_extract_all(concat({line}, '\t'), r'{_FIELD}')"
    return rf"""IF(contains({line}, '"'), {regex_split}, split({line}, '\t'))"""


def _unquote(field: str) -> str:
    content = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({content}, '""', '"'), {field})"""


def field_values(line: str) -> str:
    """Parse a line into unquoted field values without trimming them."""
    return f"transform({split_raw_fields(line)}, field -> IF(field = '', NULL, {_unquote('field')}))"


def header_names(line: str) -> str:
    """Parse a header line into trimmed names."""
    return f"transform({split_raw_fields(line)}, field -> {trimmed(_unquote('field'))})"


def header_columns(names: str) -> str:
    """Map each header name to its schema column, or null if the name is unknown."""
    headers = array_literal(HEADER_TO_COLUMN)
    columns = array_literal(HEADER_TO_COLUMN.values())
    return f"transform({names}, name -> map_from_arrays({headers}, {columns})[name])"


def has_duplicate_headers(names: str, columns: str) -> str:
    """Whether two names in a header are equal or stand for the same column."""
    duplicate_checks = (
        f"size(array_distinct({items})) < size({items})"
        for items in (names, f"array_compact({columns})")
    )
    return f"({' OR '.join(duplicate_checks)})"


def field_positions(columns: str, target_columns: Sequence[str]) -> str:
    """Return the 1-based header position of each target column, or 0 if it is missing."""
    return f"transform({array_literal(target_columns)}, wanted -> int(array_position({columns}, wanted)))"
