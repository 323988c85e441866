"""Lossless CSV I/O with headers, preserving nulls, '', padding, quotes and line breaks."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit

from airtally.functions.sql import exprs, aliased_columns
from airtally.operators.joins import lookup_join
from airtally.sources.feeds import strip_carriage_return
from airtally.sources.sinks import replacing
from airtally.sources.storage import materialize, materialize_and_measure

# By default the reader also parses "" as null. Setting nullValue to a sentinel that never occurs
# in the data keeps unquoted empty fields as null and quoted ones as empty strings.
_NULL_SENTINEL = "\ufdd0null\ufdd0"
_SPLIT_KEY = ["file", "split"]


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader for lookups and job output. Each file is read by a single task."""
    return spark.read.format("csv").options(
        header=True, escape='"', multiLine=True, nullValue=_NULL_SENTINEL
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field with the preceding lines.

    Records are numbered by a running count of record starts. One window counts within each
    split, and a second window, over one row per split, adds the offset from earlier splits.
    """
    split_window = "OVER (PARTITION BY file, split ORDER BY place)"
    record_start_flag = f"1 - (odd_before + sum(odd) {split_window} - odd) % 2"
    numbered_df = lines.withColumns(exprs(starts=record_start_flag)).withColumns(
        exprs(number=f"sum(starts) {split_window}")
    )
    offset_expr = (
        "sum(max(number)) OVER (PARTITION BY file ORDER BY split) - max(number)"
    )
    offsets_df = numbered_df.groupBy(*_SPLIT_KEY).agg(
        *aliased_columns(earlier=offset_expr)
    )
    return (
        numbered_df.join(offsets_df, _SPLIT_KEY)
        .groupBy("file", expr("earlier + number"))
        .agg(
            *aliased_columns(
                is_header="bool_or(is_header)",
                line=r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n')",
            )
        )
    )


class Records(NamedTuple):
    """Unparsed CSV: the distinct ``headers``, and the data ``rows`` in a ``record`` column."""

    headers: Iterable[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> Records:
    """Read the unparsed headers and data rows of the CSV files at ``path``.

    Files are read in parallel splits even though fields may span lines: a line starts inside a
    quoted field if an odd number of quotes precede it in its file. Only splits that overlap such
    a field are shuffled. Per RFC 4180, quotes may appear only in quoted fields. Blank lines are
    skipped. Headers need a separate pass only if they are not all the same single line.
    """
    lines_df, metrics = materialize_and_measure(
        spark.read.text(path, lineSep="\n").select(
            *aliased_columns(
                file="_metadata.file_path",
                split="_metadata.file_block_start",
                place="monotonically_increasing_id()",
                odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
                line="value",
            )
        ),
        "csv-lines",
        odd="max(odd)",
        first_line="min_by(line, place)",
    )
    lines_df = lines_df.withColumns(exprs(filled=r"line RLIKE '\\S'"))
    lines_df = lines_df.withColumn(
        "like_first", col("line") == lit(metrics["first_line"])
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *aliased_columns(
            header_place="IF(split = 0, min(IF(filled, place, NULL)), NULL)",
            same_header="min_by(like_first AND odd = 0, place) FILTER (WHERE filled AND split = 0)",
            odd_inside="sum(odd)",
            odd_before="(sum(sum(odd)) OVER (PARTITION BY file ORDER BY split) - sum(odd)) % 2",
        )
    )
    splits_df = materialize(splits_df, "csv-splits")
    lines_df = lookup_join(lines_df, splits_df, _SPLIT_KEY, "inner")
    lines_df = lines_df.withColumns(exprs(is_header="place <=> header_place"))
    records_df = lines_df.where("odd_inside + odd_before = 0").select(
        "is_header", "line"
    )
    if metrics["odd"]:
        merged_df = _merge_multiline_records(
            lines_df.where("odd_inside + odd_before > 0")
        )
        records_df = records_df.union(merged_df.select("is_header", "line"))
    records_df = records_df.select(
        "is_header", *aliased_columns(record=strip_carriage_return("line"))
    )
    records_df = records_df.where("trim(record) != ''")
    if splits_df.selectExpr("bool_and(same_header)").first()[0]:
        headers = [metrics["first_line"].removesuffix("\r")]
    else:
        distinct_headers_df = records_df.where("is_header").select("record").distinct()
        headers = (row.record for row in distinct_headers_df.toLocalIterator())
    return Records(headers, records_df.where("NOT is_header").select("record"))


def parse_record(schema: str, **options: str) -> Column:
    """Parse ``record`` into a struct, handling quotes and nulls like :func:`csv_reader`."""
    return from_csv(
        "record", schema, {"escape": '"', "nullValue": _NULL_SENTINEL} | options
    )


def write_csv(df: DataFrame, path: str, **options: str | int) -> None:
    """Write CSV part files with headers, replacing previous output. ``options`` go to Spark."""
    with replacing(df.sparkSession, path) as output_dir:
        df.write.options(**options).csv(
            output_dir,
            "append",
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
