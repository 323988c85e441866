"""Read and write the station report: CSV for users and uploads, JSON Lines for the dashboard."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airtally.errors import LayoutError
from airtally.functions.parsing import REPORT_DATE_FORMAT
from airtally.functions.sql import literal
from airtally.operators.columns import format_air_date
from airtally.periods import DateRange
from airtally.schema import REPORT_COLUMNS, REPORT_TYPES, ddl
from airtally.sources.csv import csv_reader, parse_record, read_records, write_csv
from airtally.sources.sinks import replacing

TYPED_SCHEMA = ddl(REPORT_TYPES)
FORMATTED_SCHEMA = ddl(REPORT_TYPES | {"air_date": "string"})
# Cap the rows per part file, because each file is read back by a single task.
ROWS_PER_PART = 100_000

_STRICT_READ_OPTIONS = {"dateFormat": REPORT_DATE_FORMAT, "mode": "FAILFAST"}


def check_report_columns(columns: Sequence[str]) -> None:
    """Raise unless ``columns`` matches the report's 43 columns exactly and in order."""
    if tuple(columns) == REPORT_COLUMNS:
        return
    missing = [name for name in REPORT_COLUMNS if name not in columns]
    unknown = [name for name in columns if name not in REPORT_COLUMNS]
    detail = (
        f"missing {missing}, unknown {unknown}" if missing or unknown else "wrong order"
    )
    raise LayoutError(f"not the {len(REPORT_COLUMNS)} report columns: {detail}")


def report_name(period: DateRange) -> str:
    """The default name of a report, such as ``station_report_06.01-07.csv``."""
    return f"station_report_{period.start:%m.%d}-{period.end:%d}.csv"


@dataclass(frozen=True)
class CsvStyle:
    """Output options for a report CSV.

    By default each task writes its own part files without a shuffle. ``parts`` sets the number of
    files, sorted by station and date; use 1 for a report that will be opened in a spreadsheet.
    ``headers`` renames columns in the header for consumers that expect different names.
    ``compression`` sets the codec for the part files, such as ``gzip``.
    """

    parts: int | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    compression: str = "none"


def write_report_csv(
    report_df: DataFrame, path: str, style: CsvStyle = CsvStyle()
) -> None:
    """Write the report as a folder of CSV part files with headers and MM/DD/YYYY dates."""
    check_report_columns(report_df.columns)
    if style.parts is not None:
        sort_cols = ["station", "air_date", "product", "air_time"]
        report_df = report_df.repartitionByRange(
            style.parts, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    write_csv(
        format_air_date(report_df).withColumnsRenamed(dict(style.headers)),
        path,
        compression=style.compression,
        maxRecordsPerFile=ROWS_PER_PART if style.parts is None else 0,
    )


def read_report_csv(
    spark: SparkSession, path: str, *, parse_dates: bool = True
) -> DataFrame:
    """Read a job-generated report CSV by column position. A malformed row fails the read."""
    schema = TYPED_SCHEMA if parse_dates else FORMATTED_SCHEMA
    return csv_reader(spark).options(**_STRICT_READ_OPTIONS).schema(schema).load(path)


def read_uploaded_csv(
    spark: SparkSession, path: str, style: CsvStyle = CsvStyle()
) -> DataFrame:
    """Read an external report CSV (one file or a folder of part files), validating every header.

    Large files are split across tasks. A malformed row fails the read.
    """
    try:
        records = read_records(spark, path)
    except AnalysisException as error:
        raise LayoutError(f"there is nothing to read at {path}") from error
    header_to_column = {name: column for column, name in style.headers.items()}
    header = None
    for header in csv.reader(records.headers):
        check_report_columns([header_to_column.get(name, name) for name in header])
    if header is None:
        raise LayoutError("there is no header to read")
    parsed_df = records.rows.select(parse_record(TYPED_SCHEMA, **_STRICT_READ_OPTIONS))
    return parsed_df.toDF("cells").select("cells.*")


def write_report_json(
    report_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write the report as JSON Lines with all 43 fields, explicit nulls and MM/DD/YYYY dates.

    Field names dominate each line, so output is compressed unless ``compression`` is ``none``.
    """
    check_report_columns(report_df.columns)
    with replacing(report_df.sparkSession, path) as output_dir:
        writer = format_air_date(report_df).write.option(
            "maxRecordsPerFile", ROWS_PER_PART
        )
        writer.json(
            output_dir, "append", compression=compression, ignoreNullFields=False
        )


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON records with the report schema, adding each one's key count as ``member_count``.

    The count distinguishes missing fields from explicit nulls, which the schema alone cannot.
    """
    return (
        spark.read.text(path)
        .selectExpr(
            f"from_json(value, {literal(FORMATTED_SCHEMA)}, map('mode', 'FAILFAST')) AS record",
            "size(json_object_keys(value)) AS member_count",
        )
        .select("record.*", "member_count")
    )
