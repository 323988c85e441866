"""Tests for the report's JSON export, reading the output files without Spark."""

import gzip
import json

from airtally.dashboard.queries import report_json_export
from airtally.schema import REPORT_COLUMNS
from tests.builders import make_airing, make_tables


def test_json_export_writes_compressed_part_files(spark, tmp_path):
    tables = make_tables(
        spark, tmp_path / "data", [make_airing(agency=str(n)) for n in range(200)]
    )
    exported_df = report_json_export(
        spark, tables.path, output=str(tmp_path / "export")
    )
    parts = [part.read_bytes() for part in (tmp_path / "export").glob("part-*")]
    assert sum(map(len, parts)) < 100 * exported_df.count()
    records = [
        json.loads(line)
        for part in parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert len(records) == exported_df.count()
    assert {tuple(record) for record in records} == {REPORT_COLUMNS}
    assert {record["agency"] for record in records} - {None} == {
        str(n) for n in range(200)
    }
