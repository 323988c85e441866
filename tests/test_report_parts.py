"""Tests that report part files are limited in size and round-trip unchanged."""

import gzip

from airtally.dashboard.snapshot import ReportSnapshot
from airtally.plans.queries import station_report
from airtally.sources.reports import CsvStyle, write_report_csv
from tests.builders import make_airing, make_tables


def test_large_upload_backup_limits_records_per_file(spark, set_conf, tmp_path):
    single_row_df = station_report(
        spark, make_tables(spark, tmp_path / "data", [make_airing()]).path
    ).limit(1)
    report_df = single_row_df.selectExpr(
        "*", "explode(sequence(0, 100000)) AS copy"
    ).drop("copy")
    write_report_csv(report_df, str(tmp_path / "upload"), CsvStyle(parts=1))
    (upload_path,) = (tmp_path / "upload").glob("part-*.csv")

    set_conf("spark.sql.files.minPartitionNum", "1")
    snapshot = ReportSnapshot(spark, str(tmp_path / "table"), str(tmp_path / "backup"))
    assert snapshot.upload(str(upload_path))
    parts = sorted((tmp_path / "backup").glob("*/part-*"))
    assert len(parts) == 2
    assert [gzip.decompress(part.read_bytes()).count(b"\n") - 1 for part in parts] == [
        100_000,
        1,
    ]
    assert snapshot.current().count() == 100_001
    assert snapshot.current().distinct().collect() == single_row_df.collect()
