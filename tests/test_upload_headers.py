"""Tests for validating every CSV header in an upload without an extra full scan."""

import pytest

from airtally.errors import LayoutError
from airtally.schema import REPORT_COLUMNS
from airtally.sources.reports import CsvStyle, read_uploaded_csv
from tests.metrics import measured

HEADER = ",".join(REPORT_COLUMNS) + "\n"
ROW = "20:15" + "," * (len(REPORT_COLUMNS) - 1) + "\n"


@pytest.fixture
def read(spark, tmp_path):
    def read_parts(*parts: str):
        (upload_dir := tmp_path / "upload").mkdir()
        for n, part in enumerate(parts):
            (upload_dir / f"part-{n}.csv").write_bytes(part.encode())
        return read_uploaded_csv(
            spark, str(upload_dir), CsvStyle(headers={"trp": "rating\npoints"})
        )

    return read_parts


def test_part_files_with_same_header_are_scanned_twice_before_parsing(
    spark, read, tmp_path
):
    with measured(spark, tmp_path / "log") as metrics:
        df = read(*[HEADER + ROW * 500] * 2)
    assert df.count() == 1000 and metrics.rows_read // 1000 == 2


@pytest.mark.parametrize(
    "parts",
    [
        [
            (HEADER + ROW * 2).replace("\n", "\r\n"),
            "",
            " \n",
            HEADER.replace("\n", "\r\n"),
        ],
        ["\n" + HEADER + ROW * 2],
        [HEADER + ROW, HEADER.replace("trp", '"trp"') + ROW],
        [HEADER.replace("trp", '"rating\npoints"') + ROW] * 2,
    ],
    ids=["empty parts", "blank first line", "two spellings", "line break"],
)
def test_unusual_headers_are_accepted(read, parts):
    assert [tuple(row)[:2] for row in read(*parts).collect()] == [("20:15", None)] * 2


# These uploads are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "parts",
    [[HEADER + ROW * 9, ROW + HEADER], [ROW], ["\n"], [""]],
    ids=["late header", "no header", "blank", "empty"],
)
def test_part_file_without_leading_header_is_rejected(read, parts):
    with pytest.raises(LayoutError):
        read(*parts)
