"""Tests for writing feed rows partitioned by week without buffering them in task memory."""

from datetime import date, timedelta

import pytest

from airtally.plans.refresh import write_by_week
from tests.builders import WEEK, make_airing, make_tables, collect_sorted_rows
from tests.metrics import measured

WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def on(day: date) -> dict:
    return make_airing(air_date=f"{day:%m/%d/%Y}")


def test_interleaved_weeks_are_written_without_buffering(spark, tmp_path):
    rows = [on(WEEK.start + timedelta(weeks=n % 13)) for n in range(500)]
    airings = make_tables(spark, tmp_path / "data", rows).airings
    with measured(spark, tmp_path / "log") as metrics:
        write_by_week(airings, str(tmp_path / "weeks"))
    assert (metrics.rows_read, metrics.peak_bytes) == (500, 0)


@pytest.mark.parametrize("weeks", [3, 40])
def test_rows_are_partitioned_by_week_regardless_of_partition_count(
    spark, tmp_path, weeks
):
    week_starts = [WEEK.start + timedelta(weeks=n) for n in range(weeks)] * 2
    undated_rows = [make_airing(air_date=text) for text in (None, "", "2/30/2026")] + [
        {}
    ]
    rows = [
        row | {"row_id": 1}
        for row in (*undated_rows, *map(on, week_starts), *undated_rows)
    ]
    airings = make_tables(spark, tmp_path / "data", rows).airings
    assert collect_sorted_rows(
        write_by_week(airings, str(tmp_path / "weeks"))
    ) == collect_sorted_rows(airings)
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "weeks")), "week_start", "air_date"
    )
    assert written_rows[:-8] == [
        (day, on(day)["air_date"]) for day in sorted(week_starts)
    ]
    assert [week for week, _ in written_rows[-8:]] == [None] * 8


def test_empty_input_returns_empty_table_and_preserves_session_conf(
    spark, set_conf, tmp_path
):
    set_conf(WRITERS_SETTING, "2")
    airings = make_tables(spark, tmp_path / "data").airings
    assert write_by_week(airings, str(tmp_path / "weeks")).isEmpty()
    assert spark.conf.get(WRITERS_SETTING) == "2"
