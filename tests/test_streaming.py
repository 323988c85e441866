"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally.catalog import QUERIES
from airtally.definitions import load_definitions
from airtally.operators.filters import filter_reportable
from airtally.sources.ingest import load_feed_folder
from airtally.sources.tables import SCHEMAS
from airtally.streaming.ingest import FeedIngest
from airtally.streaming.job import StreamJob, airings_stream
from airtally.streaming.promos import distinct_spots_job
from airtally.streaming.queries import stream_station_silence
from airtally.streaming.totals import weekly_summary_job
from tests.builders import (
    make_airing,
    make_feed_text,
    make_tables,
    collect_sorted_rows,
    write_feed,
    write_unreadable_feed,
)
from tests.compare import assert_matches_sql, assert_same_rows


class IncrementalDataSource:
    """A copy of a data directory whose airings are appended incrementally as part files."""

    def __init__(self, source: str, target_dir: Path) -> None:
        self.path = str(target_dir)
        self._parts = target_dir / "airings.parquet"
        self._parts.mkdir(parents=True)
        self._airings = pq.read_table(f"{source}/airings.parquet")
        for name in SCHEMAS.keys() - {"airings"}:
            pq.write_table(
                pq.read_table(f"{source}/{name}.parquet"),
                target_dir / f"{name}.parquet",
            )

    def deliver(self, start: int, end: int | None) -> None:
        pq.write_table(
            self._airings[start:end], staging_path := self._parts / "_arriving"
        )
        staging_path.rename(self._parts / f"part-{start}.parquet")


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_reference_sql_after_restarts_and_replay(
    spark, hostile_dir, tmp_path, name
):
    stream_source = IncrementalDataSource(hostile_dir, tmp_path / "data")
    output = tmp_path / "output"
    stream_source.deliver(0, 900)
    QUERIES[name](spark, stream_source.path, output=str(output))
    stream_source.deliver(900, 1700)
    QUERIES[name](spark, stream_source.path, output=str(output))
    delete_last_commit(output)
    stream_source.deliver(1700, None)
    result = QUERIES[name](spark, stream_source.path, output=str(output))
    assert_matches_sql(result, load_definitions()[name], hostile_dir)


def test_late_airings_split_and_fill_silent_periods(spark, tmp_path):
    days = [1, 10, 5, 3, 8]
    source = make_tables(
        spark, tmp_path / "source", [make_airing(air_date=f"6/{d}/2026") for d in days]
    )
    stream_source = IncrementalDataSource(source.path, tmp_path / "data")
    for start, end, expected in [(0, 2, [(8,)]), (2, 3, [(3,), (4,)]), (3, 5, [])]:
        stream_source.deliver(start, end)
        result = stream_station_silence(
            spark, stream_source.path, output=str(tmp_path / "output")
        )
        assert collect_sorted_rows(result, "silent_days") == expected


def test_running_job_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    source = make_tables(
        spark,
        tmp_path / "source",
        [make_airing(), make_airing(), make_airing(air_time="9:00")],
    )
    stream_source = IncrementalDataSource(source.path, tmp_path / "data")
    promos = filter_reportable(
        airings_stream(spark, f"{stream_source.path}/airings.parquet"), ["DUX"]
    )
    job = distinct_spots_job(promos, str(tmp_path / "output"))
    original_conf = spark.conf.getAll
    query = job.start(every="0 seconds")
    try:
        assert spark.conf.getAll == original_conf
        for start, expected_count in enumerate([1, 1, 2]):
            stream_source.deliver(start, start + 1)
            query.processAllAvailable()
            assert job.read().count() == expected_count
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()


def test_weekly_summary_updates_state_only_for_spots_in_batch(spark, tmp_path):
    """Each batch has 50 new spots and one recurring spot whose duration increases, then decreases."""
    rows = [
        (
            make_airing(air_time=f"20:{batch}:{n}")
            if n
            else make_airing(air_time="9:00", duration_cml=seconds)
        )
        for batch, seconds in enumerate(["15", "60", "60", "120", "30", "junk"])
        for n in range(51)
    ]
    source = make_tables(spark, tmp_path / "source", rows)
    stream_source = IncrementalDataSource(source.path, tmp_path / "data")
    for start in range(0, len(rows), 51):
        stream_source.deliver(start, start + 51)
    promos = filter_reportable(
        airings_stream(spark, f"{stream_source.path}/airings.parquet", 1), ["DUX"]
    )
    job = weekly_summary_job(promos, source.roster, None, str(tmp_path / "output"))
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
        batches = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
    finally:
        query.stop()
    assert [batch.stateOperators[0].numRowsUpdated for batch in batches] == [52] * 6
    assert collect_sorted_rows(job.read()) == [
        (date(2026, 6, 1), "QAAA", "Unlabelled", 301, 152.0, 306.0)
    ]


def test_catch_up_preserves_session_conf(spark, hostile_dir, tmp_path):
    key = "spark.sql.shuffle.partitions"
    observed_values = []
    writer = airings_stream(
        spark, f"{hostile_dir}/airings.parquet"
    ).writeStream.foreachBatch(
        lambda batch_df, _: observed_values.append(
            (spark.conf.get(key), batch_df.sparkSession.conf.get(key))
        )
    )
    StreamJob(spark, str(tmp_path), writer, lambda: None, {key: "3"}).catch_up()
    assert observed_values == [("8", "3")]


def test_each_feed_file_is_ingested_once(spark, tmp_path):
    feed_dir = tmp_path / "feeds"
    output = tmp_path / "output"
    ingest = FeedIngest(spark, str(feed_dir), str(output), ["DUX"])
    text = make_feed_text([make_airing(), make_airing(), make_airing(product="NEW")])
    write_feed(feed_dir, "1", text)
    write_feed(feed_dir, "clash", text.replace("Agency", "AirDate"))
    empty_file = write_feed(feed_dir, "zero", "")
    write_feed(feed_dir / "old", "nested", text)
    assert ingest.job(files_per_batch=2).catch_up().count() == 2

    delete_last_commit(output)
    write_feed(feed_dir, "12:30 years ago", text, modified=1_000_000)
    write_unreadable_feed(spark, feed_dir, "broken", text)
    assert_same_rows(
        ingest.job().catch_up(), load_feed_folder(spark, str(feed_dir), ["DUX"])
    )
    empty_file.unlink()
    assert collect_sorted_rows(ingest.skipped(), "file_name", "file_status") == [
        ("S_All_6_broken.txt", "unreadable"),
        ("S_All_6_clash.txt", "bad_header"),
        ("S_All_6_zero.txt", "too_small"),
    ]
