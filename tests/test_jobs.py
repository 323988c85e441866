"""Tests for jobs that write output: reruns, mid-run failures and rejected operations."""

import logging
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally import DateRange, Tables
from airtally.dashboard.snapshot import ReportSnapshot
from airtally.errors import AirtallyError, ForeignOutputError, NothingPublishedError
from airtally.operators.columns import format_air_date
from airtally.plans import queries, refresh
from airtally.plans.accounting import mark_stages
from airtally.plans.archive import FeedArchive
from airtally.plans.backfill import ReportHistory
from airtally.plans.refresh import RefreshCounts
from airtally.plans.regressions import compare_with_published
from airtally.plans.roster_updates import StoredRoster
from airtally.plans.weekly import run_weekly_report
from airtally.quality.rows import validate
from airtally.sources import storage
from airtally.sources.feed_folder import FeedFolder
from airtally.sources.ingest import read_feed_folder
from airtally.sources.reports import CsvStyle, read_uploaded_csv, write_report_csv
from airtally.sources.sinks import write_table
from airtally.sources.versions import VersionedTable
from tests.builders import (
    WEEK,
    make_airing,
    make_feed_text,
    make_tables,
    collect_sorted_rows,
    write_feed,
    write_unreadable_feed,
)
from tests.compare import assert_same_rows
from tests.hostile import BOM


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments):
    raise SimulatedJobFailure


def test_rerun_overwrites_own_output_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_table(spark.range(2), str(tmp_path / "table")).count() == 2
    feed_path = write_feed(tmp_path / "feeds", "1", "precious")
    spark.range(3).write.parquet(str(tmp_path / "input"))
    for path in (feed_path, feed_path.parent, tmp_path, tmp_path / "input"):
        with pytest.raises(ForeignOutputError):
            write_table(spark.range(2), str(path))
    assert feed_path.read_text() == "precious"


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "table"))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        write_table(failing_df, str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5


def test_weekly_job_stages_only_filtered_rows_and_counts(spark, tmp_path, caplog):
    out_of_range = [make_airing(air_date=f"5/{day}/2026") for day in range(1, 31)]
    rows = [
        make_airing(),
        make_airing(),
        make_airing(air_time="3:00"),
        make_airing(product="NEW"),
        *out_of_range,
    ]
    feed_dir = str(write_feed(tmp_path / "feeds", "1", make_feed_text(rows)).parent)
    marker = partial(mark_stages, allow_list=["DUX"], period=WEEK)
    staged = read_feed_folder(spark, feed_dir, marker, few_kept=True)
    assert staged.tallies.count() == 5 and staged.rows().count() == 2

    lookups = make_tables(spark, tmp_path / "data")
    with caplog.at_level(logging.INFO, "airtally"):
        run_weekly_report(
            spark, WEEK.start, WEEK.end, feed_dir, lookups, ["DUX"], f"{tmp_path}/out"
        )
    counts = {
        "union": 34,
        "tracked": 33,
        "in_range": 3,
        "weekly": 2,
        "enriched": 2,
        "report": 4,
    }
    stage_messages = (f"Stage {stage}: {count} rows" for stage, count in counts.items())
    assert caplog.messages[1:] == ["S_All_6_1.txt: 34 rows", *stage_messages]


def test_temporary_scratch_removes_only_files_created_in_context(spark):
    existing_df = storage.materialize(spark.range(2), "kept")
    with storage.temporary_scratch(spark):
        temp_file, *_ = storage.materialize(spark.range(2), "temporary").inputFiles()
        assert storage.exists(spark, temp_file)
    assert not storage.exists(spark, temp_file) and existing_df.count() == 2


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(AirtallyError, match=storage.SHARED_DIR_SETTING):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={storage.SHARED_DIR_SETTING: "hdfs:///x/"}, sparkContext=context
    )
    assert storage.new_scratch_dir(configured_spark, "job").startswith(
        "hdfs:///x/airtally/job-"
    )


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.publish(spark.range(3))
    with pytest.raises(SimulatedJobFailure), table.next_version() as version:
        spark.range(9).write.parquet(version.path)
        stop()
    assert table.read().count() == 3
    table.upsert(spark.range(2, 5), ["id"])
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]


def test_refresh_replaces_whole_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, caplog
):
    new_text = make_feed_text([make_airing(act_ratings="2")] * 2)
    archived_sizes = {
        "resized": 9000,
        "same": len(new_text),
        "old": 9000,
        "emptied": 9000,
        "broken": 9000,
    }
    archived_files = [
        {
            "file_name": f"S_All_6_{key}.txt",
            "size_bytes": size,
            "received_at": datetime(2026, 6, 8),
        }
        for key, size in (archived_sizes | {"tiny": 500}).items()
    ]
    rows = [make_airing(file_name=file["file_name"]) for file in archived_files]
    tables = make_tables(spark, tmp_path / "data", rows, held_files=archived_files)
    vendor_dir = tmp_path / "vendor"
    for key in ("resized", "same", "new"):
        write_feed(vendor_dir, key, new_text)
    write_feed(vendor_dir, "old", new_text, modified=1_000_000)
    write_feed(vendor_dir, "emptied", "")
    corrupt_path = write_unreadable_feed(spark, vendor_dir, "broken", new_text)
    archive = FeedArchive.create(
        tables.airings, tables.held_files, str(tmp_path / "archive")
    )

    def sum_ratings_by_file() -> dict[str, float]:
        grouped = (
            archive.rows()
            .selectExpr("file_name", "double(act_ratings)")
            .groupBy("file_name")
        )
        return {
            Path(name).stem.split("_")[-1]: total
            for name, total in grouped.sum().collect()
        }

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(refresh, "_report", stop)
        archive.merge(FeedFolder(spark, str(vendor_dir)))
    assert sum_ratings_by_file() == dict.fromkeys([*archived_sizes, "tiny"], 1)

    counts = archive.merge(FeedFolder(spark, str(vendor_dir)))
    assert counts == RefreshCounts(
        offered=6, fetched=3, skipped=1, failed=1, set_aside=2
    )
    assert "S_All_6_broken.txt did not arrive" in caplog.text
    assert sum_ratings_by_file() == {
        "resized": 4,
        "new": 4,
        "same": 1,
        "old": 1,
        "broken": 1,
    }

    storage.write_note(spark, str(corrupt_path), new_text)
    assert archive.merge(FeedFolder(spark, str(vendor_dir))).fetched == 1
    assert sum_ratings_by_file() == {
        "resized": 4,
        "new": 4,
        "same": 1,
        "old": 1,
        "broken": 4,
    }


def test_empty_vendor_folder_warns_without_failing(spark, tmp_path, caplog):
    archived_files = [
        {
            "file_name": "S_All_6_1.txt",
            "size_bytes": 450,
            "received_at": datetime(2026, 6, 8),
        }
    ]
    tables = make_tables(
        spark, tmp_path / "data", [make_airing()], held_files=archived_files
    )
    archive = FeedArchive.adopt(
        tables.location("airings"), tables.held_files, f"{tmp_path}/held"
    )
    (tmp_path / "vendor").mkdir()
    counts = archive.merge(FeedFolder(spark, str(tmp_path / "vendor")))
    assert counts == RefreshCounts(
        offered=0, fetched=0, skipped=0, failed=0, set_aside=1
    )
    assert "The vendor has no file" in caplog.text
    assert archive.rows().isEmpty() and tables.airings.count() == 1


def test_backfill_resumes_and_overwrites_individual_weeks(spark, tmp_path, monkeypatch):
    season = DateRange(WEEK.start, date(2026, 6, 14))
    first_week, second_week = season.mondays()
    tables = make_tables(
        spark, tmp_path / "data", [make_airing(), make_airing(air_date="6/9/2026")]
    )
    inputs = tables.airings, tables.tracked_products, tables
    history = ReportHistory(spark, str(tmp_path / "history"))

    assert history.backfill(*inputs, WEEK) == [first_week]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(storage, "write_note", stop)
        history.backfill(*inputs, season)
    assert history.backfill(*inputs, season) == [second_week]
    assert history.backfill(*inputs, season) == []

    history.replace_weeks(tables.airings, [], tables, [WEEK.end])
    assert collect_sorted_rows(
        history.read().where("station = 'QAAA'"), "week_start", "product"
    ) == [
        (first_week, None),
        (second_week, "DUX"),
    ]
    assert history.read(week_of=second_week).count() == 3


def test_reapplying_roster_changes_leaves_stations_unchanged(spark, tmp_path):
    changes = [
        {
            "change_id": n,
            "changed_at": datetime(2026, 1, day),
            "change_kind": kind,
            "station": station,
        }
        for n, (day, kind, station) in enumerate(
            [
                (2, "put", "QAAA"),
                (1, "drop", "QAAA"),
                (1, "put", "QBBB"),
                (1, "drop", "QBBB"),
            ]
            + [(1, "put", "QNEW"), (9, "move", "QCCC"), (9, "put", None)]
        )
    ]
    tables = make_tables(spark, tmp_path / "data", roster_changes=changes * 2)
    roster = StoredRoster.create(tables.roster, str(tmp_path / "roster"))
    roster.merge(tables.roster_changes)
    expected = [("QAAA", "updated"), ("QCCC", "kept"), ("QNEW", "added")]
    assert collect_sorted_rows(roster.read(), "station", "origin") == expected
    assert collect_sorted_rows(roster.set_aside(), "reason") == [
        ("no station",),
        ("unknown kind",),
    ]
    roster.merge(tables.roster_changes)
    assert collect_sorted_rows(roster.read(), "station") == [
        row[:1] for row in expected
    ]


def test_validation_stores_every_row_unchanged(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "airtally")
    tables = make_tables(
        spark,
        tmp_path / "data",
        [make_airing(), make_airing(station=" ", air_day="Tue")],
    )
    validation = validate(tables.airings, str(tmp_path / "checked"))
    assert collect_sorted_rows(validation.quarantine, "row_id", "faults") == [
        (2, ["station", "weekday"])
    ]
    assert_same_rows(
        validation.clean.union(validation.quarantine.drop("faults")), tables.airings
    )
    assert "Of 2 rows, 1 went to the quarantine" in caplog.text


def test_invalid_upload_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = ReportSnapshot(spark, str(tmp_path / "table"), str(tmp_path / "backup"))
    with pytest.raises(NothingPublishedError):
        snapshot.current()
    report_df = queries.station_report(
        spark, make_tables(spark, tmp_path / "data", [make_airing()]).path
    )
    write_report_csv(report_df, str(tmp_path / "good"), CsvStyle(parts=1))
    (valid_path,) = (tmp_path / "good").glob("part-*.csv")
    assert snapshot.upload(str(valid_path))

    # Deliberately malformed uploads, each given as the contents of its part files.
    text = valid_path.read_text()
    swapped_text = text.replace("agency,product", "product,agency")
    invalid_uploads = {
        "swapped": [swapped_text],
        "second-part-swapped": [text + text.partition("\n")[2], swapped_text],
        "bad-date": [text.replace("06/01/2026", "yesterday")],
        "cut-short": [text[:-20]],
        "empty": [""],
    }
    for name, parts in invalid_uploads.items():
        (tmp_path / name).mkdir()
        for n, part in enumerate(parts):
            (tmp_path / name / f"part-{n}.csv").write_text(part)
        assert not snapshot.upload(str(tmp_path / name)), name
    assert_same_rows(snapshot.current(), report_df)
    restored_snapshot = ReportSnapshot(
        spark, str(tmp_path / "new-table"), snapshot.backup_path
    )
    assert_same_rows(restored_snapshot.current(), report_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_upload_is_read_in_parallel(spark, set_conf, tmp_path, line_end):
    titles = [None, "", ' a, "b" ', "one\ntwo", '"\n\n"\r\n', "tall\n" * 2000, "é\r"]
    rows = [make_airing(isci_title=title) for title in (titles + ["flat"] * 60) * 5]
    report_df = queries.station_report(
        spark, make_tables(spark, tmp_path / "data", rows).path
    )

    def quote_field(value: object) -> str:
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    records = [report_df.columns, *format_air_date(report_df).collect()]
    text = (
        BOM
        + line_end.join(",".join(map(quote_field, record)) for record in records)
        + line_end * 2
    )
    (tmp_path / "upload.csv").write_bytes(text.encode())
    set_conf("spark.sql.files.maxPartitionBytes", "4001")
    set_conf("spark.sql.files.openCostInBytes", "0")
    uploaded_df = read_uploaded_csv(spark, str(tmp_path / "upload.csv"))
    assert len(uploaded_df.inputFiles()) > 20
    assert_same_rows(uploaded_df, report_df)


def test_compare_with_published_detects_roster_changes(spark, tmp_path):
    rows = [
        make_airing(),
        make_airing(),
        make_airing(station="QBBB", product="KEL", act_ratings="-0.0"),
    ]
    rows.append(make_airing(station="QNEW", product="MOB"))
    tables = make_tables(spark, tmp_path / "data", rows)
    published_path = str(tmp_path / "report.csv")
    write_report_csv(queries.station_report(spark, tables.path), published_path)

    def collect_diff(lookups: Tables) -> list[tuple]:
        products = ["DUX", "KEL", "MOB"]
        return collect_sorted_rows(
            compare_with_published(
                published_path, WEEK, tables.airings, lookups, products
            )
        )

    assert {row[-1] for row in collect_diff(tables)} == {"same"}
    roster = [
        {"station": "QAAA", "roster_owner": ""},
        {"station": "QBBB"},
        {"station": "QNEW"},
    ]
    assert collect_diff(make_tables(spark, tmp_path / "edited", roster=roster)) == [
        ("DUX", 2, 2, 0, 2, 2, "changed"),
        ("KEL", 1, 1, 0, 0, 0, "same"),
        ("MOB", 0, 1, 1, 0, 1, "new"),
        (None, 1, 0, -1, 1, 0, "gone"),
    ]
