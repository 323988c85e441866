"""Tests for reading feed files and lookup files."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtally import Tables
from airtally.errors import LookupFileError, NoFeedFilesError, NoUsableRowsError
from airtally.operators.joins import BROADCAST_LIMIT_SETTING
from airtally.sources import storage
from airtally.sources.feed_folder import FeedFolder
from airtally.sources.feed_table import BODY_TABLE_SCHEMA, FeedTable
from airtally.sources.ingest import (
    file_status,
    make_tracked_marker,
    load_feed_folder,
    parse_lines,
    stage_feeds,
)
from airtally.sources.lookups import LookupFolder
from tests.builders import (
    make_airing,
    make_feed_text,
    collect_sorted_rows,
    write_feed,
    write_lookups,
    write_unreadable_feed,
)
from tests.compare import assert_same_rows
from tests.hostile import BOM


@pytest.fixture(scope="module")
def hostile_folder(hostile_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("feeds") / "a folder+%41"
    folder.mkdir()
    for file in pq.read_table(Path(hostile_dir) / "drop_files.parquet").to_pylist():
        (folder / file["file_name"]).write_bytes(file["body"].encode())
    return str(folder)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_feed(
        tmp_path, "1", 'Product\tAir Date\tStation\nDUX\t"a\tb"\t""\nDUX\t\n'.ljust(401)
    )
    write_feed(
        tmp_path, "2", f"{BOM} AirDate \tNote\tProduct\r\nx\ty\tDUX\tz\r\n".ljust(401)
    )
    airings_df = load_feed_folder(spark, str(tmp_path), ["DUX"])
    assert collect_sorted_rows(airings_df, "air_date", "station", "agency") == [
        ("a\tb", "", ""),
        ("x", "", ""),
        (None, None, ""),
    ]


def test_invalid_files_are_skipped_with_warning(spark, tmp_path, caplog):
    valid_text = make_feed_text([make_airing(), make_airing(product="NEW")])
    write_feed(tmp_path, "good", valid_text)
    write_feed(tmp_path, "small", "Product\nDUX\n".ljust(400))
    write_feed(tmp_path, "clash", valid_text.replace("Agency", "AirDate"))
    write_unreadable_feed(spark, tmp_path, "broken", valid_text)
    for subfolder in ("old", "year=2026", "S_All_6_folder.txt"):
        write_feed(tmp_path / subfolder, "nested", valid_text)
    airings_df = load_feed_folder(spark, str(tmp_path), ["DUX"])
    assert collect_sorted_rows(airings_df, "file_name") == [("S_All_6_good.txt",)]
    read_warning, header_warning = sorted(caplog.messages)
    assert read_warning.startswith(
        "Skipped S_All_6_broken.txt: it could not be read (ChecksumException"
    )
    assert (
        header_warning
        == "Skipped S_All_6_clash.txt: two names in its header stand for the same column"
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 10])
def test_reads_file_names_with_special_characters_and_ignores_subfolders(
    spark, tmp_path, whole_file_bytes
):
    keys = ("12:30", "[a]", "a,b", "{x}*?", "a\\b %41+é")
    for key in keys:
        write_feed(tmp_path, key, make_feed_text([make_airing()]))
    write_feed(tmp_path / "old" / "deep", "nested", make_feed_text([make_airing()]))
    folder = FeedFolder(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    statuses = collect_sorted_rows(
        file_status(folder, folder.lines()), "file_name", "file_status"
    )
    assert statuses == [(f"S_All_6_{key}.txt", "ok") for key in sorted(keys)]
    assert len(folder.listing().inputFiles()) == len(keys)


def test_file_with_transient_read_failure_is_not_skipped(spark, tmp_path, monkeypatch):
    text = make_feed_text([make_airing()])
    original_fault = FeedFolder.fault
    flaky_path = write_unreadable_feed(spark, tmp_path, "flaky", text)

    def repair_and_retry(folder: FeedFolder, name: str) -> str | None:
        storage.write_note(spark, str(flaky_path), text)
        return original_fault(folder, name)

    monkeypatch.setattr(FeedFolder, "fault", repair_and_retry)
    staged = stage_feeds(FeedFolder(spark, str(tmp_path)), make_tracked_marker(["DUX"]))
    assert staged.rows().count() == 1 and collect_sorted_rows(
        staged.files, "file_status"
    ) == [("ok",)]


def test_missing_selected_file_yields_no_lines(spark, tmp_path):
    write_feed(tmp_path, "1", make_feed_text([make_airing()]))
    selected_df = spark.createDataFrame(
        [("S_All_6_1.txt",), ("S_All_6_gone.txt",)], ["file_name"]
    )
    assert FeedFolder(spark, str(tmp_path)).only(selected_df).lines().count() == 2


def test_folder_without_rows_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing here")
    for folder in (tmp_path / "absent", tmp_path):
        with pytest.raises(NoFeedFilesError):
            load_feed_folder(spark, str(folder), ["DUX"])
    write_feed(tmp_path, "empty", "")
    with pytest.raises(NoUsableRowsError):
        load_feed_folder(spark, str(tmp_path), ["DUX"])


@pytest.mark.parametrize("whole_file_bytes", [10**6, 2000])
def test_feed_folder_matches_feed_table(
    spark, set_conf, hostile_dir, hostile_folder, whole_file_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", "3001")
    set_conf("spark.sql.files.openCostInBytes", "0")
    table = Tables(spark, hostile_dir).vendor_files()
    folder = FeedFolder(spark, hostile_folder, whole_file_bytes=whole_file_bytes)
    is_data_line = "line_number > 1"
    assert_same_rows(
        parse_lines(folder).where(is_data_line), parse_lines(table).where(is_data_line)
    )
    assert_same_rows(folder.headers(), table.headers())


def test_reads_only_selected_files(spark, set_conf, hostile_dir, hostile_folder):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Tables(spark, hostile_dir).vendor_files()
    selected_df = table.listing().where("file_name LIKE '%1.txt'")
    folder = FeedFolder(spark, hostile_folder, whole_file_bytes=2000).only(selected_df)
    select_exprs = (
        "file_name",
        "line_number",
        "IF(line_number > 1, line, header) AS line",
    )
    expected_df = table.only(selected_df).lines().selectExpr(*select_exprs)
    assert_same_rows(folder.lines().selectExpr(*select_exprs), expected_df)
    assert collect_sorted_rows(folder.listing(), "file_name") == collect_sorted_rows(
        selected_df, "file_name"
    )


def test_unselected_file_is_not_opened(spark, tmp_path):
    write_feed(tmp_path, "good", make_feed_text([make_airing()]))
    write_unreadable_feed(spark, tmp_path, "broken", make_feed_text([make_airing()]))
    folder = FeedFolder(spark, str(tmp_path), skip_unreadable=False)
    assert (
        folder.only(folder.listing().where("file_name LIKE '%good%'")).lines().count()
        == 2
    )


def test_feed_table_lines_do_not_depend_on_whole_file_threshold(spark, hostile_dir):
    table = Tables(spark, hostile_dir).vendor_files()
    assert_same_rows(replace(table, whole_file_bytes=2000).lines(), table.lines())


def test_large_body_with_null_size_is_split_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_size_row = ("S_All_6_1.txt", None, None, "x\n" * 40_000)
    files_df = spark.createDataFrame([null_size_row], BODY_TABLE_SCHEMA)
    lines_df = FeedTable(files_df, whole_file_bytes=2000).lines()
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_large_file_corrupted_near_end_yields_no_lines(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "100000")
    write_unreadable_feed(
        spark, tmp_path, "broken", make_feed_text([make_airing()] * 5000)
    )
    folder = FeedFolder(spark, str(tmp_path), whole_file_bytes=1000)
    status_df = file_status(folder, folder.lines())
    assert collect_sorted_rows(status_df, "file_status", "data_lines") == [
        ("unreadable", 0)
    ]


def test_lookup_preserves_line_order_and_blanks(spark, tmp_path):
    text = f'{BOM} Call Sign ,note,group_owner\r\nQB,x,""\r\n QA ,,\r\nQC,,"a, ""b""\nc"\r\n'
    (tmp_path / "Owners.csv").write_bytes(text.encode())
    file_names = {"station_owners": "Owners.csv"}
    header_aliases = {"Call Sign": "station"}
    owners_df = LookupFolder(spark, str(tmp_path), file_names, header_aliases).read(
        "station_owners"
    )
    assert collect_sorted_rows(owners_df) == [
        (1, "QB", ""),
        (2, " QA ", None),
        (3, "QC", 'a, "b"\nc'),
    ]


def test_only_translations_and_time_zones_are_optional(spark, tmp_path):
    folder = Path(
        write_lookups(
            tmp_path / "lists", without=["product_translations", "weekbreaks"]
        )
    )
    (folder / "markets.csv").write_text("market_code\n1\n")
    (folder / "station_owners.csv").write_text("station\nQAAA\n")
    lookups = LookupFolder(spark, str(folder))
    assert lookups.read("product_translations") is None
    assert lookups.read("markets").columns == ["line_no", "market_code"]
    with pytest.raises(LookupFileError, match="weekbreaks list is missing"):
        lookups.read("weekbreaks")
    with pytest.raises(LookupFileError, match="group_owner"):
        lookups.read("station_owners")
