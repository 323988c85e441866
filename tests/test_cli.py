"""End-to-end CLI tests using input and output files."""

import csv
from pathlib import Path

import pytest

from airtally.catalog import QUERIES
from airtally.cli import main
from airtally.settings import Settings
from airtally.sources.feeds import FeedRules
from airtally.sources.reports import report_name
from tests.builders import (
    WEEK,
    make_airing,
    make_feed_text,
    collect_sorted_rows,
    write_feed,
    write_lookups,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*words: object, **options: object) -> int:
    flags = [arg for name, value in options.items() for arg in (f"--{name}", value)]
    return main([str(arg) for arg in (*words, *flags)])


def read_csv(folder: Path, *columns: str) -> list[tuple]:
    readers = (
        csv.DictReader(part.read_text().splitlines()) for part in folder.glob("part-*")
    )
    return [
        tuple(row[column] for column in columns) for reader in readers for row in reader
    ]


@pytest.fixture
def job(tmp_path) -> dict:
    write_feed(
        tmp_path / "feeds",
        "1",
        make_feed_text([make_airing(), make_airing(product="KEL")]),
    )
    lookup_dir = write_lookups(tmp_path / "lists")
    return {
        "start": WEEK.start,
        "end": WEEK.end,
        "lists": lookup_dir,
        "output": tmp_path / "report.csv",
    }


def test_report_from_a_feed_folder(tmp_path, job, caplog):
    assert run("report", feeds=tmp_path / "feeds", parts=1, **job) == 0
    assert read_csv(job["output"], "station", "product", "air_date", "daypart") == [
        ("QAAA", "DUX", "06/01/2026", "Prime"),
        ("QAAA", "KEL", "06/01/2026", "Prime"),
        ("QBBB", "", "", ""),
        ("QCCC", "", "", ""),
    ]
    assert {"S_All_6_1.txt: 2 rows", "Stage report: 4 rows"} <= set(caplog.messages)

    settings = tmp_path / "settings.toml"
    settings.write_text(
        'products = ["KEL"]\n[report_headers]\nproduct = "Show/`Code`."\n'
    )
    assert (
        run(
            "--quiet", "--settings", settings, "report", feeds=tmp_path / "feeds", **job
        )
        == 0
    )
    assert sorted(read_csv(job["output"], "Show/`Code`.")) == [("",), ("",), ("KEL",)]
    snapshot = {"table": tmp_path / "current", "backup": tmp_path / "backup"}
    assert run("upload", job["output"], **snapshot) == 1
    assert run("--settings", settings, "upload", job["output"], **snapshot) == 0


def test_refresh_report_upload_and_export(tmp_path, job):
    job |= {"archive": tmp_path / "archive"}
    assert run("--quiet", "report", **job) == 1
    assert run("--quiet", "report", "--refresh", vendor=tmp_path / "feeds", **job) == 0
    write_feed(tmp_path / "feeds", "2", make_feed_text([make_airing()] * 3))
    assert run("--quiet", "report", **job) == 0
    assert len(read_csv(job["output"], "station")) == 4

    snapshot = {"table": tmp_path / "current", "backup": tmp_path / "backup"}
    assert run("upload", tmp_path / "lists" / "roster.csv", **snapshot) == 1
    assert run("upload", job["output"], **snapshot) == 0
    assert run("restore", **snapshot) == 0

    export_path = tmp_path / "view.csv"
    assert (
        run("export", "--station", "QAAA", "QBBB", output=export_path, **snapshot) == 0
    )
    assert sorted(read_csv(export_path, "station")) == [("QAAA",), ("QAAA",), ("QBBB",)]
    assert (
        run(
            "export", grid="show_name", start=WEEK.start, output=export_path, **snapshot
        )
        == 0
    )
    assert sorted(read_csv(export_path, "show_name", "aired")) == [
        ("Show A", "1"),
        ("Unlabelled", "1"),
    ]
    assert run("export", grid="show_name", output=export_path, **snapshot) == 0
    assert sorted(read_csv(export_path, "station", "aired")) == [
        ("QAAA", "1"),
        ("QAAA", "1"),
    ]
    assert run("export", tab="designation", output=export_path, **snapshot) == 0
    assert dict(read_csv(export_path, "station", "N aired")) == {
        "QAAA": "2",
        "QBBB": "0",
        "QCCC": "0",
    }


def test_check_saves_data_quality_results(spark, tmp_path, job):
    (tmp_path / "lists" / "markets.csv").write_text(
        "market_code,time_zone\n1,ET\n2,CT\n1 ,\n"
    )
    write_feed(tmp_path / "feeds", "odd", "Product\tNote\n\nDUX\n")
    assert (
        run(
            "check",
            lists=job["lists"],
            feeds=tmp_path / "feeds",
            save=tmp_path / "found",
        )
        == 0
    )

    def read_result(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "found" / name)), *columns
        )

    assert read_result("list_conflicts") == [("markets", "1", "ET", 2, 2)]
    assert read_result("dead_rules", "rule_order", "rule_status") == [(3, "wraps")]
    assert read_result("skipped_files", "file_status") == [("too_small",)]
    assert read_result("unusual_headers", "unknown_names") == [(["Note"],)]
    assert read_result("ragged_lines") == [("S_All_6_odd.txt", 3, 2, 1, "DUX")]


def test_ingest(spark, tmp_path, job):
    assert (
        run(
            "ingest", feeds=tmp_path / "feeds", lists=job["lists"], table=tmp_path / "t"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "t" / "rows")).count() == 2


def test_queries_are_listed_and_run(spark, hostile_dir, tmp_path, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    period = ("--period", "2024-02-29", "2024-02-29")
    assert run("query", "weekly_promos", *period, data=hostile_dir, save=tmp_path) == 0
    assert {
        str(row.air_date) for row in spark.read.parquet(str(tmp_path)).collect()
    } == {period[1]}
    assert run("query", "feed_manifest", *period, data=hostile_dir) == 1

    top_programs_args = ("query", "top_programs", "--set", "per_product")
    assert run(*top_programs_args, 2, data=hostile_dir, save=tmp_path) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "program_rank")
    ) == {(1,), (2,)}
    assert run(*top_programs_args, "many", data=hostile_dir) == 1


def test_loads_example_settings_and_rejects_unknown_keys(tmp_path):
    example = Settings.load(str(Path(__file__).parents[1] / "settings.example.toml"))
    assert example.feeds == FeedRules() and example.list_files == {
        "roster": "Stations.csv"
    }
    (tmp_path / "typo.toml").write_text('prodcuts = ["DUX"]')
    assert run("--settings", tmp_path / "typo.toml", "list") == 1


def test_default_report_name_includes_date_range():
    assert report_name(WEEK).endswith("_06.01-07.csv")
