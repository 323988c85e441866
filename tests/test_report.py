"""Tests for the station report and dashboard grids against hand-calculated results."""

from dataclasses import fields
from datetime import date

import pytest

from airtally import DateRange, Lookups, Tables
from airtally.dashboard import queries as dashboard
from airtally.dashboard.grids import disambiguate_headings
from airtally.dashboard.selection import filter_report
from airtally.errors import LayoutError, PeriodError
from airtally.operators.filters import filter_reportable
from airtally.plans import queries, report
from airtally.quality.queries import daypart_assignment, daypart_coverage_gaps
from airtally.schema import REPORT_TYPES
from tests.builders import (
    WEEK,
    make_airing,
    make_tables,
    collect_sorted_rows,
    make_rule,
)
from tests.compare import assert_same_rows

EXAMPLE = [
    make_airing(act_ratings="1.5"),
    make_airing(act_ratings="0.5", demo="A25-54"),
    make_airing(
        air_date="06/01/2026", air_time="23:30", duration_cml="15", act_ratings="n/a"
    ),
    make_airing(
        station="QBBB",
        product="KEL",
        market_code="2",
        air_isci="SHORT",
        act_ratings="2",
    )
    | {
        "air_date": "6/7/2026",
        "air_day": "Sun",
        "air_time": "junk",
        "duration_cml": "60",
    },
    make_airing(air_time="02:00:00"),
    make_airing(product="NEW"),
    make_airing(air_date="6/8/2026", air_time="3:00"),
    make_airing(station="QZZZ", air_time="19:00:00"),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Tables:
    return make_tables(spark, tmp_path_factory.mktemp("example"), EXAMPLE)


def test_row_counts_per_stage(spark, example):
    counts = dict(
        collect_sorted_rows(
            queries.stage_counts(spark, example.path), "stage", "row_count"
        )
    )
    assert counts == dict(
        file=8, union=8, tracked=7, in_range=6, weekly=5, enriched=5, report=5
    )


def test_station_report_schema_and_rows(spark, example):
    result = queries.station_report(spark, example.path)
    assert result.dtypes == list(REPORT_TYPES.items())
    columns = (
        "station",
        "daypart",
        "designation",
        "show_name",
        "mf_length",
        "length_in_min",
        "trp",
    )
    assert collect_sorted_rows(result, *columns) == [
        ("QAAA", "", "N", "Show A", 15.0, 0.25, 0.0),
        ("QAAA", "Prime", "N", "Show A", 30.0, 0.5, 0.5),
        ("QAAA", "Prime", "N", "Show A", 30.0, 0.5, 1.5),
        ("QBBB", "", "", None, 0.0, 1.0, 2.0),
        ("QCCC", None, None, None, 0.0, 0.0, 0.0),
    ]


def test_report_tolerates_missing_translations_and_time_zones(example, caplog):
    lookups = {field.name: getattr(example, field.name) for field in fields(Lookups)}
    lookups |= {
        "markets": example.markets.drop("time_zone"),
        "product_translations": None,
    }
    result = report.station_report(example.promos(WEEK), Lookups(**lookups))
    assert collect_sorted_rows(result, "daypart", "show_name") == [("", "")] * 4 + [
        (None, "")
    ]
    assert (
        "no time_zone column" in caplog.text
        and "no product translation list" in caplog.text
    )


def test_summary_pivot_writes_wide_grid(spark, example, tmp_path):
    dashboard.summary_pivot(spark, example.path, output=str(tmp_path))
    grid = spark.read.parquet(str(tmp_path)).drop(
        "roster_rank", "roster_market", "affiliation"
    )
    assert grid.columns[:4] == [
        "station",
        "Show A aired",
        "Show A length_min",
        "Show A trp",
    ]
    assert collect_sorted_rows(grid) == [
        ("QAAA", 2, 0.75, 2.0, 0, 0.0, 0.0),
        ("QBBB", 0, 0.0, 0.0, 1, 1.0, 2.0),
        ("QCCC", 0, 0.0, 0.0, 0, 0.0, 0.0),
    ]


def test_pivot_over_max_values_raises_instead_of_truncating(spark, set_conf, example):
    set_conf("spark.sql.pivotMaxValues", "1")
    with pytest.raises(LayoutError):
        dashboard.summary_pivot(spark, example.path)


def test_headings_that_differ_only_in_case_are_numbered():
    assert disambiguate_headings(["A", "A (2)", "a", "b"]) == [
        "A",
        "A (2)",
        "a (3)",
        "b",
    ]


def test_filter_report_selectors(spark, example):
    report_df = queries.station_report(spark, example.path).checkpoint()
    assert filter_report(report_df, demo=None).count() == 5
    assert filter_report(report_df, station="QCCC").count() == 1
    assert (
        filter_report(
            report_df, end=date(2026, 6, 1), demo="HH", daypart=["Prime", ""]
        ).count()
        == 2
    )
    assert filter_report(report_df, product=[]).count() == 0
    with pytest.raises(ValueError, match="no such selector"):
        filter_report(report_df, colour="red")


def test_market_labels(spark, tmp_path):
    ranks = ["7.9", "45", "1234", "-1", None]
    tables = make_tables(
        spark, tmp_path, [make_airing(mkt_rank=r, market="Alder") for r in ranks]
    )
    assert collect_sorted_rows(
        queries.all_airings(spark, tables.path), "rk_mkt", "mkt_rk"
    ) == [
        ("0-1 -Alder", "Alder -1"),
        ("000 -Alder", "Alder 0"),
        ("007 -Alder", "Alder 7"),
        ("045 -Alder", "Alder 45"),
        ("234 -Alder", "Alder 1234"),
    ]


def test_padded_market_code_matches_only_in_enriched_promos(spark, tmp_path):
    markets = [{"market_code": "1 ", "time_zone": "ET"}]
    tables = make_tables(spark, tmp_path, [make_airing()], markets=markets)
    assert collect_sorted_rows(
        queries.all_airings(spark, tables.path), "time_zone"
    ) == [(None,)]
    assert collect_sorted_rows(
        queries.enriched_promos(spark, tables.path), "time_zone"
    ) == [("ET",)]


def test_first_matching_daypart_rule_applies_even_with_null_label(spark, tmp_path):
    rules = [
        make_rule("9:00", "9:30", None),
        make_rule("8:00", "19:59", "Day"),
        make_rule("23:00", "1:00", "Owl"),
    ]
    times = ["8:00", "9:30", "9:30:01", "19:59", "19:59:30", "23:30", None]
    tables = make_tables(
        spark, tmp_path, [make_airing(air_time=t) for t in times], dayparts=rules
    )
    assignments = collect_sorted_rows(
        daypart_assignment(spark, tables.path), "row_id", "daypart", "outcome"
    )
    assert [row[1:] for row in assignments] == [
        *[("Day", "matched"), ("", "matched"), ("Day", "matched"), ("Day", "matched")],
        *[("", "gap"), ("", "gap"), ("", "no_time")],
    ]
    gaps = daypart_coverage_gaps(spark, tables.path)
    assert collect_sorted_rows(gaps, "from_sec", "to_sec", "feed_rows") == [
        (0, 28799, 0),
        (71941, 86399, 2),
    ]


def test_typed_and_raw_airings_produce_same_report(spark, hostile_dir):
    tables = Tables(spark, hostile_dir)
    promos = filter_reportable(
        queries.typed_airings_table(spark, hostile_dir), ["DUX", "KEL"], WEEK
    )
    expected = report.station_report(
        filter_reportable(tables.airings, ["DUX", "KEL"], WEEK), tables
    )
    assert_same_rows(report.station_report(promos, tables), expected)


def test_date_ranges():
    assert DateRange.week_of(date(2026, 6, 7)) == WEEK
    assert DateRange(date(2026, 6, 7), date(2026, 6, 8)).mondays() == [
        WEEK.start,
        date(2026, 6, 8),
    ]
    with pytest.raises(PeriodError):
        DateRange(WEEK.end, WEEK.start)
