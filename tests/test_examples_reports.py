"""Hand-computed examples for the reports, the dashboard and the streaming queries."""

from datetime import date, datetime, timedelta

import pytest

from airtally.dashboard.grids import build_report_grid
from airtally.dashboard.queries import filtered_summary_pivot
from airtally.dashboard.selection import filter_report
from airtally.plans.queries import station_report
from tests.builders import WEEK, make_airing, make_tables, collect_sorted_rows

JUNE_1 = WEEK.start


def test_corrected_station_report(answer):
    complete_fields = {
        "roster_rank": "10",
        "roster_market": "Alder",
        "affiliation": "NET",
    }
    roster = [
        {"station": "QAAA", "roster_rank": "9"},
        {"station": "QAAA"} | complete_fields,
    ]
    base_change = {
        "change_id": 1,
        "changed_at": datetime(2025, 1, 1),
        "change_kind": "put",
    }
    changes = [base_change | {"former_station": "QOLD", "station": "QAAA"}]
    rows = [
        make_airing(),
        make_airing(),
        make_airing(air_date="06/01/2026"),
        make_airing(station="QOLD", demo="A"),
    ]
    columns = "roster_rank station demo"
    actual = answer(
        "corrected_station_report", rows, columns, roster=roster, roster_changes=changes
    )
    assert actual == [("10", "QAAA", "A"), ("10", "QAAA", "HH"), ("10", "QAAA", "HH")]


def test_report_reconciliation(answer):
    overrides_by_outcome = {
        "misspelled_product": {"product": "dux "},
        "misspelled_station": {"station": "qaaa"},
        "off_roster": {"station": "QOFF"},
        "other_dates": {"air_date": "6/8/2026", "air_time": "3:00"},
        "overnight": {"air_time": "2:00:00", "product": "NEW"},
        "reported": {"air_time": "6:00:00"},
        "undated": {"air_date": "2026-06-01"},
        "untracked": {"product": "NEW", "station": "QOFF"},
    }
    rows = [
        make_airing(**overrides, demo=demo)
        for overrides in overrides_by_outcome.values()
        for demo in ("HH", "A")
    ]
    assert answer("report_reconciliation", rows) == [
        (outcome, 2, 1, 1.0) for outcome in overrides_by_outcome
    ]


def test_product_onboarding_check(answer):
    added_dates = {"DUX": date(2026, 6, 7), "KEL": date(2026, 6, 8)}
    products = [
        {"product": product, "added_on": day} for product, day in added_dates.items()
    ]
    rows = [make_airing(), make_airing(), make_airing(product="KEL", station="QBBB")]
    assert answer("product_onboarding_check", rows, tracked_products=products) == [
        ("DUX", 2, 2, 0, "same"),
        ("KEL", 0, 1, 1, "new"),
        (None, 2, 1, -1, "changed"),
    ]


def test_designation_is_null_only_in_enriched_table(answer):
    rows = [
        make_airing(air_isci=code) for code in (None, "ELEVENCHARS", " ELEVENCHARS")
    ]
    assert answer("enriched_promos", rows, "designation") == [("",), ("S",), (None,)]
    report_rows = answer(
        "station_report", rows, "designation", roster=[{"station": "QAAA"}]
    )
    assert report_rows == [("",), ("",), ("S",)]


def test_report_json_export(answer):
    columns = "station air_date agency isci_title member_count"
    assert answer(
        "report_json_export", [make_airing(agency="", isci_title='"é"\n')], columns
    ) == [
        ("QAAA", "06/01/2026", "", '"é"\n', 43),
        ("QBBB", None, None, None, 43),
        ("QCCC", None, None, None, 43),
    ]


def test_distinct_spots(answer):
    rows = [
        make_airing(),
        make_airing(),
        make_airing(air_date="06/01/2026", demo="A", duration_cml="60"),
    ]
    rows.append(
        make_airing(air_time="20:15", demo=None, duration_cml="x", act_ratings=None)
    )
    assert answer("distinct_spots", rows) == [
        ("QAAA", JUNE_1, "20:15", "DUX", 1, 0, 0.0, 0.0),
        ("QAAA", JUNE_1, "8:15:00 PM", "DUX", 3, 2, 60.0, 3.0),
    ]


def test_designation_pivot(answer):
    rows = [
        make_airing(),
        make_airing(demo="A", duration_cml="60"),
        make_airing(air_isci="SHORT"),
    ]
    roster = [{"station": station} for station in ("QAAA", "QAAA", "QBBB")]
    columns = "station designation aired length_min trp"
    assert answer("designation_pivot", rows, columns, roster=roster) == [
        ("QAAA", "N", 1, 1.0, 4.0),
        ("QAAA", "Unlabelled", 1, 0.5, 2.0),
        ("QBBB", "N", 0, 0.0, 0.0),
        ("QBBB", "Unlabelled", 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("view", [{}, {"station": ("QAAA", "QBBB")}, {"start": JUNE_1}])
def test_station_without_airings_has_no_spots_in_any_view(spark, tmp_path, view):
    tables = make_tables(spark, tmp_path, [make_airing(), make_airing(demo="A")])
    pivot_df = filtered_summary_pivot(spark, tables.path, WEEK, view)
    assert collect_sorted_rows(pivot_df, "station", "show_name", "aired", "trp") == [
        ("QAAA", "Show A", 1, 2.0)
    ]


def test_wide_grids_for_filtered_reports(spark, tmp_path):
    rows = [
        make_airing(),
        make_airing(demo="A"),
        make_airing(product="KEL", duration_cml="60"),
    ]
    report_df = station_report(spark, make_tables(spark, tmp_path, rows).path)

    def collect_wide_grid(tab: str, **filters: object) -> list[tuple]:
        grid_df = build_report_grid(filter_report(report_df, **filters), tab).wide()
        return [
            (row[2], *row[4:])
            for row in (grid_df.columns, *collect_sorted_rows(grid_df))
        ]

    assert collect_wide_grid("designation", station=("QAAA", "QBBB")) == [
        ("station", "N aired", "N length_min", "N trp"),
        ("QAAA", 2, 1.5, 3.0),
        ("QBBB", 0, 0.0, 0.0),
    ]
    assert collect_wide_grid("show", demo="HH")[1:] == [
        ("QAAA", 1, 0.5, 1.0, 1, 1.0, 1.0)
    ]
    assert collect_wide_grid("show", station="QCCC") == [("station",), ("QCCC",)]


def test_filter_choices(answer):
    rows = [
        make_airing(demo=""),
        make_airing(demo=None, air_date="6/14/2026"),
        make_airing(air_date="6/15/2026"),
    ]
    shared_stats = (2, JUNE_1, date(2026, 6, 14))
    assert answer(
        "filter_choices", rows, roster=[{"station": "QAAA"}, {"sta_type": "Cable"}]
    ) == [
        ("air_isci", "PROMO000001N", *shared_stats),
        ("daypart", "Prime", *shared_stats),
        ("demo", "", 1, JUNE_1, JUNE_1),
        ("product", "DUX", *shared_stats),
        ("sta_type", "Cable", 1, None, None),
        ("station", "QAAA", *shared_stats),
    ]


def test_stream_enriched_promos(answer):
    rows = [
        make_airing(air_time="22:00"),
        make_airing(air_time="2:00"),
        make_airing(air_date="2/30/2026"),
    ]
    rows.append(
        make_airing(station="QOFF", air_time="8:15 PM", act_ratings="1d", air_isci=None)
    )
    columns = "row_id act_ratings time_zone weekbreak owner_label daypart designation"
    assert answer("stream_enriched_promos", rows, columns) == [
        (1, 1.0, "ET", "Weekday", "Acme", "Evening", "N"),
        (4, None, "ET", "Weekday", "Unassigned", "", ""),
    ]


def test_stream_summary_upsert(answer):
    rows = [
        make_airing(),
        make_airing(demo="A", duration_cml="60"),
        make_airing(air_date="6/7/2026"),
    ]
    rows += [
        make_airing(air_date="6/8/2026", product="KEL", duration_cml="-6"),
        make_airing(station="QOFF"),
    ]
    assert answer("stream_summary_upsert", rows, roster=[{"station": "QAAA"}] * 2) == [
        (JUNE_1, "QAAA", "Show A", 2, 1.5, 3.0),
        (date(2026, 6, 8), "QAAA", "Unlabelled", 1, -0.1, 1.0),
    ]


def test_stream_rolling_delivery(answer):
    rows = [
        make_airing(air_count="7"),
        make_airing(air_date="6/7/2026", act_impression="50"),
    ]
    rows.append(make_airing(demo="A"))
    expected_metrics = (
        [(1, 1.0, 0.0, 1.0)] * 6 + [(2, 2.0, 50.0, 1.0)] + [(1, 1.0, 50.0, 0.0)] * 6
    )
    assert answer("stream_rolling_delivery", rows) == [
        ("DUX", JUNE_1 + timedelta(n - 6), JUNE_1 + timedelta(n), *window_metrics)
        for n, window_metrics in enumerate(expected_metrics)
    ]
