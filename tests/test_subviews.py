"""Tests for computing multiple dashboard views in a single scan of the dataset."""

import pytest

from airtally.dashboard.grids import LABEL_COLUMN_BY_TAB, build_report_grid
from airtally.dashboard.snapshot import ReportSnapshot
from airtally.plans.queries import station_report
from airtally.sources.reports import write_report_csv
from tests.builders import WEEK, make_airing, make_tables, collect_sorted_rows
from tests.metrics import measured

SUBVIEWS = {
    "households": {"demo": "HH", "start": WEEK.start, "end": WEEK.start},
    "two stations": {"station": ("QAAA", "QCCC")},
    "silent": {"station": "QCCC"},
    "nothing": {"product": ()},
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("dashboard")
    rows = [
        *[make_airing()] * 500,
        make_airing(demo="A", duration_cml="60"),
        make_airing(demo="B", air_isci="PROMO000001T"),
        make_airing(
            demo=None, air_time=None, air_isci=None, duration_cml=None, act_ratings=None
        ),
        make_airing(station="QBBB", product="KEL", duration_cml="", act_ratings="n/a"),
        make_airing(station="QBBB", air_date="6/2/2026"),
    ]
    report_df = station_report(spark, make_tables(spark, base_dir / "data", rows).path)
    write_report_csv(report_df, str(base_dir / "upload"))
    snapshot = ReportSnapshot(spark, str(base_dir / "table"), str(base_dir / "backup"))
    assert snapshot.upload(str(base_dir / "upload"))
    return snapshot


def test_all_views_of_a_tab_share_one_scan(spark, snapshot, tmp_path):
    with measured(spark, tmp_path / "log") as metrics:
        grid = snapshot.grid("show", subviews=SUBVIEWS)
        cells = {
            name: collect_sorted_rows(view.cells)
            for name, view in grid.subviews.items()
        }
    assert metrics.rows_read // snapshot.current().count() == 1
    assert [(row[2], *row[4:]) for row in cells["households"]] == [
        ("QAAA", "Show A", 1, 0.5, 500.0),
        ("QAAA", "Unlabelled", 0, 0.0, 0.0),
        ("QBBB", "Show A", 0, 0.0, 0.0),
        ("QBBB", "Unlabelled", 1, 0.0, 0.0),
    ]


@pytest.mark.parametrize("tab", LABEL_COLUMN_BY_TAB)
def test_subview_matches_standalone_grid_with_same_filters(snapshot, tab):
    parent_grid = snapshot.grid(tab, subviews=SUBVIEWS)
    for filters, grid in [
        ({}, parent_grid),
        *zip(SUBVIEWS.values(), parent_grid.subviews.values(), strict=True),
    ]:
        expected = snapshot.grid(tab, **filters)
        assert (
            grid.labels == expected.labels
            and grid.cells.dtypes == expected.cells.dtypes
        )
        assert collect_sorted_rows(grid.cells) == collect_sorted_rows(expected.cells)
        assert collect_sorted_rows(grid.wide()) == collect_sorted_rows(expected.wide())


def test_subviews_do_not_increase_peak_task_memory(spark, set_conf, snapshot, tmp_path):
    single_row_df = snapshot.current().where("demo = 'HH'").limit(1)
    large_df = single_row_df.drop("air_time").selectExpr(
        "explode(sequence(1, 200000)) AS air_time", "*"
    )
    write_report_csv(large_df, str(tmp_path / "upload"))
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.files.openCostInBytes", "0")
    large_snapshot = ReportSnapshot(
        spark, str(tmp_path / "table"), str(tmp_path / "backup")
    )
    assert large_snapshot.upload(str(tmp_path / "upload"))
    original_conf = spark.conf.getAll
    with measured(spark, tmp_path / "alone") as baseline_metrics:
        large_snapshot.grid("show")
    with measured(spark, tmp_path / "together") as subview_metrics:
        large_snapshot.grid("show", subviews=SUBVIEWS)
    assert subview_metrics.peak_bytes < baseline_metrics.peak_bytes
    assert spark.conf.getAll == original_conf


def test_subview_inherits_parent_filters(snapshot):
    grid = snapshot.grid("show", demo="A", subviews=SUBVIEWS).subviews["two stations"]
    assert collect_sorted_rows(grid.cells, "station", "aired", "length_min", "trp") == [
        ("QAAA", 1, 1.0, 1.0)
    ]


def test_empty_input_returns_empty_subviews_and_unknown_selector_raises(snapshot):
    grid = build_report_grid(snapshot.current().limit(0), "show", {"all": {}})
    assert grid.subviews["all"].wide().isEmpty()
    with pytest.raises(ValueError, match="no such selector"):
        snapshot.grid("show", subviews={"odd": {"agency": "x"}})
