"""Tests comparing sketch-based estimates with exact results."""

import random
from collections import Counter

import pytest

from airtally import Tables
from airtally.analytics import queries
from airtally.operators.columns import with_week_start
from airtally.operators.spots import SPOT_KEY
from airtally.plans.report import enrich
from tests.builders import make_airing, make_tables, collect_sorted_rows


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory) -> str:
    """Build a dataset whose spot and creative cardinalities exceed the sketch capacity."""
    creatives = [f"RARE{n}" for n in range(55_000)]
    creatives += [
        f"TOP{count}" for count in (200, 239, 270, 300, 301, 3690) for _ in range(count)
    ]
    random.Random(0).shuffle(creatives)
    rows = [
        make_airing(
            air_isci=code, station=f"Q{n % 40_000}", act_ratings=str(n * n % 9973)
        )
        for n, code in enumerate(creatives)
    ]
    return make_tables(spark, tmp_path_factory.mktemp("long-tail"), rows).path


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir", "long_tail_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def promos(spark, data_dir) -> list[dict]:
    tables = Tables(spark, data_dir)
    enriched_df = with_week_start(enrich(tables.promos(), tables))
    columns = ("week_start", "air_isci", "demo", "daypart", "act_ratings")
    return enriched_df.select(*SPOT_KEY, *columns).toArrow().to_pylist()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, promos):
    spots, creatives = {}, {}
    for row in promos:
        for group in [
            (p, w) for p in (row["product"], None) for w in (row["week_start"], None)
        ]:
            spots.setdefault(group, set()).add(
                tuple(row[key_col] for key_col in SPOT_KEY)
            )
            creatives.setdefault(group, set()).update({row["air_isci"]} - {None})
    estimates = queries.approx_spot_counts(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(spots.keys())
    for column, distinct_by_group in [
        ("approx_spots", spots),
        ("approx_creatives", creatives),
    ]:
        pairs = [(row[column], len(distinct_by_group[row[:2]])) for row in estimates]
        assert all(
            abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
        )


def test_empty_input_returns_zero_grand_total(spark, tmp_path):
    tables = make_tables(spark, tmp_path)
    assert collect_sorted_rows(queries.approx_spot_counts(spark, tables.path)) == [
        (None, None, 0, 0)
    ]


def test_approx_quantiles_are_within_tolerance(spark, data_dir, promos):
    ratings = {}
    for row in promos:
        if row["act_ratings"] is not None:
            ratings.setdefault((row["daypart"], row["demo"]), []).append(
                row["act_ratings"]
            )
    estimates = queries.approx_rating_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.rated_rows for row in estimates} == {
        k: len(v) for k, v in ratings.items()
    }
    for row in estimates:
        values = ratings[row[:2]]
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert (
                sum(v < estimate for v in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(v <= estimate for v in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_approx_frequent_creatives_are_within_tolerance(spark, data_dir, promos):
    eligible_rows = [
        row for row in promos if row["demo"] == "HH" and (row["air_isci"] or "").strip()
    ]
    weekly_counts = Counter(row["week_start"] for row in eligible_rows)
    exact_counts = Counter(
        (row["week_start"], row["air_isci"]) for row in eligible_rows
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_frequent_creatives(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.005 * weekly_counts[key[0]]
    }
    for key, row in estimates.items():
        assert row.week_rows == weekly_counts[row.week_start]
        assert exact_counts[key] >= 0.004 * row.week_rows
        assert abs(row.approx_rows - exact_counts[key]) <= 0.001 * row.week_rows
