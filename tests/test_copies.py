"""Tests for deduplicating repeated deliveries without shuffling unique rows."""

import pytest

from airtally.operators import copies
from airtally.operators.joins import BLOOM_WORDS
from airtally.quality.queries import repeated_row_removal
from tests.builders import make_airing, make_tables, collect_sorted_rows
from tests.metrics import measured


def test_groups_only_duplicate_candidates(spark, tmp_path, monkeypatch):
    # These two rows differ, but their fingerprints collide because the hash skips nulls.
    colliding_rows = [
        make_airing(agency="x", advertiser=None),
        make_airing(agency=None, advertiser="x"),
    ]
    rows = [
        make_airing(),
        make_airing(file_name="other"),
        *(make_airing(agency=str(n)) for n in range(100)),
    ]
    airings = make_tables(spark, tmp_path, rows + colliding_rows).airings
    original_copies_per_file = copies.copies_per_file
    grouped_ids = []

    def spy_copies_per_file(candidates):
        grouped_ids.extend(collect_sorted_rows(candidates, "row_id"))
        return original_copies_per_file(candidates)

    monkeypatch.setattr(copies, "copies_per_file", spy_copies_per_file)
    actual = collect_sorted_rows(
        copies.deduplicate_airings(airings), "row_id", "copies", "files"
    )
    assert actual == [(1, 2, 2), *((n, 1, 1) for n in range(3, 105))]
    assert grouped_ids == [(1,), (2,), (103,), (104,)]


@pytest.mark.parametrize("repeats", [2, 500])
def test_duplicate_candidates_are_scanned_once_and_reused(spark, tmp_path, repeats):
    rows = [make_airing()] * repeats + [make_airing(agency=str(n)) for n in range(100)]
    tables = make_tables(spark, tmp_path / "data", rows)
    with measured(spark, tmp_path / "log") as metrics:
        repeated_row_removal(spark, tables.path)
    assert metrics.rows_read == 3 * len(rows) + BLOOM_WORDS


def test_handles_null_ids_duplicate_ids_and_empty_rows(answer):
    rows = [
        *(make_airing(agency="one id", row_id=n, file_name=f"f{n}") for n in (None, 0)),
        *[make_airing(agency="no id", row_id=None)] * 2,
        *[make_airing(agency="same id", row_id=5, file_name=None)] * 2,
        *({"row_id": n} for n in (7, 6)),
        {"row_id": 8, "agency": ""},
        make_airing(agency="single", row_id=None),
    ]
    assert answer("repeated_row_removal", rows, "row_id agency copies files") == [
        (0, "one id", 2, 2),
        (5, "same id", 2, 1),
        (5, "same id", 2, 1),
        (6, None, 2, 1),
        (8, "", 1, 1),
        (None, "single", 1, 1),
    ]
    assert answer("repeated_row_removal") == []
