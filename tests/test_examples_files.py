"""Boundary tests for the file and refresh queries, with hand-computed expected results."""

from datetime import date, datetime, timedelta

from tests.builders import make_airing, make_feed_text

NOON = datetime(2026, 6, 15, 12)


def offered(key: str, body: str, age_seconds: int | None = 0) -> dict:
    modified_at = None if age_seconds is None else NOON - timedelta(seconds=age_seconds)
    metadata = {"size_bytes": len(body.encode()), "modified_at": modified_at}
    return {"file_name": f"S_All_6_{key}.txt", "body": body} | metadata


def make_file_record(
    key: str, size: int = 9000, received: datetime = datetime(2026, 6, 8)
) -> dict:
    return {
        "file_name": f"S_All_6_{key}.txt",
        "size_bytes": size,
        "received_at": received,
    }


def test_feed_manifest(answer):
    misnamed_file = offered("x", "", -999_999) | {"file_name": "s_all_6_x.txt"}
    files = [offered("1", "é" * 200), offered("2", "é" * 200 + "x", 86_400)]
    files += [offered("3", "", 86_401), offered("4", "", None), misnamed_file]
    assert answer("feed_manifest", drop_files=files) == [
        ("S_All_6_1.txt", 400, NOON, False, True),
        ("S_All_6_2.txt", 401, datetime(2026, 6, 14, 12), True, True),
        ("S_All_6_3.txt", 0, datetime(2026, 6, 14, 11, 59, 59), False, False),
        ("S_All_6_4.txt", 0, None, False, False),
    ]


def test_near_empty_files(answer):
    files = [offered("a", "h\nrow\n".ljust(500)), offered("b", "h\nrow\n".ljust(501))]
    files += [offered("c", "h\nrow\nrow"), offered("d", "")]
    listing = [
        make_file_record("1", 500),
        make_file_record("2", 500),
        make_file_record("3", 501),
    ]
    assert answer(
        "near_empty_files", [make_airing()], drop_files=files, held_files=listing
    ) == [
        ("drop", "S_All_6_a.txt", 500, 1, True),
        ("drop", "S_All_6_d.txt", 0, 0, False),
        ("held", "S_All_6_1.txt", 500, 1, True),
        ("held", "S_All_6_2.txt", 500, 0, False),
    ]


def test_refresh_count_diff_and_grid_changes(answer):
    before = [
        make_airing(),
        make_airing(),
        make_airing(file_name="S_All_6_2.txt", station="QCCC"),
    ]
    restated = make_feed_text(
        [make_airing(act_ratings="5"), make_airing(product="KEL", station="QBBB")]
    )
    files = {
        "held_files": [make_file_record("1"), make_file_record("2")],
        "drop_files": [offered("1", restated), offered("2", restated, 86_401)],
    }
    assert answer("refresh_count_diff", before, **files) == [
        ("DUX", 3, 2, -1, "changed"),
        ("KEL", 0, 1, 1, "new"),
        (None, 1, 0, -1, "gone"),
    ]
    assert answer("refresh_grid_changes", before, **files) == [
        ("QAAA", "Show A", 1, 1, 0.5, 0.5, 2.0, 5.0),
        ("QBBB", "Unlabelled", 0, 1, 0.0, 0.5, 0.0, 1.0),
    ]


def test_restated_ratings(answer):
    before = [make_airing(), make_airing(demo="A"), make_airing(demo="B")]
    after = [
        make_airing(act_ratings="1.0"),
        make_airing(demo="A", act_ratings="x"),
        make_airing(demo=None),
    ]
    body = make_feed_text(after)
    files = {
        "held_files": [make_file_record("1", len(body))],
        "drop_files": [offered("1", body, None)],
    }
    columns = "demo old_rows new_rows old_rating new_rating change_kind same_size"
    assert answer("restated_ratings", before, columns, **files) == [
        ("A", 1, 1, 1.0, None, "restated", True),
        ("B", 1, 0, 1.0, None, "withdrawn", True),
        (None, 0, 1, None, 1.0, "added", True),
    ]


def test_late_delivery_restatement(answer):
    deadline = datetime(2026, 6, 10)
    after_deadline = datetime(2026, 6, 10, 0, 0, 1)
    rows = [
        make_airing(file_name=f"S_All_6_{n}.txt", act_ratings=str(n))
        for n in (1, 2, 2, 3)
    ]
    listing = [
        make_file_record("1", received=deadline),
        make_file_record("2", received=after_deadline),
    ]
    assert answer("late_delivery_restatement", rows, held_files=listing) == [
        (date(2026, 6, 1), "DUX", 4, 2, 1, 4.0, after_deadline)
    ]


def test_repeated_row_removal(answer):
    rows = [
        make_airing(),
        make_airing(),
        make_airing(file_name="other"),
        make_airing(air_date="06/01/2026"),
    ]
    rows.append(make_airing(agency=""))
    actual = answer("repeated_row_removal", rows, "row_id copies files")
    assert actual == [(1, 3, 2), (4, 1, 1), (5, 1, 1)]
