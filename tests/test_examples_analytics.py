"""Boundary tests for the delivery analytics queries, with hand-computed expected results."""

from datetime import date, datetime

from tests.builders import make_airing

MAY_18, MAY_25, JUNE_1, JUNE_8 = (
    date(2026, *day) for day in ((5, 18), (5, 25), (6, 1), (6, 8))
)


def test_owner_as_of_delivery(answer):
    history = [
        (datetime(2026, 6, 2), "put", "Outvoted"),
        (datetime(2026, 6, 2), "put", " Bell "),
        (datetime(2026, 6, 3), "sell", "Ignored"),
        (datetime(2026, 6, 3, 0, 0, 1), "drop", "Bell"),
    ]
    columns = ("changed_at", "change_kind", "roster_owner")
    changes = [
        dict(zip(columns, event), change_id=i, station="QAAA")
        for i, event in enumerate(history)
    ]
    rows = [make_airing(air_date=f"6/{day}/2026") for day in (1, 2, 3, 4)]
    actual = answer(
        "owner_as_of_delivery", rows, "owner_label feed_rows", roster_changes=changes
    )
    assert actual == [("Acme", 1), ("Bell", 2), ("Unassigned", 1)]


def test_daypart_delivery(answer):
    rows = [
        make_airing(air_time=time) for time in ("20:00", "21:59:59", "22:00", "23:00")
    ]
    rows.append(make_airing(air_time="20:00", demo="A", duration_cml="60"))
    assert answer("daypart_delivery", rows) == [
        (JUNE_1, "DUX", "", 1, 0.5, 1.0, 0.25),
        (JUNE_1, "DUX", "Evening", 1, 0.5, 1.0, 0.25),
        (JUNE_1, "DUX", "Prime", 2, 1.5, 2.0, 0.5),
    ]


def test_owner_scorecard(answer):
    rows = [
        make_airing(air_count="7", act_impression="10"),
        make_airing(demo="A", air_count="14"),
    ]
    rows += [
        make_airing(air_time="9:00"),
        *(make_airing(station=s) for s in ("QBBB", "QOFF", None)),
    ]
    owners = [
        {"station": "QAAA", "group_owner": "Acme"},
        {"station": "QBBB", "group_owner": " "},
    ]
    assert answer("owner_scorecard", rows, station_owners=owners) == [
        (JUNE_1, "", 1, 1, 0.0, 0.0, 3),
        (JUNE_1, "Acme", 1, 2, 2.0, 10.0, 1),
        (JUNE_1, "Unassigned", 1, 2, 0.0, 0.0, 1),
    ]


def test_delivery_rollup(answer):
    roster = [
        {"station": "QAAA", "affiliation": "NET", "roster_market": m}
        for m in ("A", "B")
    ]
    rows = [
        make_airing(),
        make_airing(air_date="6/7/2026", air_day="Sun", act_impression="5"),
    ]
    assert answer("delivery_rollup", rows, roster=roster) == [
        (0, None, None, None, 2, 1.0, 0.5, 4.0, 10.0),
        (1, "NET", None, None, 2, 1.0, 0.5, 4.0, 10.0),
        (2, "NET", "A", None, 2, 1.0, 0.5, 2.0, 5.0),
        (2, "NET", "B", None, 2, 1.0, 0.5, 2.0, 5.0),
        (3, "NET", "A", "QAAA", 2, 1.0, 0.5, 2.0, 5.0),
        (3, "NET", "B", "QAAA", 2, 1.0, 0.5, 2.0, 5.0),
    ]


def test_overnight_share(answer):
    times = ("1:59:59", "2:00", "2:00", "5:59:59 AM", "6:00", "3:00 AM")
    actual = answer("overnight_share", [make_airing(air_time=time) for time in times])
    assert actual == [("QAAA", JUNE_1, 5, 2, 1, 0.4, 1.0)]


def test_product_clearance(answer):
    roster = [{"station": station} for station in ("QAAA", "QAAA", "QBBB", None)]
    rows = [
        make_airing(),
        make_airing(air_date="6/7/2026"),
        make_airing(station="QBBB", air_time="3:00"),
    ]
    actual = answer(
        "product_clearance", [*rows, make_airing(air_date="6/15/2026")], roster=roster
    )
    assert len(actual) == 2 * 8
    assert [row for row in actual if row[-1]] == [(JUNE_1, "DUX", None, 2, 1, 0.5)]


def test_product_weekly_trend(answer):
    rows = [
        make_airing(air_date="5/24/2026"),
        make_airing(),
        make_airing(),
        make_airing(demo="A", air_time="9:00"),
    ]
    assert answer("product_weekly_trend", rows) == [
        ("DUX", MAY_18, 1, 1.0, None, 1.0),
        ("DUX", MAY_25, 0, 0.0, -1, 1.0),
        ("DUX", JUNE_1, 2, 2.0, 2, 3.0),
    ]


def test_creative_rotation(answer):
    rows = [make_airing(isci_title=title) for title in ("a", "B", " ", " ")]
    rows += [
        make_airing(station=None),
        make_airing(air_date="6/8/2026"),
        make_airing(air_isci=" "),
    ]
    assert answer("creative_rotation", [*rows, make_airing(air_isci="SHORT")]) == [
        ("DUX", "PROMO000001N", "N", 3, 1, JUNE_1, JUNE_8, "B", 0.75),
        ("DUX", "SHORT", "", 1, 1, JUNE_1, JUNE_1, None, 0.25),
    ]


def test_estimate_delivery(answer):
    rows = [
        make_airing(buy_count="1", air_count="2", est_ratings="3"),
        make_airing(buy_count="1", est_ratings="1", air_date=None, act_ratings=None),
        make_airing(demo="A", air_count="1", est_ratings="0.0000009"),
    ]
    assert [row[3:] for row in answer("estimate_delivery", rows)] == [
        ("A", 0.0, 1.0, 9e-7, 1.0, 0, 1, None),
        ("HH", 2.0, 2.0, 4.0, 1.0, 1, 0, 0.25),
    ]


def test_buy_compliance(answer):
    noncompliant = [
        {"buy_rotation": "-TWTFSS"},
        {"buy_fm_to": "19:00-20:15"},
        {"buy_commercial": "promo000001n"},
        {"length_of_spot": "15"},
    ]
    compliant = [
        {"buy_rotation": "-TWTF", "buy_fm_to": "20:15-1:00", "length_of_spot": "30.0"},
        {
            "buy_rotation": "M------",
            "buy_fm_to": "6:00-6:00",
            "buy_commercial": " PROMO000001N",
        },
    ]
    actual = answer(
        "buy_compliance", [make_airing(**order) for order in noncompliant + compliant]
    )
    assert actual == [
        (1, "QAAA", "DUX", JUNE_1, True, False, False, False),
        (2, "QAAA", "DUX", JUNE_1, False, True, False, False),
        (3, "QAAA", "DUX", JUNE_1, False, False, True, False),
        (4, "QAAA", "DUX", JUNE_1, False, False, False, True),
    ]


def test_spot_separation(answer):
    times = ("23:20", "11:20:00 PM", "23:34:59", "23:49:59")
    rows = [make_airing(air_date="6/7/2026", air_time=time) for time in times]
    rows += [
        make_airing(air_date="6/8/2026", air_time="0:00"),
        make_airing(product="KEL"),
    ]
    assert answer("spot_separation", rows) == [
        ("QAAA", "DUX", JUNE_1, 3, 1, 899, 899.5),
        ("QAAA", "DUX", JUNE_8, 1, 1, 601, 601.0),
        ("QAAA", "KEL", JUNE_1, 1, 0, None, None),
    ]
