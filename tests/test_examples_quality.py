"""Boundary tests for row, spot and lookup quality checks, with hand-computed expected results."""

from datetime import date

from tests.builders import make_airing, make_rule

JUNE_1 = date(2026, 6, 1)
JUNE_2 = date(2026, 6, 2)


def test_airing_column_profile(answer):
    rows = [
        make_airing(act_ratings=text)
        for text in ("1", "1", " 5 ", "", "\xa0", None, "é,234")
    ]
    profile = {name: stats for name, *stats in answer("airing_column_profile", rows)}
    assert len(profile) == 33
    assert profile["act_ratings"] == [1, 2, 1, 5, 5, 2]
    assert profile["agency"] == [7, 0, 0, 0, None, None]


def test_untracked_products(answer):
    rows = [
        make_airing(),
        make_airing(product=" dux"),
        make_airing(product=None, air_date="soon"),
    ]
    rows.append(
        make_airing(
            product=" dux", station=None, file_name="other", air_date="6/2/2026"
        )
    )
    assert answer("untracked_products", rows) == [
        (" dux", 2, 2, 1, JUNE_1, JUNE_2, "DUX"),
        (None, 1, 1, 1, None, None, None),
    ]


def test_inconsistent_spots(answer):
    pairs = {
        "1:00": ({}, {"demo": "A", "duration_cml": "30.0", "air_isci": None}),
        "2:00": ({"demo": "hh"}, {"demo": None}),
        "3:00": ({}, {}),
        "4:00": ({}, {"demo": "A", "duration_cml": "15"}),
        # Two synthetic ISCI codes whose 64-bit hashes collide.
        "5:00": (
            {"air_isci": "PROMO000001NHD00"},
            {"demo": "A", "air_isci": "Q00142219OKRtRf6"},
        ),
    }
    rows = [
        make_airing(air_time=time, **overrides)
        for time, pair in pairs.items()
        for overrides in pair
    ]
    columns = "air_time no_household repeated_demo length_conflict creative_conflict"
    assert answer("inconsistent_spots", rows, columns) == [
        ("2:00", True, False, False, False),
        ("3:00", False, True, False, False),
        ("4:00", False, False, True, False),
        ("5:00", False, False, False, True),
    ]


def test_double_detections(answer):
    times = (
        "9:00:00",
        "9:00:05",
        "9:00:10",
        "9:00:16",
        "10:00",
        "10:00",
        "11:00",
        "11:00:00 AM",
    )
    rows = [make_airing(air_time=time) for time in (*times, "23:59:58")]
    rows.append(make_airing(air_date="6/2/2026", air_time="0:00:03"))
    bursts = answer("double_detections", rows, "first_at last_at spots")
    assert [
        (f"{first:%d %T}", f"{last:%d %T}", spots) for first, last, spots in bursts
    ] == [
        ("01 09:00:00", "01 09:00:10", 3),
        ("01 11:00:00", "01 11:00:00", 2),
        ("01 23:59:58", "02 00:00:03", 2),
    ]


def test_station_volume_anomalies(answer):
    rows = [make_airing(air_time=f"9:{n}") for n in range(4)]
    rows += [make_airing(air_date="6/2/2026", air_time=f"9:{n % 3}") for n in range(9)]
    assert answer("station_volume_anomalies", rows) == [
        ("QAAA", JUNE_1, 4, 0.0, 1.0, 4.0)
    ]


def test_missing_lookup_keys(answer):
    rows = [
        make_airing(),
        make_airing(station="QAAA ", air_day=None),
        make_airing(product="KEL", air_date=""),
    ]
    markets = [{"market_code": " 1 ", "time_zone": None}]
    assert answer("missing_lookup_keys", rows, markets=markets) == [
        ("product_translations", "KEL", 1, None, None),
        ("roster", "QAAA ", 1, JUNE_1, JUNE_1),
        ("station_owners", "QAAA ", 1, JUNE_1, JUNE_1),
        ("weekbreaks", None, 1, JUNE_1, JUNE_1),
    ]


def test_daypart_rule_overlaps(answer):
    rules = [
        make_rule("6:00", "7:00", "A"),
        make_rule("7:00", "8:00", "B"),
        make_rule("8:00:01", "9:00", "C"),
    ]
    rows = [
        make_airing(air_time=time, product="NEW")
        for time in ("6:59:59", "7:00", "7:00", "7:00:01")
    ]
    actual = answer(
        "daypart_rule_overlaps",
        rows,
        dayparts=[*rules, make_rule("23:00", "7:00", "Wraps")],
    )
    assert actual == [(1, 2, "A", "B", 25_200, 25_200, 2)]


def test_silent_station_weeks(answer):
    days = ("4/19", "5/3", "5/4", "5/11", "5/18", "5/31", "6/14")
    rows = [make_airing(air_date=f"{day}/2026") for day in days]
    rows += [make_airing(air_time="5:59:59"), make_airing(product="NEW")]
    assert answer("silent_station_weeks", rows, roster=[{"station": "QAAA"}] * 2) == [
        ("QAAA", date(2026, 4, 20), date(2026, 4, 19), 0),
        ("QAAA", JUNE_1, date(2026, 5, 31), 2),
    ]


def test_roster_double_counting(answer):
    roster = [
        {"station": s} for s in ("QAAA", "QAAA", "QBBB", "QBBB", "QCCC", None, None)
    ]
    roster.append({"station": "QAAA", "affiliation": "NET"})
    rows = [make_airing(), make_airing(act_ratings="0.5"), make_airing(air_time="2:00")]
    actual = answer("roster_double_counting", rows, roster=roster)
    assert actual == [("QAAA", 3, 2, 2, 4, 3.0), ("QBBB", 2, 1, 0, 0, 0.0)]


def test_owner_mismatches(answer):
    owners = [
        ("QAAA", " Acme "),
        ("QAAA", "ACME"),
        ("QAAA", " "),
        ("QBBB", "Bell"),
        ("QCCC", ""),
    ]
    roster = [{"station": station, "roster_owner": owner} for station, owner in owners]
    assert answer(
        "owner_mismatches", [make_airing(), make_airing(demo="A")], roster=roster
    ) == [
        ("QAAA", "ACME", "Acme", "different", 1),
        ("QAAA", None, "Acme", "roster_blank", 1),
        ("QBBB", "Bell", None, "list_blank", 0),
    ]
