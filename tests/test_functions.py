"""Tests for the SQL expressions that parse and normalize scalar values."""

from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
import pytest

from airtally.functions import calendar, delimited, labels, parsing, text
from airtally.functions.sql import is_in, literal
from tests.hostile import EMOJI, NBSP, TEXTS, TIMES


@pytest.fixture
def evaluate(spark) -> Callable[[Callable[[str], str], Iterable], dict]:
    def evaluate_expr(build_expr: Callable[[str], str], values: Iterable) -> dict:
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(values), pa.string())})
        )
        return dict(df.selectExpr("text", build_expr("text")).collect())

    return evaluate_expr


def test_parse_date(evaluate):
    expected = {
        **dict.fromkeys(
            ["3/9/2026", "03/09/2026", f"\t3/9/2026{NBSP}"], date(2026, 3, 9)
        ),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/30/2026", "2/29/1500", "2026-03-09", "3/9/26", "3/9/2026 0:00"]
        ),
        **dict.fromkeys(
            ["1/1/0000", "x\n3/9/2026", "3/9/2026\nx", "--", "2026", "", None]
        ),
    }
    assert evaluate(parsing.parse_date, expected) == expected


def test_parse_time(evaluate):
    expected = {
        **{"1:2:3": 3723, "06:00": 21600, "23:59:59": 86399, " 8:15:00  pm ": 72900},
        **{
            "12:00:00 AM": 0,
            "12:00:00 PM": 43200,
            "12:30:00": 45000,
            "11:59:59 PM": 86399,
        },
        **dict.fromkeys(
            ["8:15 PM", "8:15:00PM", "24:00:00", "13:00:00 PM", "0:10:00 AM"]
        ),
        **dict.fromkeys(["23:59:60", "1:00:00.5", "001:00", "1:00Z", "", None]),
    }
    assert evaluate(parsing.parse_time, expected) == expected


@pytest.mark.parametrize(
    "hours", [calendar.OVERNIGHT_HOURS, (0, 23), (9, 10, 11, 12, 13), ()]
)
def test_time_in_hours_matches_parse_time(evaluate, hours):
    suffixes = (":7", ":59:59", ":00:00 AM", ":30:00 pm", ":30 PM", ":60")
    times = [
        *TIMES,
        *(
            f"{h:0{w}}{suffix}"
            for h in range(26)
            for w in (1, 2)
            for suffix in suffixes
        ),
    ]
    seconds = evaluate(parsing.parse_time, times)
    expected = {
        time: s is not None and s // 3600 in hours for time, s in seconds.items()
    }
    assert evaluate(lambda time: parsing.time_in_hours(time, hours), times) == expected


def test_parse_number(evaluate):
    expected = {
        **{"1e3": 1000.0, "-1": -1.0, ".5": 0.5, "5.": 5.0, "+1.2E+04": 12000.0},
        **dict.fromkeys(
            ["1,234", " 5 ", "5\n", "NaN", "Infinity", "1d", "1e999", ".", "", None]
        ),
    }
    assert evaluate(parsing.parse_number, expected) == expected


def test_parse_integer(evaluate):
    expected = {"1": 1, "+01": 1, "-3": -3, "1.0": None, " 1": None, "9" * 20: None}
    assert evaluate(parsing.parse_integer, expected) == expected


def test_trimming_handles_all_unicode_whitespace(evaluate):
    characters = [chr(code) for code in range(0x3100)]
    whitespace = "".join(
        c for c in characters if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    is_blank = evaluate(text.is_blank, characters)
    assert "".join(c for c in characters if is_blank[c]) == whitespace
    long_text = "a" + " " * 500_000 + "b"
    expected = {
        f"{whitespace}a b{whitespace}": "a b",
        "a\n": "a",
        whitespace: "",
        long_text: long_text,
        None: None,
    }
    assert evaluate(text.trimmed, expected) == expected


def test_designation_counts_code_points(evaluate):
    expected = {
        "PROMO000001NH": "N",
        f"PRO{EMOJI}O000001T": "T",
        "PROMO000001": "",
        None: "",
    }
    assert evaluate(labels.designation, expected) == expected


def test_field_values_splits_on_tabs_and_unquotes(evaluate):
    expected = {
        "a\t\t b \t": ["a", None, " b ", None],
        '"a\tb"\t""\t"say ""hi"""\t': ["a\tb", "", 'say "hi"', None],
        '5" disc\t"open\tx': ['5" disc', '"open', "x"],
        '"' + '""x' * 50_000 + '"': ['"x' * 50_000],
    }
    assert evaluate(delimited.field_values, expected) == expected


def test_strings_round_trip_as_sql_literals(spark, evaluate):
    values = [value for value in TEXTS if value is not None] + [
        "${system:user.name}",
        "\\u0041",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert evaluate(lambda value: is_in(value, []), ["a"]) == {"a": False}
