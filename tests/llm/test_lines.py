import random
import time
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlparse

import duckdb
import pytest

from airtally.llm.edit_distance import within_budget, within_edits
from airtally.llm.lines import (
    CROWD,
    _SegmentLayout,
    drop_repeated_lines,
    find_repeated_lines,
)
from airtally.operators.joins import BROADCAST_LIMIT_SETTING
from airtally.sources import storage
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    preserves_other_columns,
    generate_text,
    split_words,
)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, ours in enumerate(a, 1):
        above, row = row, [i]
        for j, theirs in enumerate(b):
            row.append(min(row[j] + 1, above[j + 1] + 1, above[j] + (ours != theirs)))
    return row[-1]


def apply_random_edits(
    chance: random.Random, text: str, edits: int, alphabet: str = "abé😀 "
) -> str:
    for _ in range(edits):
        at = chance.randrange(len(text) + 1)
        text = (
            text[:at]
            + chance.choice(["", *alphabet])
            + text[at + chance.randrange(2) :]
        )
    return text


def brute_force_line_dedup(
    rows: list[tuple], max_edits: int, min_chars: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        lines, exact, near = text.split("\n"), [], []
        for number, line in enumerate(lines):
            if split_words(line) and line in seen:
                exact.append(number)
            elif split_words(line) and any(
                min(len(line), len(other)) >= min_chars
                and abs(len(line) - len(other)) <= max_edits
                and distance(line, other) <= max_edits
                for other in seen
            ):
                near.append(number)
            seen.add(line)
        kept = "\n".join(line for n, line in enumerate(lines) if n not in exact + near)
        results.append((doc_id, kept, exact, near))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_against_the_full_table(spark, max_edits):
    chance = random.Random(max_edits)
    texts = [
        "".join(chance.choices("abé😀", k=chance.randrange(20))) for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(chance, text, chance.randrange(2 * max_edits + 3)))
        for text in texts
    ]
    close = within_edits("a", "length(a)", "b", "length(b)", max_edits)
    table = spark.createDataFrame(pairs, "a string, b string")
    for a, b, found in table.selectExpr("*", close).collect():
        assert found == (distance(a, b) <= max_edits), (a, b)


@pytest.mark.parametrize("max_edits, broadcast_limit", [(1, 10**7), (2, 0), (3, 10**7)])
def test_against_comparing_all_lines(spark, set_conf, max_edits, broadcast_limit):
    set_conf(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    chance = random.Random(max_edits)
    bases = ["".join(chance.choices("abcdé😀 ", k=size)) for size in range(17, 52)]
    bases += bases[-3:-2] * CROWD
    lines = [
        apply_random_edits(chance, base, chance.randrange(6)) for base in bases * 8
    ] + ["", " ", "hi"] * 4
    chance.shuffle(lines)
    rows = [(n, "\n".join(lines[n::60])) for n in range(60)]
    found = find_repeated_lines(
        make_documents(spark, rows), max_edits=max_edits, min_chars=20
    )
    expected = brute_force_line_dedup(rows, max_edits, 20)
    assert (
        collect_sorted_rows(found) == expected
        and sum(len(near) for *_, near in expected) > 30
    )


def test_a_long_line_with_one_changed_word_is_a_near_repeat(spark):
    chance = random.Random(0)
    lines = [generate_text(chance, words).split() for words in (8, 50, 200, 3000)]
    changed = [[*words[:4], "different", *words[5:]] for words in lines]
    rows = [
        (n, "\n".join(map(" ".join, text))) for n, text in enumerate([lines, changed])
    ]
    found = collect_sorted_rows(
        find_repeated_lines(make_documents(spark, rows)), "doc_id", "near_lines"
    )
    assert found == [(0, []), (1, [1, 2, 3])]


@pytest.mark.parametrize("percent, broadcast_limit", [(3, 10**7), (5, 0)])
def test_a_growing_budget_against_comparing_all_lines(
    spark, set_conf, percent, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    # Made-up lines, corrupted on purpose by about as many edits as their budget allows.
    chance, lines = random.Random(percent), []
    for size in (40, 60, 99, 100, 134, 175, 300, 799, 1500, 2400):
        base, budget = "".join(chance.choices("abcdé😀 ", k=size)), max(
            2, size * percent // 100
        )
        lines += [
            base,
            "x" * budget + base,
            base[budget - 1 :],
            base + "y" * (budget + 1),
        ]
        lines += [
            apply_random_edits(chance, base, chance.randint(budget, budget * 3 // 2))
            for _ in range(5)
        ]
        step = size // (budget + 1) // 4 * 4
        ends = [n // 2 * step + step // 2 for n in range(budget)]
        cuts = {size - end if n % 2 else end for n, end in enumerate(ends)}
        lines.append("".join("z" * (at in cuts) + char for at, char in enumerate(base)))
    lines = list(dict.fromkeys(lines))
    chance.shuffle(lines)

    def is_near(*pair: str) -> bool:
        a, b = (line.translate(str.maketrans("é😀", "EF")) for line in pair)
        budget = max(2, min(len(a), len(b)) * percent // 100)
        sql = "SELECT levenshtein(?, ?) <= ?"
        return (
            abs(len(a) - len(b)) <= budget
            and duckdb.execute(sql, [a, b, budget]).fetchone()[0]
        )

    near = [
        any(is_near(line, other) for other in lines[:n]) for n, line in enumerate(lines)
    ]
    found = find_repeated_lines(
        make_documents(spark, enumerate(lines)), edit_percent=percent
    )
    assert [
        bool(numbers)
        for _, numbers in collect_sorted_rows(found, "doc_id", "near_lines")
    ] == near
    assert 15 < sum(near) < len(near) - 15


def test_long_distances_against_the_full_table(spark):
    # Made-up texts, some of them periodic, corrupted on purpose.
    chance, pairs = random.Random(0), []
    for period in [3, 40, 900] * 20:
        text = ("".join(chance.choices("abcd ", k=period)) * 300)[:900]
        other = apply_random_edits(chance, text, chance.randrange(35, 70), "abx ")
        (exact,) = duckdb.execute("SELECT levenshtein(?, ?)", [text, other]).fetchone()
        pairs += [(text, other, exact, True), (text, other, exact - 1, False)]
    table = spark.createDataFrame(
        pairs, "a string, b string, budget int, expected boolean"
    )
    close = within_budget("a", "length(a)", "b", "length(b)", "budget")
    assert set(collect_sorted_rows(table.selectExpr("expected", close))) == {
        (True, True),
        (False, False),
    }


def test_the_index_of_long_lines_is_not_stored(spark, monkeypatch):
    materialize, sizes = storage.materialize, []

    def measured(rows, purpose):
        stored = materialize(rows, purpose)
        sizes.extend(
            Path(urlparse(file).path).stat().st_size for file in stored.inputFiles()
        )
        return stored

    for module in ("airtally.sources.storage", "airtally.llm.steps"):
        monkeypatch.setattr(f"{module}.materialize", measured)
    chance = random.Random(0)
    lines = [generate_text(chance, 300) for _ in range(300)]
    assert drop_repeated_lines(make_documents(spark, enumerate(lines))).count() == len(
        lines
    )
    assert 0 < sum(sizes) < 0.6 * sum(map(len, lines))


def test_lines_that_share_only_boilerplate_are_not_compared(spark, monkeypatch):
    for check in ("within_budget", "within_edits"):
        refusal = "raise_error(concat(line, other_line)) IS NULL"
        monkeypatch.setattr(f"airtally.llm.lines.{check}", lambda *_, sql=refusal: sql)
    # Made-up lines of one length, which all end in the same made-up notice.
    chance = random.Random(0)
    notice = " Subscribe to our newsletter for more stories like this."
    lines = [
        "".join(chance.choices(ascii_lowercase + " ", k=150)) + notice
        for _ in range(300)
    ]
    found = find_repeated_lines(make_documents(spark, enumerate(lines)))
    assert collect_sorted_rows(found, "doc_id", "text") == list(enumerate(lines))


def test_a_group_that_is_shared_among_tasks_loses_no_witness(spark, monkeypatch):
    monkeypatch.setattr("airtally.llm.lines._BLOCK_CHARS", 20_000)
    # Made-up near copies, corrupted on purpose so that most have one witness or none.
    chance = random.Random(0)
    base = "".join(chance.choices(ascii_lowercase + " ", k=200))
    lines = [
        base[:80] + apply_random_edits(chance, base[80:], 7, "abX ") for _ in range(200)
    ]
    lines += [apply_random_edits(chance, line, 6, "abX ") for line in lines]
    chance.shuffle(lines)
    near = duckdb.execute(
        """WITH lines AS (SELECT unnest($1) AS line, generate_subscripts($1, 1) - 1 AS n)
        SELECT DISTINCT a.n FROM lines a JOIN lines b ON b.n < a.n
        WHERE levenshtein(a.line, b.line) <= least(length(a.line), length(b.line)) * 3 // 100""",
        [lines],
    ).fetchall()
    found = find_repeated_lines(make_documents(spark, enumerate(lines))).where(
        "text = ''"
    )
    assert (
        collect_sorted_rows(found, "doc_id") == sorted(near) and 150 < len(near) < 250
    )


def test_any_budget_against_the_full_table(spark):
    # Made-up texts, some of them empty or periodic, corrupted on purpose.
    chance, pairs = random.Random(0), []
    for period in [1, 2, 5, 200] * 100:
        size = chance.choice([0, 1, 7, 30, 64, 130])
        text = ("".join(chance.choices("ab\0é語😀 ", k=period)) * size)[:size]
        other = apply_random_edits(chance, text, chance.choice([1, 3, 10, 60]))
        exact = distance(text, other)
        budgets = {0, max(exact - 1, 0), exact, exact + 1, 8 * exact}
        pairs += [(text, other, budget, exact <= budget) for budget in budgets]
    table = spark.createDataFrame(
        pairs, "a string, b string, budget int, expected boolean"
    )
    close = within_budget("a", "length(a)", "b", "length(b)", "budget")
    assert set(collect_sorted_rows(table.selectExpr("expected", close))) == {
        (True, True),
        (False, False),
    }


def test_comparing_long_texts_skips_what_is_unchanged(spark):
    # A made-up text with 20 characters corrupted on purpose. Its whole table would take minutes.
    text = "".join(random.Random(0).choices(ascii_lowercase, k=400_000))
    other = "".join("X" if at % 20_000 == 0 else char for at, char in enumerate(text))
    pairs = [(text, other, budget) for budget in (19, 20)]
    table = spark.createDataFrame(pairs, "a string, b string, budget int")
    close = within_budget("a", "length(a)", "b", "length(b)", "budget")
    started = time.monotonic()
    assert collect_sorted_rows(table.selectExpr("budget", close)) == [
        (19, False),
        (20, True),
    ]
    assert time.monotonic() - started < 45


def test_segments_are_shifted_only_inwards(spark):
    # A made-up line without spaces, so that every shift has its own key. It has 16 segments.
    line = "".join(random.Random(0).choices(ascii_lowercase, k=500))
    lines = spark.createDataFrame([(line, 500, 0)], "line string, length int, ref long")
    entries = _SegmentLayout(max_edits=2, edit_percent=3, min_chars=30).entries(lines)
    assert collect_sorted_rows(entries.groupBy("mark").count()) == [
        (0, 2 * sum(range(8))),
        (1, 16),
    ]


@pytest.mark.parametrize("percent", [3, 5])
def test_a_near_line_is_found_whichever_way_its_segments_moved(spark, percent):
    # Made-up pairs, corrupted on purpose by their whole budget, spread to spoil most segments.
    chance, texts = random.Random(percent), []
    for size in [*range(32, 420), *range(420, 5000, 23)] * 4:
        alphabet = ascii_lowercase + "é語😀" + " " * chance.randrange(8)
        line = "".join(chance.choices(alphabet, k=size))
        edits = max(2, (size - size * percent // 100) * percent // 100)
        spared = chance.randrange(edits + 1)
        turn = chance.randrange(edits + 1)
        changes = chance.choices(["", "X", "{}X"], k=2)
        other = list(line)
        for n in set(range(edits + 1)) - {spared}:
            at = (2 * n + 1) * size // (2 * edits + 2)
            other[at] = changes[n < turn].format(line[at])
        texts.append("\n".join(chance.sample([line, "".join(other)], 2)))
    found = find_repeated_lines(
        make_documents(spark, enumerate(texts)), edit_percent=percent
    )
    assert collect_sorted_rows(found, "doc_id", "near_lines") == [
        (n, [1]) for n in range(len(texts))
    ]


def test_odd_rows(spark):
    long_line = generate_text(random.Random(0), 30_000)
    rows = [
        *(
            (None, "menu\nlast"),
            (1, "menu\n\nown\nmenu"),
            (1, "menu\n\nown\nmenu"),
            (2, None),
        ),
        *((3, " \n"), (4, "own\n\nmenu"), (5, long_line), (6, f"X{long_line}X\nrest")),
        *((7, "twin\na"), (7, "twin\nb")),
    ]
    docs = make_documents(spark, rows)
    cleaned = drop_repeated_lines(docs)
    *found, one, other, last = collect_sorted_rows(cleaned, "doc_id", "text")
    assert found == [
        *[(1, "menu\n\nown")] * 2,
        (2, None),
        (3, " \n"),
        (5, long_line),
        (6, "rest"),
    ]
    assert (one[1], other[1]) in [("a", "twin\nb"), ("b", "twin\na")] and last == (
        None,
        "last",
    )
    assert preserves_other_columns(cleaned, docs)


def test_an_empty_table_and_unusable_settings(spark):
    assert find_repeated_lines(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_chars"):
        find_repeated_lines(make_documents(spark, []), min_chars=5)
