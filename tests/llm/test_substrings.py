import hashlib
import random
from itertools import groupby

import pytest

from airtally.llm import queries
from airtally.llm.substrings import remove_repeated_passages
from airtally.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, generate_text, read_rows, split_words


def brute_force_repeated_windows(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed),
                [(r[0], r[-1] + 1) for r in runs],
            )
        )
    return results


@pytest.mark.parametrize(
    "width, anchor, vocabulary", [(6, 2, 4), (9, 9, 3), (12, 1, 2)]
)
def test_matches_brute_force_on_small_vocabularies(
    spark, set_conf, width, anchor, vocabulary
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    rng = random.Random(width)
    rows = [
        (n - 20, generate_text(rng, rng.randrange(80), vocabulary)) for n in range(100)
    ]
    result = remove_repeated_passages(
        make_documents(spark, rows), min_words=width, anchor_words=anchor
    )
    assert collect_sorted_rows(result) == brute_force_repeated_windows(rows, width)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 20)
    long_text = generate_text(rng, 200_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, None),
        (3, " "),
        (4, "a " * 30),
    ]
    rows += [
        (5, passage.split(" ", 1)[1]),
        (6, long_text + " " + passage.replace(" ", "\n\t")),
    ]
    result = remove_repeated_passages(make_documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "n_words", "spans") == [
        *(
            (1, 20, []),
            (1, 20, []),
            (2, 0, []),
            (3, 0, []),
            (4, 30, [(1, 30)]),
            (5, 19, []),
        ),
        *((6, 200_020, [(200_000, 200_020)]), (None, 20, [(0, 20)])),
    ]
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_repeated_windows(
        read_rows(sample_dir, "documents", "doc_id", "text"), 20
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
            spans,
        )
        for doc_id, deduped_text, n_words, n_removed, spans in expected
    ]
