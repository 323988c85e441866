import random
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import pytest

from airtally.llm import jaccard, queries
from airtally.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from airtally.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    preserves_other_columns,
    lower_ascii,
    generate_text,
    read_rows,
    split_words,
)


def brute_force_jaccard_groups(
    rows: list[tuple], width: int = 5, threshold: float = 0.75
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(rng: random.Random, num_docs: int) -> list[tuple]:
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    texts = [generate_text(rng, num_words).split() for num_words in (12, 40, 70)]
    while len(texts) < num_docs:
        words = rng.choice(texts).copy()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng, rng.randrange(3), 9
            ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(-num_docs, num_docs), num_docs), map(" ".join, texts))
    )


@pytest.mark.parametrize(
    "similarity, leaders, broadcast_limit",
    [
        (SimilarityConfig(), 3, 10**7),
        (SimilarityConfig(2, 0.9, 4), 64, 0),
        (SimilarityConfig(5, 0.6, 2), 64, 10**7),
    ],
)
def test_groups_match_brute_force(
    spark, monkeypatch, set_conf, similarity, leaders, broadcast_limit
):
    monkeypatch.setattr(jaccard, "LEADERS", leaders)
    set_conf(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    rows = generate_near_duplicates(random.Random(leaders), 300)
    expected = brute_force_jaccard_groups(
        rows, similarity.shingle_words, similarity.threshold
    )
    assert (
        collect_sorted_rows(
            near_duplicate_groups(make_documents(spark, rows), similarity)
        )
        == expected
    )


def test_links_include_all_similar_pairs_within_groups(spark):
    rows = [
        *generate_near_duplicates(random.Random(0), 150),
        (None, "x y"),
        (500, "X y"),
        (501, None),
    ]
    digests = {
        text: sha256(text.encode()).digest() for _, text in rows if split_words(text)
    }
    shingle_sets = {}
    for text, digest in digests.items():
        words = split_words(lower_ascii(text))
        shingle_sets[digest] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    expected = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    pairs_df, doc_digests_df = jaccard.near_duplicate_links(make_documents(spark, rows))
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert len(expected) > len({digest for pair in expected for digest in pair})
    assert dict(doc_digests_df.collect()) == {
        doc_id: digests[text] for doc_id, text in rows if text in digests
    }


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        *(
            (1, "a b c d e f g"),
            (2, "A b c d e f\ng h"),
            (3, "a b c d e f"),
            (4, None),
            (5, " "),
        ),
        *(
            (6, " "),
            (7, "x y"),
            (7, "x y"),
            (8, "X\ty"),
            (None, "x y"),
            (9, "É"),
            (10, "é"),
        ),
        *((11, long_text), (12, long_text + " more"), (12, "another text")),
    ]
    docs_df = make_documents(spark, rows)
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == [
        *(
            (1, 3, 1),
            (2, 4, 1),
            (3, 2, 3),
            (4, 0, 4),
            (5, 0, 5),
            (6, 0, 6),
            (7, 1, 7),
            (7, 1, 7),
        ),
        *(
            (8, 1, 7),
            (9, 1, 9),
            (10, 1, 10),
            (11, 199_996, 11),
            (12, 1, 12),
            (12, 199_997, 11),
        ),
        (None, 1, 7),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        1,
        3,
        4,
        5,
        6,
        7,
        9,
        10,
        11,
        12,
    ]
    assert preserves_other_columns(deduped_df, docs_df)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 1)])])
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert (
        collect_sorted_rows(near_duplicate_groups(make_documents(spark, rows)))
        == expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_jaccard_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected
