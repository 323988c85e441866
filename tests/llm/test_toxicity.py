import random
import zlib
from pathlib import Path
from statistics import mean

import pytest

from airtally.llm import queries
from airtally.llm.toxicity import fit_toxicity
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    preserves_other_columns,
    generate_text,
    read_rows,
)

# Synthetic toxic and polite keywords.
TOXIC_WORDS = ("grumblewort", "snarfle", "blaggo")
POLITE_WORDS = ("thankee", "pleasum")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_keywords(
    rng: random.Random, n_words: int, keywords: tuple[str, ...]
) -> str:
    clauses = (
        f"{generate_text(rng, 29, 300)} {rng.choice(keywords)}"
        for _ in range(n_words // 30)
    )
    return ", ".join(clauses)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text_with_keywords(
                rng, 90, TOXIC_WORDS if n % 4 == 0 else POLITE_WORDS + ("",) * 4
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs = make_documents(spark, [*rows, rows[0], (400, None), (None, "snarfle")])
    return fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), sample_per_class=200
    )


def test_both_dictionaries_are_trained(model):
    assert model.dictionaries.toxic and model.dictionaries.ordinary


def test_scores_and_filters_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(2)
    clean_then_toxic = (
        generate_text(rng, 60_000, 300)
        + " "
        + generate_text_with_keywords(rng, 180_000, TOXIC_WORDS)
    )
    clean = generate_text(rng, 200, 300)
    rows = [
        (1, generate_text_with_keywords(rng, 90, TOXIC_WORDS).upper()),
        (2, clean_then_toxic),
        (3, clean),
        (3, clean),
        (4, ""),
    ]
    docs = make_documents(spark, [*rows, (5, None), (None, clean)])
    scores = collect_sorted_rows(model.score(docs))
    assert [score >= 0.5 for _, score in scores] == [True] * 2 + [False] * 5
    assert all(0 <= score <= 1 for _, score in scores) and scores[2][1] == scores[-1][1]
    assert collect_sorted_rows(model.reject(docs), "doc_id") == [
        (3,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
    assert preserves_other_columns(model.reject(docs), docs)
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (99, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents(spark, [(1, "snarfle"), (2, None)])
    fallback_model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted_rows(fallback_model.score(docs)) == [(1, 0.0), (2, 0.0)]


def test_held_out_accuracy(spark, sample_dir):
    """Require higher recall on prose, since some junk texts labelled toxic have no toxic words."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    result = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    predicted = {row.doc_id: row.predicted for row in result if row.held_out}
    labels = read_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    held_out = [
        (predicted[doc_id], *label) for doc_id, *label in labels if doc_id in predicted
    ]
    assert mean(flagged for flagged, toxic, _ in held_out if not toxic) < 0.01
    assert mean(flagged for flagged, toxic, _ in held_out if toxic) > 0.9
    assert (
        mean(flagged for flagged, toxic, is_prose in held_out if toxic and is_prose)
        > 0.98
    )
