import random
import zlib
from collections import Counter
from itertools import pairwise
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import queries
from airtally.llm.language_model import MIN_UNIT_COUNT, fit_language_model, token_keys
from airtally.llm.word_classes import class_gains, log_likelihood
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, lower_ascii, read_rows, split_words

END = ""
WORD_CATEGORIES = [
    ["the", "a", "this"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sings", "eats"],
]


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


@pytest.fixture(scope="module")
def sentences() -> list[str]:
    rng = random.Random(0)
    return [" ".join(map(rng.choice, WORD_CATEGORIES * 3)) for _ in range(200)] + [
        "Rare words",
        None,
    ]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return fit_language_model(make_documents(spark, enumerate(sentences)), classes=6)


def get_token_classes(model, text: str) -> np.ndarray:
    vocabulary = model.vocabulary.toArrow().sort_by("shard")
    return model.classes.of(token_keys(pa.array([text]))[0], vocabulary)


def get_token_class(model, token: str) -> int:
    return get_token_classes(model, token)[0]


def test_class_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 9, (9, 9))
    membership = np.eye(4)[rng.integers(0, 4, 9)]
    counts += counts.T
    outgoing = counts[0, 1:] @ membership[1:]
    incoming = counts[1:, 0] @ membership[1:]
    initial_counts = membership.T @ counts @ membership
    gains = class_gains(
        initial_counts, membership[0].argmax(), outgoing, incoming, counts[0, 0]
    )
    for target_class, gain in enumerate(gains):
        membership[0] = np.eye(4)[target_class]
        delta = log_likelihood(membership.T @ counts @ membership) - log_likelihood(
            initial_counts
        )
        assert gain == pytest.approx(delta, abs=1e-9)


def test_exchange_clustering_separates_parts_of_speech(model):
    classes = [
        {get_token_class(model, word) for word in category}
        for category in WORD_CATEGORIES
    ]
    assert len(set().union(*classes)) == sum(map(len, classes))
    assert model.classes.transitions().sum(axis=1) == pytest.approx(1)


def test_clusters_words_by_context_in_large_vocabulary(spark):
    # Synthetic words with one suffix: too many for 16-bit IDs, each at the minimum frequency.
    words_by_context = {
        context: [f"{context}{n}ing" for n in range(33_000)]
        for context in ("the", "to")
    }
    texts = [
        f"{context} {word} {context}-end " * MIN_UNIT_COUNT
        for context in words_by_context
        for word in words_by_context[context]
    ]
    model = fit_language_model(
        make_documents(spark, enumerate(texts)), classes=8, passes=4
    )
    noun_classes, verb_classes = (
        set(get_token_classes(model, " ".join(words))[:-1])
        for words in words_by_context.values()
    )
    assert not noun_classes & verb_classes


def test_classifies_rare_and_unseen_words_by_suffix(model):
    assert (
        get_token_class(model, "words")
        == get_token_class(model, "birds")
        != get_token_class(model, END)
    )


def test_edge_case_scores_match_reference_formula(spark, model, sentences):
    tokens = [END, *(token for text in sentences for token in tokenize_text(text))]
    word_counts = Counter(tokens[1:])
    classes = {word: get_token_class(model, word) for word in [*word_counts, "unseen"]}
    transition_counts = Counter(pairwise(map(classes.get, tokens)))
    class_counts = Counter(map(classes.get, tokens[1:]))
    vocab_sizes = Counter(map(classes.get, word_counts))

    def log_probability(prev_word: str, word: str) -> float:
        prev_class = classes[prev_word]
        word_class = classes[word]
        prior = (class_counts[word_class] + 0.5) / (class_counts.total() + 3)
        emission = (word_counts[word] + 0.5) / (
            class_counts[word_class] + 0.5 * (vocab_sizes[word_class] + 1)
        )
        return log10(
            (transition_counts[prev_class, word_class] + 6 * prior)
            / (class_counts[prev_class] + 6)
            * emission
        )

    rows = [
        (1, "The cat runs"),
        (1, "The cat runs"),
        (2, "runs cat the"),
        (3, None),
        (4, " "),
    ]
    rows += [(5, "a dog eats " * 100_000), (None, "rare unseen")]
    actual = collect_sorted_rows(
        model.score(make_documents(spark, rows)), "doc_id", "score"
    )
    assert actual == [
        (
            doc_id,
            pytest.approx(
                sum(
                    log_probability(*bigram)
                    for bigram in pairwise([END, *tokenize_text(text)])
                )
            ),
        )
        for doc_id, text in rows
    ]
    assert actual[0][1] > actual[2][1] + 4


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(make_documents(spark, [])).isEmpty()
    untrained_model = fit_language_model(make_documents(spark, []), passes=1)
    row = untrained_model.score(make_documents(spark, [(1, "a b")])).first()
    assert row[:5] == (1, 3, 0, 0, 0.0) and isfinite(row.score)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        token_freqs = [counts[token] for token in tokenize_text(texts[row.doc_id])]
        base_score = sum(
            log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_freqs
        )
        in_vocab_count = sum(map(bool, token_freqs))
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(token_freqs),
            in_vocab_count,
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
