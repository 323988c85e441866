import random
from collections import Counter

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.quality import MEASURES, fit_beta_prior, evaluate_quality
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, generate_text, read_rows, split_words


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a\n \n \na\na\r\n#é😀<",
        "a " * 6,
        generate_text(rng, 200_000, 12),
    ]
    texts += [
        f"a b c d e {generate_text(rng, filler_words)} a b c d e"
        for filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), (6, texts[6]), (None, texts[6])]
    result = evaluate_quality(make_documents(spark, rows), "source")
    assert collect_sorted_rows(result, "doc_id", *MEASURES, "base_failed") == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result.where("kept"), "doc_id") == [(6,), (6,), (None,)]
    assert evaluate_quality(make_documents(spark, []), "source").isEmpty()


def test_blocks_host_only_with_sufficient_evidence(spark):
    rng = random.Random(0)
    hosts = {"spam": (45, 5), "tiny": (2, 1)} | {
        f"fine{n}": (n % 8, 40) for n in range(60)
    }
    texts = [
        (text, host)
        for host, (n_bad, n_good) in hosts.items()
        for text in ["junk"] * n_bad + [generate_text(rng, 20)] * n_good
    ]
    result = evaluate_quality(
        make_documents(spark, [(n, *row) for n, row in enumerate(texts)]), "source"
    )
    retained_by_host = Counter(
        host for (host,) in collect_sorted_rows(result.where("kept"), "host")
    )
    assert retained_by_host == {
        host: n_good for host, (_, n_good) in hosts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        sizes @ sizes,
        (failures**2 / sizes).sum(),
    )
    assert prior == pytest.approx((2, 8), rel=0.05)
    assert fit_beta_prior(2, 20, 4, 200, 0.8) == pytest.approx((4, 16))


def test_host_quality_query_matches_reference(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    actual = collect_sorted_rows(
        queries.host_quality(spark, sample_dir), "doc_id", *MEASURES, "base_failed"
    )
    assert actual == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    ]
