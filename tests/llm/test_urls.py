import random
import re

import numpy as np
import pytest

from airtally.llm import queries, urls
from airtally.llm.urls import UrlFilter
from tests.builders import collect_sorted_rows
from tests.llm.corpora import lower_ascii, read_rows, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"
DEFAULT_RULES = [tuple(rule.values()) for rule in queries.URL_RULES]


def brute_force_match_rules(pages: list[tuple], rules: list[tuple]) -> list[tuple]:
    results = []
    for page_id, url in sorted(pages):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = lower_ascii(host)
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        results.append((page_id, host, path, rule, verdict))
    return results


def judge(spark, pages: list[tuple], rules: list[tuple], **options) -> list[tuple]:
    url_filter = UrlFilter.build(spark.createDataFrame(rules, RULES_SCHEMA))
    return collect_sorted_rows(
        url_filter.judge(
            with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
            **options,
        )
    )


def test_handles_edge_case_urls(spark):
    pages = [
        *(
            (1, "http://A.Example.NET/en/x?q=/de/#f"),
            (2, "x://net"),
            (3, "://myexample.net/en/"),
        ),
        *(
            (4, "example.net/"),
            (5, None),
            (6, "a://É.com:80/?u=b://c.net/"),
            (None, "a://.net/\n"),
        ),
        *[(7, "a://" + "b." * 50_000 + "example.com/de/")] * 2,
    ]
    assert judge(spark, pages, DEFAULT_RULES, default="review") == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "net", "", None, "review"),
        (3, "myexample.net", "/en/", "net/", "block"),
        (4, "", "", None, "review"),
        (5, "", "", None, "review"),
        (6, "É.com:80", "/", None, "review"),
        *[(7, "b." * 50_000 + "example.com", "/de/", "example.com/de/", "block")] * 2,
        (None, ".net", "/\n", "net/", "block"),
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_rules_split_across_files_match_brute_force(spark, monkeypatch, colliding):
    monkeypatch.setattr(urls, "FILE_BYTES", 1000)
    if colliding:
        monkeypatch.setattr(
            urls, "_digests", lambda names: np.array([*map(len, names)], np.uint64)
        )
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages = [(n, "http://" + "".join(generate_host_and_path())) for n in range(1000)]
    assert judge(spark, pages, rules) == brute_force_match_rules(pages, rules)


def test_handles_empty_input_and_invalid_rules(spark):
    assert judge(spark, [], DEFAULT_RULES) == []
    ignored_rules = [(None, "/", "block"), ("", "/", "block"), ("net", "/", None)]
    assert judge(spark, [(1, "a://net/")], ignored_rules) == [
        (1, "net", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="bad host, path or verdict"):
        judge(spark, [], [("net", "/", "deny")])
    with pytest.raises(ValueError, match="max_bytes"):
        UrlFilter.build(
            spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA), max_bytes=10
        )


def test_url_verdicts_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_match_rules(
        read_rows(sample_dir, "pages", "page_id", "url"), DEFAULT_RULES
    )
    assert collect_sorted_rows(queries.url_verdicts(spark, sample_dir)) == expected
