"""DuckDB reference implementations of the corpus queries, for tables with unique ids.

They compare words rather than hashes and use no anchors, prefixes or indexes. This makes them an
independent check on :mod:`airtally.llm.queries`, but too slow for anything except small tables.
Each returns its query's leading columns: those derived from counts rather than from a model.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_ctes(text: str) -> str:
    """Build the ``texts`` (one row per document) and ``words`` (one row per word) CTEs."""
    return f"""
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce({text}, ''), {_WORD}) AS items, len(items) AS n_words
    FROM documents),
words AS (
    SELECT doc_id, n_words, unnest(items) AS word, generate_subscripts(items, 1) AS place
    FROM texts)"""


def _windows_cte(width: int) -> str:
    """Build the ``windows`` CTE: a ``passage`` of up to ``width`` words starting at each word."""
    return f"""
windows AS (
    SELECT *, place + {width - 1} <= n_words AS whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS passage
    FROM words)"""


REPEATED_PASSAGES_SQL = f"""
WITH {_words_ctes("text")}, {_windows_cte(20)},
judged AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows),
marked AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id, n_words)
GROUP BY doc_id, n_words"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_words_ctes(_lower_ascii("text"))}, {_windows_cte(5)},
shingles AS (SELECT DISTINCT doc_id, passage FROM windows WHERE whole OR place = 1),
sizes AS (
    SELECT doc_id, count(passage) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (passage) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, row_number() OVER () AS page,
        {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(domain || prefix) DESC) = 1"""

QUALITY_MEASURES_SQL = f"""
WITH {_words_ctes("text")}, {_windows_cte(5)},
judged AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS twice FROM windows),
marked AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeats
    FROM judged),
counts AS (
    SELECT doc_id, n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (repeats) AS n_repeat_words
    FROM texts LEFT JOIN marked USING (doc_id, n_words) GROUP BY doc_id, n_words),
layouts AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD})]
        AS lines
    FROM documents)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counts JOIN layouts USING (doc_id)"""

# DuckDB has no CRC-32, so the held-out fold's ids must be supplied in the held_out_documents table.
WORD_FREQUENCY_SCORES_SQL = f"""
WITH {_words_ctes(_lower_ascii("text"))},
tokens AS (
    SELECT doc_id, word, doc_id IN (SELECT doc_id FROM held_out_documents) AS held_out
    FROM (SELECT doc_id, word FROM words UNION ALL SELECT doc_id, '' FROM texts)),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts)))
    AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out"""
