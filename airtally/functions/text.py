"""Trimming and blank checks for all Unicode whitespace; Spark's ``trim`` only strips ' '."""

import string

SPACE = r"\p{IsWhite_Space}"


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return rf"regexp_replace({text}, r'^{SPACE}++|{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+\z', '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return rf"coalesce({text} RLIKE r'^{SPACE}*+\z', true)"


def trimmed_or_null(text: str) -> str:
    """Return the trimmed text, or null if it is blank."""
    return f"nullif({trimmed(text)}, '')"


def normalize_code(text: str) -> str:
    """Trim a code and uppercase its ASCII letters, leaving other characters unchanged."""
    return f"translate({trimmed(text)}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
