"""SQL expressions that test whether two texts are within a given edit distance.

Implements Myers' bit-vector algorithm in the banded form of Hyyrö, "A Bit-Vector Algorithm for
Computing Levenshtein and Damerau Edit Distances" (2003). Only the diagonals within ``max_edits``
of the main diagonal matter, so each column of the band fits in one machine word regardless of
text length. A band that scales with text length can exceed the word size. That case uses the
diagonal-transition algorithm of Ukkonen, "Algorithms for Approximate String Matching" (1985),
which advances one edit at a time and skips matching runs.
"""

from airtally.llm.steps import let

MAX_BAND_EDITS = 30
# Budgets of at least this size run cheaper checks first; see within_budget.
_LARGE_BUDGET, _FIRST_TRY_DIVISOR = 32, 8
# Sizes in bytes of UTF-32.
_CHAR, _PIECE, _SHORT_RUN = 4, 32, 256


def _common_affix_length(limit: str, match_condition: str) -> str:
    """Build SQL that finds the length of a common prefix or suffix by binary search.

    ``match_condition`` compares the next ``step`` characters after the ``done`` already matched.
    """
    steps = f"transform(sequence(int(log2({limit} + 1)), 0, -1), power -> shiftleft(1, power))"
    extend = f"IF(done + step <= {limit} AND {match_condition}, done + step, done)"
    return f"aggregate({steps}, 0, (done, step) -> {extend})"


def _banded_distance(row_chars: str, col_chars: str, max_edits: int) -> str:
    """Build SQL for the banded edit distance between two character arrays.

    The result is exact up to ``max_edits``; otherwise it is some value above ``max_edits``.

    Bit ``t`` of column ``j`` is row ``j - max_edits + t``. ``rising`` and ``falling`` are the
    positive and negative vertical delta vectors. ``cost`` tracks the diagonal that ends in the
    last cell; it never decreases, so the remaining columns are skipped once it exceeds the limit.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << max_edits) - 1
    match_mask = " | ".join(
        f"IF(get({row_chars}, j + {bit - max_edits}) = {col_chars}[j], {1 << bit}L, 0L)"
        for bit in range(width)
    )
    diagonal_zero = f"((((hits & s.rising) + s.rising) ^ s.rising) | hits | s.falling) & {band_mask}"
    horizontal_pos = "(s.falling | ~(level | s.rising))"
    next_state = f"""named_struct(
        'rising', ((level & s.rising) | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask},
        'falling', shiftright(level, 1) & {horizontal_pos},
        'cost', s.cost + 1 - getbit(level, {max_edits} + size({row_chars}) - size({col_chars})))"""
    column_update = let("hits", match_mask, let("level", diagonal_zero, next_state))
    initial_state = f"""named_struct(
        'rising', {band_mask - upper_mask}L, 'falling', {upper_mask}L,
        'cost', abs(size({row_chars}) - size({col_chars})))"""
    return f"""aggregate(
        transform({col_chars}, (character, j) -> j), {initial_state},
        (s, j) -> IF(s.cost > {max_edits}, s, {column_update}), s -> s.cost)"""


def _strip_common_affixes(
    a: str, a_length: str, b: str, b_length: str, body: str
) -> str:
    """Bind ``ours`` and ``theirs`` in ``body`` to the texts without their common affixes."""
    min_length = f"least({a_length}, {b_length})"
    prefix_length = _common_affix_length(
        min_length, f"substr({a}, done + 1, step) = substr({b}, done + 1, step)"
    )
    suffix_length = _common_affix_length(
        f"{min_length} - head",
        f"substr({a}, -done - step, step) = substr({b}, -done - step, step)",
    )
    for name, text, length in (("ours", a, a_length), ("theirs", b, b_length)):
        body = let(name, f"substr({text}, head + 1, {length} - head - tail)", body)
    return let("head", prefix_length, let("tail", suffix_length, body))


def _passes_pigeonhole_filter() -> str:
    """Build SQL testing that all but ``allowed`` segments of ``ours`` occur in ``theirs``.

    Segments are only searched for within the band. An edit affects at most one segment, so false
    rules the pair out, while true still requires verification.
    """
    window_start = f"greatest(spot + {_CHAR} * shiftright(gap - allowed, 1), 1)"
    window = f"substr(theirs, {window_start}, {_CHAR} * allowed + {_PIECE})"
    # Skip the first character's leading bytes: they are usually zero, which slows the search
    # with a partial match at every character.
    segment = f"substr(ours, spot + {_CHAR - 1}, {_PIECE - _CHAR + 1})"
    has_match = f"contains(string({window}), string({segment}))"
    return f"""aggregate(
        sequence(1, greatest(ours_size, 1), {_PIECE}), 0,
        (lost, spot) -> IF(lost > allowed OR {has_match}, lost, lost + 1)) <= allowed"""


def _first_mismatch() -> str:
    """Build SQL for the byte position of the first mismatch in ``ours`` at or after ``spot``.

    Positions in ``theirs`` are offset by ``shift``.
    """

    def substr_equals(size: int | str, start: str = "spot") -> str:
        return (
            f"substr(ours, {start}, {size}) = substr(theirs, {start} + shift, {size})"
        )

    short_scan = f"spot + IF({substr_equals(2 * _CHAR)}, IF({substr_equals(3 * _CHAR)}, 3, 2), 1) * {_CHAR}"
    short_strides = (
        _SHORT_RUN >> power for power in range(1, (_SHORT_RUN // _CHAR).bit_length())
    )
    binary_search = f"""aggregate(
        IF({substr_equals(_SHORT_RUN)}, strides, array({", ".join(map(str, short_strides))})), spot,
        (done, stride) -> IF({substr_equals("stride", "done")}, done + stride, done))"""
    binary_search = f"IF(spot > ours_size, spot, {binary_search})"
    return f"IF({substr_equals(_CHAR)}, IF({substr_equals(4 * _CHAR)}, {binary_search}, {short_scan}), spot)"


def _within_edits_by_diagonals() -> str:
    """Build SQL testing whether ``ours`` is within ``allowed`` edits of ``theirs``.

    ``theirs`` is ``gap`` characters longer. ``ends`` holds the furthest position in ``ours`` after
    ``spent`` edits, for each diagonal from which the last cell is still reachable. It becomes null
    once that cell is reached.
    """
    min_diagonal = "greatest(-({0}), gap - allowed + ({0}))".format
    low = min_diagonal("spent")
    high = "least(spent, gap + allowed - spent)"
    prev_low = min_diagonal("spent - 1")
    starts = f"""transform(
        sequence({low} - {prev_low}, {high} - {prev_low}),
        n -> greatest(get(ends, n - 1), greatest(get(ends, n), get(ends, n + 1)) + {_CHAR}))"""
    shifts = f"sequence({_CHAR} * {low}, {_CHAR} * {high}, {_CHAR})"
    frontier = f"zip_with({starts}, {shifts}, (spot, shift) -> {_first_mismatch()})"
    step = let(
        "moved", frontier, f"IF(get(moved, gap - {low}) > ours_size, NULL, moved)"
    )
    return f"""aggregate(
        sequence(0, allowed), array({1 - _CHAR}),
        (ends, spent) -> IF(ends IS NULL, ends, {step})) IS NULL"""


def within_budget(a: str, a_length: str, b: str, b_length: str, budget: str) -> str:
    """Like :func:`within_edits`, but the edit limit is a SQL expression with no upper bound.

    The step count is quadratic in the number of edits, whereas Spark's ``levenshtein`` is quadratic
    in text length. For large budgets, a fraction of the budget is tried first and a pigeonhole
    filter rejects unrelated texts. Texts are encoded as UTF-32 for constant-time indexing.
    """
    initial_budget = f"int({budget} DIV {_FIRST_TRY_DIVISOR})"
    budgets = f"IF({budget} < {_LARGE_BUDGET}, array(int({budget})), array({initial_budget}, int({budget})))"
    prefilter = f"abs(gap) <= allowed AND (allowed < {_LARGE_BUDGET} OR {_passes_pigeonhole_filter()})"
    predicate = f"exists({budgets}, allowed -> IF({prefilter}, {_within_edits_by_diagonals()}, false))"
    powers = f"sequence(int(log2({a_length} + 1)), 0, -1)"
    for name, value in {
        "strides": f"transform({powers}, power -> shiftleft({_CHAR}, power))",
        "gap": f"int({b_length} - {a_length})",
        "ours_size": "octet_length(ours)",
        "ours": f"encode({a}, 'UTF-32')",
        "theirs": f"encode({b}, 'UTF-32')",
    }.items():
        predicate = let(name, value, predicate)
    return f"IF(abs({a_length} - {b_length}) <= {budget}, {predicate}, false)"


def within_edits(a: str, a_length: str, b: str, b_length: str, max_edits: int) -> str:
    """Build SQL testing whether the Levenshtein distance of two texts is at most ``max_edits``.

    The arguments name two text columns and their lengths in characters. The common prefix and
    suffix are stripped first.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_BAND_EDITS}")
    row_chars, col_chars = (
        f"array_remove(split({text}, ''), '')" for text in ("ours", "theirs")
    )
    banded = _banded_distance("down", "across", max_edits)
    distance = let("down", row_chars, let("across", col_chars, banded))
    predicate = (
        f"{_strip_common_affixes(a, a_length, b, b_length, distance)} <= {max_edits}"
    )
    return f"IF(abs({a_length} - {b_length}) <= {max_edits}, {predicate}, false)"
