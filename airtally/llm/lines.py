"""Remove exact and near-duplicate lines, keeping the first occurrence. Uses Spark SQL only.

Near duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011).
A line's edit budget grows with its length. If two lines within the budget are split into budget + 1
segments, one contains an unchanged segment of the other near its original position. Each distinct
line is therefore indexed by its segments and length class, probes the index with the substrings
that could match a segment, and is compared only with lines that share a key.

Neither the index nor the candidate pairs are materialized. Lines that share a key form candidate
groups, in which semi joins look for a match: first by character histogram, then by edit distance.
"""

from dataclasses import dataclass
from itertools import batched
from math import ceil
from string import whitespace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, ltrim

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.documents import DOC_KEY, key_columns, row_struct, text_or_empty
from airtally.llm.edit_distance import within_budget, within_edits
from airtally.llm.steps import (
    let,
    store,
    materialize_with_metrics,
    find_duplicate_key_rows,
)
from airtally.operators.joins import filter_by_membership_with_bloom, size_aware_join
from airtally.session import changed_settings
from airtally.sources.storage import temporary_scratch

# Number of earliest lines in each group to compare against first; see _find_near_duplicates.
CROWD = 16
# Maximum number of characters of a segment used in its join key.
KEY_CHARS = 20

_TASK_CHARS = 8 << 20
# A line's length class is floor(_LENGTH_CLASS_SCALE * ln(length)).
_LENGTH_CLASS_SCALE = 3
# Limits for splitting skewed groups across tasks; see _Members.
_SHARE_LINES = 128
_MAX_SHARES = 16
_SHARES_PER_CORE = 8
_BLOCK_CHARS = 32 << 20
# Characters counted individually, packed four per column; see _with_char_histogram.
_HISTOGRAM_CHARS = (" eta", "oins", "hrdl", "ucmf", "gypw", "bz.,")

_LINE_KEY = [*DOC_KEY, "line_no"]
_HISTOGRAM_COLUMNS = [f"mix_{i}" for i in range(len(_HISTOGRAM_CHARS) + 1)]
_HAS_WORD = r"'[^\\x20\\x09-\\x0D]'"
# Compress scratch data, and read it in splits small enough for their keys to fit in task memory.
_SCRATCH_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
}


@dataclass(frozen=True)
class _SegmentLayout:
    """Segment positions within a line. All lines in a length class use the same segment width."""

    max_edits: int
    edit_percent: int
    min_chars: int

    def __post_init__(self) -> None:
        edits = max(self.max_edits, self.min_chars * self.edit_percent / 100)
        if self.min_chars < 4 * (edits + 1) + edits:
            raise ValueError("min_chars leaves too few characters for each segment")

    def budget(self, length: str) -> str:
        """Return SQL for the number of edits allowed for a line of the given length."""
        return f"int(greatest({self.max_edits}, ({length}) * {self.edit_percent}L DIV 100))"

    def _width(self) -> str:
        """Return SQL for the segment width of a ``length_class``.

        The width is based on the class's minimum length minus half the budget, which is what
        remains of two near duplicates after excluding insertions and deletions. The budget is not
        rounded here, so that the segments also fit every longer line.
        """
        length = f"greatest(bigint(exp(length_class / {_LENGTH_CLASS_SCALE})), {self.min_chars})"
        budget = f"greatest({100 * self.max_edits}, {length} * {self.edit_percent})"
        return f"int((200 * {length} - {budget}) DIV (2 * {budget} + 200))"

    def _lay_out(self, lines: DataFrame) -> DataFrame:
        """Return a row per segment, for a line's length class and those of its shorter matches.

        Segments alternate between the start and end of the line, so the segments for a smaller
        budget are a prefix of those for a larger one. Split the alignment of two near duplicates
        at the segment boundaries of whichever line lags. Some piece is then unchanged, with no
        more edits than pieces between it and its end of the line, which bounds its maximum shift
        (``reach``). In the leading line it lies further from that end, so segments only shift
        inwards. Shifts of a full width or more are covered by the next segments, so a few more
        segments are probed than the budget requires.

        Substrings are taken from ``narrow``, which keeps only the last byte of each character to
        allow indexing without a scan. Collisions on that byte only produce extra candidates.
        """
        leading_bytes = r"'[\\xC0-\\xFF][\\x80-\\xBF]*(?=[\\x80-\\xBF])'"
        narrow = (
            f"regexp_replace(decode(binary(line), 'ISO-8859-1'), {leading_bytes}, '')"
        )
        narrow = f"IF(octet_length(line) = length, binary(line), encode({narrow}, 'ISO-8859-1'))"
        length_class = (
            f"int({_LENGTH_CLASS_SCALE} * ln(greatest({{}}, {self.min_chars})))".format
        )
        classes = (
            f"sequence({length_class('length - edits')}, {length_class('length')})"
        )
        last_segment = "edits + 2 * int(edits DIV (2 * width))"
        offset = "shiftright(number, 1)"
        # Referencing the narrow column here makes Spark compute it once per line, not per segment.
        length = "octet_length(narrow)"
        return (
            lines.select("ref", *aliased_columns(narrow=narrow))
            .withColumns(exprs(length=length))
            .withColumns(exprs(edits=self.budget("length")))
            .withColumns(exprs(length_class=f"explode({classes})"))
            .withColumns(exprs(width=self._width()))
            .withColumns(exprs(number=f"explode(sequence(0, {last_segment}))"))
            .select(
                *("ref", "narrow", "length_class", "width"),
                *aliased_columns(
                    start=f"IF(number % 2 = 0, {offset} * width, length - ({offset} + 1) * width)",
                    reach=f"IF(number % 2 = 0, 1, -1) * least({offset}, width - 1)",
                    slot="least(number, 2 * (width - 1) + number % 2)",
                    is_own="number <= edits",
                ),
            )
        )

    def entries(self, lines: DataFrame) -> DataFrame:
        """Return each probe's join ``key`` and ``mark`` (``2 * ref``, plus 1 if it is indexed).

        Where possible, the key of a wide segment starts after its first space. Most adjacent
        shifts then share a key, and only the smallest of them is kept. Where the shifts cover
        every position, a key's ``slot`` only identifies which end of the line it is relative to.
        """

        def key_offset(shift: str) -> str:
            prefix = (
                f"substr(narrow, start + {shift} + 1, greatest(width - {KEY_CHARS}, 0))"
            )
            return f"instr(string({prefix}), ' ')"

        key_start = f"(start + shift + {key_offset('shift')})"
        key_chars = f"substr(narrow, {key_start} + 1, least(width, {KEY_CHARS}))"
        return (
            self._lay_out(lines)
            .withColumns(exprs(shift="explode(sequence(0, reach))"))
            .where(f"shift = 0 OR {key_offset('IF(shift > 0, shift - 1, shift)')} <= 1")
            .select(
                *aliased_columns(
                    key=f"xxhash64(length_class, slot, {key_chars})",
                    mark="2 * ref + IF(is_own AND shift = 0, 1, 0)",
                )
            )
        )

    def plausible(self) -> str:
        """Return a SQL prefilter with no false negatives; see :func:`_with_char_histogram`."""
        length_diff = "abs(length - other_length)"
        bit_diff = " + ".join(
            f"bit_count({name} ^ other_{name})" for name in _HISTOGRAM_COLUMNS
        )
        budget = self.budget("least(length, other_length)")
        return f"greatest({bit_diff}, {length_diff}) + {length_diff} <= 2 * {budget}"

    def close(self) -> str:
        """Return SQL that checks whether ``line`` and ``other_line`` are within the edit budget."""
        pair = "line", "length", "other_line", "other_length"
        budget = self.budget("least(length, other_length)")
        fixed = within_edits(*pair, self.max_edits)
        scaled = within_budget(*pair, budget)
        return f"IF({budget} = {self.max_edits}, {fixed}, {scaled})"


def _estimate_task_count(df: DataFrame, total_chars: float) -> int:
    """Estimate the number of tasks needed to process ``total_chars`` without spilling."""
    min_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_tasks, ceil(total_chars / _TASK_CHARS))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``."""
    lines = texts.selectExpr("*", r"posexplode(split(text, '\n')) AS (line_no, line)")
    return lines.drop("text").where(ltrim("line", lit(whitespace)) != "")


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the line numbers of ``exact`` duplicates for each document that has any."""
    with temporary_scratch(texts.sparkSession) as scratch:
        digests = store(
            _explode_lines(texts).select(
                *_LINE_KEY, *aliased_columns(digest="unhex(md5(line))")
            ),
            "digests",
        )
        duplicates = find_duplicate_key_rows(
            digests, "digest", _LINE_KEY, bounded_by=digests
        )
        line_numbers = aliased_columns(exact="sort_array(collect_set(line_no))")
        exact = store(
            duplicates.where("NOT is_first").groupBy(*DOC_KEY).agg(*line_numbers),
            "copies",
        )
        scratch.keep_latest()
    return exact


def _distinct_lines(texts: DataFrame, exact: DataFrame, min_chars: int) -> DataFrame:
    """Return deduplicated lines of at least ``min_chars``. ``ref`` is stable once materialized."""
    return (
        _explode_lines(size_aware_join(texts, exact, DOC_KEY, salts=1, salt_by=DOC_KEY))
        .where("exact IS NULL OR NOT array_contains(exact, line_no)")
        .select(
            "line",
            *aliased_columns(
                place=f"struct({', '.join(_LINE_KEY)})", length="length(line)"
            ),
        )
        .where(f"length >= {min_chars}")
        .withColumns(exprs(ref="monotonically_increasing_id()"))
    )


def _build_candidate_groups(entries: DataFrame, num_tasks: int) -> DataFrame:
    """Return each candidate's ``ref``, its group id (``head``) and whether it is ``indexed`` there.

    Index entries with the same first line are merged into one group. Near duplicates, which
    share most of their keys, therefore end up in only a few groups.
    """
    aggs = {"head": "min(mark)", "tail": "max(mark)", "any_marks": "bit_or(mark)"}
    return (
        entries.repartition(num_tasks, "key")
        .selectExpr(
            "mark",
            *(f"{agg} OVER (PARTITION BY key) AS {name}" for name, agg in aggs.items()),
        )
        .where("any_marks % 2 = 1 AND head DIV 2 < tail DIV 2")
        .groupBy(*aliased_columns(ref="mark DIV 2", head="head DIV 2"))
        .agg(*aliased_columns(indexed="bool_or(mark % 2 = 1)"))
    )


def _with_char_histogram(lines: DataFrame) -> DataFrame:
    """Add :data:`_HISTOGRAM_COLUMNS`, a bit-packed character histogram of each ``line``.

    Each common character's count is a 16-bit code in which consecutive counts differ by one bit.
    Every other character flips one bit of the last column. An edit changes at most two bits, or
    one bit and the length, so the Hamming distance gives a lower bound on the edit distance.

    Characters are counted by removing them, which leaves less to scan for the next character.
    """
    df, remaining, codes = lines, "line", []
    for i, character in enumerate("".join(_HISTOGRAM_CHARS)):
        previous, remaining = remaining, f"rest_{i}"
        df = df.withColumn(remaining, expr(f"replace({previous}, '{character}')"))
        count = f"(octet_length({previous}) - octet_length({remaining}))"
        code = f"shiftright({0xFFFF0000}L, {count} % 32) & {0xFFFF}"
        codes.append(f"shiftleft({code}, {16 * (i % 4)})")
    packed = [" | ".join(batch) for batch in batched(codes, 4)]
    other_chars = f"array_remove(split({remaining}, ''), '')"
    parity = f"aggregate({other_chars}, 0L, (bits, other) -> bits ^ shiftleft(1L, hash(other) & 63))"
    return df.select(
        *lines.columns,
        *aliased_columns(**dict(zip(_HISTOGRAM_COLUMNS, [*packed, parity]))),
    )


def _find_candidate_lines(
    distinct: DataFrame, layout: _SegmentLayout
) -> tuple[DataFrame, DataFrame, int]:
    """Return the candidate groups, their lines with histograms, and those lines' total length."""
    total_length = "coalesce(sum(length), 0)"
    with temporary_scratch(distinct.sparkSession) as scratch:
        lines, metrics = materialize_with_metrics(distinct, "lines", chars=total_length)
        groups = store(
            _build_candidate_groups(
                layout.entries(lines), _estimate_task_count(lines, metrics["chars"])
            ),
            "groups",
        )
        scratch.keep_latest()
        candidates = _with_char_histogram(
            filter_by_membership_with_bloom(lines, "ref", groups)
        )
        candidates, metrics = materialize_with_metrics(
            candidates, "suspects", chars=total_length
        )
        scratch.keep_latest()
    return groups, candidates, metrics["chars"]


@dataclass(frozen=True)
class _Members:
    """Materialized ``rows``, one per line and group, with the group's ``size`` and ``chars``."""

    rows: DataFrame
    pairs: float
    tasks: int

    @staticmethod
    def sized(df: DataFrame) -> DataFrame:
        """Add each group's line count (``size``) and total length (``chars``)."""
        window = "OVER (PARTITION BY head)"
        return df.withColumns(
            exprs(size=f"count(*) {window}", chars=f"sum(length) {window}")
        )

    @classmethod
    def stored(cls, sized_df: DataFrame, num_tasks: int) -> "_Members":
        """Materialize the output of :meth:`sized` and count the ``pairs`` within its groups."""
        rows, metrics = materialize_with_metrics(
            sized_df, "members", pairs="sum(double(size))"
        )
        return cls(rows, metrics["pairs"] or 1.0, num_tasks)

    def with_witness(
        self, probes: DataFrame, index: DataFrame, join_keys: list[str], condition: str
    ) -> DataFrame:
        """Return the probes that match a row of ``index``, whose columns are prefixed ``other_``.

        A semi join stops at the first match and never enumerates a group's pairs. To avoid
        stragglers, a skewed group's probes are salted across several tasks, and its index is split
        into blocks that fit in a task. A probe is returned once per block that contains a match.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        target_salts = (
            f"ceil(pow(size, 2) / {self.pairs}D * {_SHARES_PER_CORE * cores})"
        )
        num_salts = f"least({target_salts}, size DIV {_SHARE_LINES} + 1, {_MAX_SHARES})"
        num_blocks = f"chars DIV {_BLOCK_CHARS} + 1"
        bucket = "pmod(xxhash64(ref), {})".format
        replicate = "explode(sequence(0, {} - 1))".format
        join_keys = [*join_keys, "share", "block"]
        probes = probes.withColumns(
            exprs(share=bucket(num_salts), block=replicate(num_blocks))
        )
        index = index.withColumns(
            exprs(share=replicate(num_salts), block=bucket(num_blocks))
        )
        probes, index = (
            side.repartition(self.tasks, *join_keys) for side in (probes, index)
        )
        index = index.toDF(*(f"other_{name}" for name in index.columns))
        join_condition = " AND ".join(
            [*(f"{key} = other_{key}" for key in join_keys), condition]
        )
        return probes.join(index.hint("merge"), expr(join_condition), "semi")


def _prefilter_members(members: _Members, layout: _SegmentLayout) -> DataFrame:
    """Keep members whose length and character histogram are close to another's in their group.

    Boilerplate gives many unrelated lines a common segment. This drops them before the line text
    is shuffled, comparing each line only with members in a nearby length ``band``.
    """
    band = "int(8 * ln(greatest({}, 1)))".format
    edits = layout.budget("length")
    bands = (
        f"explode(sequence({band(f'length - {edits}')}, {band(f'length + {edits}')}))"
    )
    return members.with_witness(
        members.rows.withColumns(exprs(band=bands)),
        members.rows.withColumns(exprs(band=band("length"))),
        ["head", "band"],
        f"ref != other_ref AND (indexed OR other_indexed) AND {layout.plausible()}",
    )


def _enrich_candidates(prefiltered: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each member's position and text, and flag a group's first ``CROWD`` lines as ``early``.

    ``heads`` lists all the groups that the line belongs to.
    """
    group_ids = aliased_columns(heads="collect_set(head)")
    lines = (
        prefiltered.groupBy("ref")
        .agg(*group_ids)
        .join(candidates.drop("line").hint("merge"), "ref")
    )
    is_early = f"row_number() OVER (PARTITION BY head ORDER BY place, ref) <= {CROWD}"
    return (
        _Members.sized(lines.withColumns(exprs(head="explode(heads)")))
        .withColumns(exprs(early=is_early))
        .join(candidates.select("ref", "line").hint("merge"), "ref")
    )


def _find_near_duplicates(members: _Members, layout: _SegmentLayout) -> DataFrame:
    """Return the line numbers of ``near`` duplicates for each document that has any.

    Most near duplicates match one of their group's earliest lines, so only the unmatched lines
    are compared with the rest. Each pair is compared only in the first group that it shares.
    """
    is_first_group = "array_min(array_intersect(heads, other_heads)) = head"
    should_compare = (
        f"{layout.plausible()} AND other_place < place AND {is_first_group}"
    )
    is_match = f"IF({should_compare}, {layout.close()}, false)"

    def find_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
        near = members.with_witness(probes, index, ["head"], is_match)
        return store(near.select("ref", "place"), "near")

    single_block = members.rows.withColumns(exprs(chars="0L"))
    matched = find_matches(single_block, single_block.where("early"))
    later_lines = members.rows.where("NOT early")
    unmatched = size_aware_join(
        later_lines, matched.select("ref"), "ref", "anti", salts=1, salt_by=["ref"]
    )
    positions = matched.union(find_matches(unmatched, later_lines)).select("place.*")
    return positions.groupBy(*DOC_KEY).agg(
        *aliased_columns(near="sort_array(collect_set(line_no))")
    )


def _find_duplicate_line_numbers(texts: DataFrame, layout: _SegmentLayout) -> DataFrame:
    """Return the ``exact`` and ``near`` duplicate line numbers for each document that has any."""
    spark = texts.sparkSession
    with temporary_scratch(spark) as scratch, changed_settings(
        spark, _SCRATCH_SETTINGS
    ):
        exact = _find_exact_duplicates(texts)
        distinct = _distinct_lines(texts, exact, layout.min_chars)
        groups, candidates, total_chars = _find_candidate_lines(distinct, layout)
        num_tasks = _estimate_task_count(candidates, total_chars)
        histograms = candidates.select("ref", "length", *_HISTOGRAM_COLUMNS).hint(
            "merge"
        )
        members = _Members.stored(
            _Members.sized(groups.join(histograms, "ref")), num_tasks
        )
        prefiltered = store(
            _prefilter_members(members, layout).select(*groups.columns), "plausible"
        )
        near = _find_near_duplicates(
            _Members.stored(_enrich_candidates(prefiltered, candidates), num_tasks),
            layout,
        )
        line_numbers = aliased_columns(
            **{name: f"coalesce({name}, array())" for name in ("exact", "near")}
        )
        duplicates = store(
            exact.join(near, DOC_KEY, "full").select(*DOC_KEY, *line_numbers), "repeats"
        )
        scratch.keep_latest()
    return duplicates


def _deduplicate_lines(docs: DataFrame, layout: _SegmentLayout) -> DataFrame:
    duplicates = _find_duplicate_line_numbers(
        docs.select(*key_columns(), text_or_empty()), layout
    )
    line_numbers = "array_except(sequence(0, size(lines) - 1), concat(exact, near))"
    retained_lines = let(
        "lines", r"split(original, '\n')", f"transform({line_numbers}, n -> lines[n])"
    )
    # Force a sort-merge join: these lists grow with the corpus, but Spark would broadcast them
    # based on their compressed size.
    joined = docs.select(*key_columns(), row_struct()).join(
        duplicates.hint("merge"), DOC_KEY, "left"
    )
    return joined.withColumns(exprs(original="string(row.text)")).select(
        "row",
        *aliased_columns(
            kept=rf"IF(exact IS NULL, original, array_join({retained_lines}, '\n'))",
            exact_lines="coalesce(exact, array())",
            near_lines="coalesce(near, array())",
            changed="exact IS NOT NULL",
        ),
    )


def find_repeated_lines(
    docs: DataFrame, *, max_edits: int = 2, edit_percent: int = 3, min_chars: int = 30
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and duplicate line numbers.

    Lines are split on ``\\n`` and numbered from 0. A line is in ``exact_lines`` if it equals an
    earlier line, either in a document with a smaller id or earlier in the same document. Otherwise
    it is in ``near_lines`` if an earlier line is within the edit budget and both have at least
    ``min_chars`` characters. The budget is the greater of ``max_edits`` and ``edit_percent`` of the
    shorter line's length, rounded down. The earlier line may itself be removed.

    Blank lines and null texts are preserved. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text do not count as duplicates of each other.
    """
    return _deduplicate_lines(
        docs, _SegmentLayout(max_edits, edit_percent, min_chars)
    ).selectExpr(
        "bigint(row.doc_id) AS doc_id", "kept AS text", "exact_lines", "near_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, *, max_edits: int = 2, edit_percent: int = 3, min_chars: int = 30
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_lines`, leaving other columns unchanged.

    Documents that become blank are dropped; documents that were already blank are kept.
    """
    return (
        _deduplicate_lines(docs, _SegmentLayout(max_edits, edit_percent, min_chars))
        .where(f"NOT changed OR kept RLIKE {_HAS_WORD}")
        .select(col("row").withField("text", col("kept")).alias("row"))
        .select("row.*")
    )
