"""Deduplicate passages across a corpus with seed-and-extend matching, keeping the first copy.

1. *Winnow.* Each window of ``min_words`` words selects as its anchor the n-gram of
   ``anchor_words`` words with the minimum hash. Identical windows select the same anchor, and
   adjacent windows usually share one, so a seed represents a span of consecutive windows.
2. *Seed.* Each seed is joined only to the earliest seed with the same anchor, so a passage with
   a million copies produces just a million pairs.
3. *Extend.* Each pair is compared word by word, left and right from the anchor. A match of
   ``min_words`` or more is a duplicate.
4. *Reseed.* A window that does not match the earliest seed may still match a later one. All its
   occurrences are then unmatched, and are matched in a second pass keyed on the whole window.
5. *Merge.* Overlapping and adjacent matches in a document are merged into maximal spans.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.arrays import to_list_array, span_mask, concat_ranges, run_starts
from airtally.llm.documents import DOC_KEY, doc_id, key_columns, text_or_empty
from airtally.llm.steps import let, store, find_duplicate_key_rows
from airtally.llm.words import Words, chunk_batches, join_words
from airtally.sources.storage import temporary_scratch

# A seed spans `extent` words from word offset `start`; `lead` of them precede the anchor.
_SEED_SCHEMA = "anchor long, id long, variant int, start int, lead int, extent int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    positions, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        positions = np.where(
            hashes[step:] < hashes[:-step], positions[step:], positions[:-step]
        )
        hashes = np.minimum(hashes[step:], hashes[:-step])
        span = span + step
    return positions


def _winnow(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        ngram_hashes = words.gram_hashes(anchor_words)
        doc_indices, starts = words.windows(min_words)
        anchors = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[starts]
        run_offsets = np.flatnonzero(run_starts(anchors))
        span_lengths = np.diff(run_offsets, append=len(anchors)) + min_words - 1
        doc_indices, starts, anchors = (
            doc_indices[run_offsets],
            starts[run_offsets],
            anchors[run_offsets],
        )
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchors].view(np.int64),
                **{name: chunk[name].take(doc_indices) for name in DOC_KEY},
                "start": (starts - words.offsets[doc_indices]).astype(np.int32),
                "lead": (anchors - starts).astype(np.int32),
                "extent": span_lengths.astype(np.int32),
            }
        )


def _extract_seed_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``seeds`` into one row per seed, with the text of its span."""
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        doc_indices = pc.list_parent_indices(chunk["seeds"]).to_numpy()
        seeds = pa.RecordBatch.from_struct_array(chunk["seeds"].flatten())
        span_lengths = seeds["extent"].to_numpy()
        word_indices = concat_ranges(
            words.offsets[doc_indices] + seeds["start"].to_numpy(), span_lengths
        )
        for name in DOC_KEY:
            seeds = seeds.append_column(name, chunk[name].take(doc_indices))
        yield seeds.append_column(
            "stretch", join_words(words.strings().take(word_indices), span_lengths)
        )


def _common_prefix_length(left: str, right: str) -> str:
    """Build SQL for the length of the common prefix of two word arrays."""
    is_equal = f"zip_with({left}, {right}, (a, b) -> a <=> b)"
    return f"int(array_position(array_append({is_equal}, false), false) - 1)"


def _extend_seeds(texts: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    """Return each later seed's match with the earliest seed, plus digests of unmatched windows."""
    fields = "anchor, start, lead, extent, is_first"
    seeds_by_doc = seeds.groupBy(*DOC_KEY).agg(
        *aliased_columns(seeds=f"collect_set(struct({fields}))")
    )
    schema = "anchor long, start int, lead int, extent int, is_first boolean, id long, variant int"
    seed_spans = (
        texts.join(seeds_by_doc.hint("merge"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .mapInArrow(_extract_seed_spans, f"{schema}, stretch string")
    )
    first_spans = seed_spans.where("is_first").selectExpr(
        "anchor", "lead AS first_lead", "stretch AS first_stretch"
    )
    left_length = _common_prefix_length(
        "reverse(slice(ours, 1, lead))", "reverse(slice(theirs, 1, first_lead))"
    )
    right_length = _common_prefix_length(
        "slice(ours, lead + 1, extent)", "slice(theirs, first_lead + 1, extent)"
    )
    window_starts = f"sequence(0, extent - {min_words})"
    unmatched = f"filter({window_starts}, w -> w < m.lo OR w + {min_words} > m.hi)"
    digest = f"unhex(md5(array_join(slice(ours, w + 1, {min_words}), ' ')))"
    result_struct = f"""struct(m.lo, m.hi,
        transform({unmatched}, w -> struct(start + w AS start, {digest} AS digest)) AS rest)"""
    extended_match = let(
        "m",
        f"struct(lead - {left_length} AS lo, lead + {right_length} AS hi)",
        result_struct,
    )
    extended_match = let("theirs", "split(first_stretch, ' ')", extended_match)
    extended_match = let("ours", "split(stretch, ' ')", extended_match)
    full_match = "struct(0 AS lo, extent AS hi, NULL AS rest)"
    return (
        seed_spans.where("NOT is_first")
        .join(first_spans.hint("merge"), "anchor")
        .withColumns(
            exprs(found=f"IF(stretch = first_stretch, {full_match}, {extended_match})")
        )
        .select(
            *DOC_KEY,
            *aliased_columns(
                start="start + found.lo", end="start + found.hi", rest="found.rest"
            ),
        )
    )


def _find_matches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return ``matches``, the word spans that also occur earlier, for each document with any."""
    texts = docs.select(*key_columns(), text_or_empty())
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    order_by = [*DOC_KEY, "start"]
    with temporary_scratch(docs.sparkSession) as scratch:
        seeds = find_duplicate_key_rows(
            texts.mapInArrow(winnow, _SEED_SCHEMA), "anchor", order_by, bounded_by=docs
        )
        extended = store(
            _extend_seeds(texts, store(seeds, "seeds"), min_words), "extended"
        )
        unmatched_windows = extended.selectExpr(*DOC_KEY, "inline(rest)")
        reseeded = find_duplicate_key_rows(
            unmatched_windows, "digest", order_by, bounded_by=extended
        )
        duplicate_windows = reseeded.where("NOT is_first").selectExpr(
            *order_by, f"start + {min_words}"
        )
        spans = (
            extended.where(f"end - start >= {min_words}")
            .select(*order_by, "end")
            .union(duplicate_windows)
        )
        matches_by_doc = spans.groupBy(*DOC_KEY).agg(
            *aliased_columns(matches="collect_list(struct(start, end))")
        )
        matches_by_doc = store(matches_by_doc, "matches")
        scratch.keep_latest()
    return matches_by_doc


def _remove_matched_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's matches into maximal spans and remove them from the text."""
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        match_doc_offsets = words.offsets[
            pc.list_parent_indices(chunk["matches"]).to_numpy()
        ]
        bounds = (
            match_doc_offsets + bound.to_numpy()
            for bound in chunk["matches"].flatten().flatten()
        )
        is_removed = span_mask(len(words), *bounds)
        n_removed = words.count_words(is_removed)

        doc_offsets = np.repeat(words.offsets[:-1], words.counts)
        starts = np.flatnonzero(run_starts(is_removed, doc_offsets))
        ends = np.append(starts, len(words))[1:]
        starts, ends = starts[is_removed[starts]], ends[is_removed[starts]]
        spans = pc.make_struct(
            starts - doc_offsets[starts],
            ends - doc_offsets[starts],
            field_names=["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": join_words(
                    words.strings().filter(~is_removed), words.counts - n_removed
                ),
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": to_list_array(np.searchsorted(starts, words.offsets), spans),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or at a smaller offset
    in the same document. Windows are matched against the original input. ``anchor_words`` affects
    performance but not the result. Output columns: ``doc_id``, ``text`` (the remaining words
    joined by single spaces), ``n_words``, ``n_removed`` and ``spans`` (the removed half-open
    ranges of zero-based word indices).

    Null text has no words. Null ids sort last, and different texts with the same id are ordered
    by hash. Rows with the same id and text are not treated as duplicates of each other.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    keyed_docs = docs.select(*key_columns(), doc_id(), text_or_empty())
    return keyed_docs.join(
        _find_matches(docs, min_words, anchor_words), DOC_KEY, "left"
    ).mapInArrow(_remove_matched_spans, _RESULT_SCHEMA)
