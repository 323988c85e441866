"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Under any global ordering of the shingles, two similar sets share a shingle among their first few
(their *prefixes*). Candidates are generated from the first ordering and verified only if their
prefixes also overlap under several others (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013). Every ordering starts with the rarest shingles in the corpus.

Texts are deduplicated before the join, and posting lists are never expanded into all pairs. Each
member is first compared with the list's most representative member, its leader. Later rounds only
compare members not yet known to be connected, so any skipped edge cannot change the components.
:func:`near_duplicate_links` verifies every edge, for callers that need the pairs themselves.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, sha2, unhex

from airtally.functions.sql import exprs, aliased_columns
from airtally.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
    unpack_binary,
)
from airtally.llm.documents import doc_id, key_columns, row_struct, text_or_empty
from airtally.llm.shards import (
    LOOKUP_RESPONSE_SCHEMA,
    SHARD_BYTES,
    Blocks,
    partition_by_shard,
    estimate_partition_count,
    build_lookup_response,
)
from airtally.llm.steps import store, materialize_with_metrics
from airtally.llm.words import Words, gram_hashes
from airtally.operators.graphs import find_connected_components
from airtally.operators.joins import size_aware_join
from airtally.sources.storage import temporary_scratch

# Target number of leaders per posting list in round two, and the growth factor for later rounds.
LEADERS = 64

_SETS_SCHEMA = (
    "node long, n long, shared array<long>, prefix_size int, prefixes array<array<int>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching parameters. ``orders`` affects performance but not the result."""

    shingle_words: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 2:
            raise ValueError(
                "needs a threshold in (0, 1], a word per shingle and two orders"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def is_enough(self, overlap: str, size_sum: str) -> str:
        """Build SQL testing the Jaccard threshold from two sets' overlap and summed sizes."""
        numerator, denominator = self.ratio
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size_sum})"


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    words = Words(texts, lower_ascii=True)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words) + len(texts) * (width - 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = gram_hashes(padded, width)[concat_ranges(starts, counts)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = lengths_to_segment_ids(counts)[order]
    distinct = run_starts(hashes, text_ids)
    return hashes[distinct], text_ids[distinct]


def _count_block_shingles(block: pa.Table, width: int, shards: int) -> pa.RecordBatch:
    """Compute shingle document frequencies for one block, partitioned by shard.

    Within a shard, shingles are keyed by a 32-bit fingerprint; collisions only inflate frequencies.
    """
    hashes, _ = _hash_shingles(block["text"], width)
    starts = np.flatnonzero(run_starts(hashes))
    counts = np.diff(starts, append=len(hashes)).astype(np.uint32)
    return partition_by_shard(
        hashes[starts], shards, marks=hashes[starts].astype(np.uint32), counts=counts
    )


def _count_shard_shingles(questions: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_binary(questions["marks"], np.uint32)
    _, shingle_ids = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(shingle_ids, unpack_binary(questions["counts"], np.uint32)[0])
    return build_lookup_response(
        questions, offsets, totals.astype(np.float32)[shingle_ids]
    )


def _order_block_shingles(
    block: pa.Table, frequencies: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    """Return each text's set size, shared shingles in the first ordering, and other prefixes.

    Shingles unique to one text sort first in every ordering and never match, so only their count
    is kept. A text with too many of them cannot meet the threshold and gets empty lists.
    """
    hashes, text_ids = _hash_shingles(block["text"], similarity.shingle_words)
    doc_freqs = frequencies[np.cumsum(run_starts(hashes)) - 1]
    sizes = np.bincount(text_ids, minlength=len(block))
    shared_counts = np.bincount(text_ids[doc_freqs > 1], minlength=len(block))
    numerator, denominator = similarity.ratio
    prefix_sizes = np.maximum(
        shared_counts - np.maximum(-(-numerator * sizes // denominator), 1) + 1, 0
    )
    can_match = (doc_freqs > 1) & (prefix_sizes > 0)[text_ids]
    hashes, text_ids, doc_freqs = (
        hashes[can_match],
        text_ids[can_match],
        doc_freqs[can_match],
    )
    offsets = lengths_to_offsets(shared_counts * (prefix_sizes > 0))

    num_extra_orders = similarity.orders - 1
    prefix_indices = concat_ranges(offsets[:-1], prefix_sizes)
    freq_buckets = np.floor(np.log2(doc_freqs))
    prefixes = [
        to_list_array(
            lengths_to_offsets(prefix_sizes),
            hashes[order[prefix_indices]].astype(np.int32),
        )
        for seed in range(num_extra_orders)
        for order in [
            np.lexsort((mix64(hashes + np.uint64(seed)), freq_buckets, text_ids))
        ]
    ]
    text_order = (
        np.arange(num_extra_orders * len(block)).reshape(num_extra_orders, -1).T.ravel()
    )
    return pa.table(
        {
            "node": block["node"],
            "n": sizes,
            "shared": to_list_array(
                offsets, hashes[np.lexsort((doc_freqs, text_ids))].view(np.int64)
            ),
            "prefix_size": prefix_sizes.astype(np.int32),
            "prefixes": to_list_array(
                np.arange(len(block) + 1) * num_extra_orders,
                pa.concat_arrays(prefixes).take(text_order),
            ),
        }
    )


def _build_ordered_sets(
    texts: DataFrame, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    blocks = Blocks.deal(texts.select("node", "text"), total_bytes)
    shards = estimate_partition_count(texts.sparkSession, total_bytes, SHARD_BYTES)
    count_shingles = partial(
        _count_block_shingles, width=similarity.shingle_words, shards=shards
    )
    requests = blocks.ask(count_shingles, "marks", "counts")
    responses = requests.groupBy("shard").applyInArrow(
        _count_shard_shingles, LOOKUP_RESPONSE_SCHEMA
    )
    return blocks.hear(
        responses,
        np.float32,
        partial(_order_block_shingles, similarity=similarity),
        _SETS_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    Each candidate pairs a posting (``node``, ``n``, ``rest``) with a ``leader``. ``rest`` counts a
    set's shingles from the posting's shingle onward, which gives an upper bound on the overlap of
    two sets at their first shared posting list (the positional filter).
    """
    positional_filter = similarity.is_enough("least(rest, leader.rest)", "n + leader.n")
    pairs = (
        candidates.where(positional_filter)
        .selectExpr("node", "leader.node AS other_node")
        .distinct()
    )
    left = sets.select("node", "n", "shared", "prefixes").hint("merge")
    right = left.toDF(*(f"other_{name}" for name in left.columns))
    prefix_filter = " AND ".join(
        f"arrays_overlap(prefixes[{order}], other_prefixes[{order}])"
        for order in range(similarity.orders - 1)
    )
    meets_threshold = similarity.is_enough(
        "size(array_intersect(shared, other_shared))", "n + other_n"
    )
    return (
        pairs.join(right, "other_node")
        .join(left, "node")
        .where(f"IF({prefix_filter}, {meets_threshold}, false)")
        .select("node", "other_node")
    )


def _filter_active_postings(
    members: DataFrame, components: DataFrame, num_leaders: int
) -> DataFrame:
    """Keep the posting lists that may still merge two components, flagging leaders in ``leads``.

    A merging edge needs an endpoint outside the list's largest component and an ``indexed``
    endpoint. About ``num_leaders`` leaders are sampled from the smaller of those two categories.
    """
    members = size_aware_join(members, components, "node", salts=1, salt_by=["node"])
    members = members.withColumns(exprs(root="coalesce(root, node)"))
    active_lists = (
        members.groupBy("shingle", "root")
        .agg(*aliased_columns(size="count(*)", n_indexed="count_if(indexed)"))
        .groupBy("shingle")
        .agg(
            *aliased_columns(
                largest="max(struct(size, root)).root",
                n_outside="sum(size) - max(size)",
                n_indexed="sum(n_indexed)",
            )
        )
        .where("n_outside > 0 AND n_indexed > 0")
    )
    members = size_aware_join(
        members,
        store(active_lists, "lists"),
        "shingle",
        "inner",
        salts=4,
        salt_by=["node"],
    )
    is_sampled = f"pmod(xxhash64(node), {2**52}) / {2**52} * least(n_outside, n_indexed) < {num_leaders}"
    is_leader = f"IF(n_indexed < n_outside, indexed, root != largest) AND {is_sampled}"
    return members.select(
        "shingle",
        "node",
        "n",
        "rest",
        "indexed",
        "root",
        *aliased_columns(leads=is_leader),
    )


def _build_prefix_postings(
    eligible_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one posting per text and prefix shingle.

    ``indexed`` marks shingles that can be the first shared with a match of equal or larger size.
    """
    return (
        eligible_sets.selectExpr(
            "node",
            "n",
            "size(shared) AS total",
            "posexplode(slice(shared, 1, prefix_size))",
        )
        .selectExpr("col AS shingle", "node", "n", "total - pos AS rest")
        .withColumns(exprs(indexed=similarity.is_enough("rest", "2 * n")))
    )


def _find_connected_components(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for every text connected to one with a smaller node id."""
    eligible_sets = sets.where("prefix_size > 0")
    members = _build_prefix_postings(eligible_sets, similarity)
    initial_leaders = (
        members.groupBy("shingle")
        .agg(
            *aliased_columns(
                leader="max(struct(rest / n, node, n, rest, indexed))", size="count(*)"
            )
        )
        .where("size > 1 AND leader.indexed")
    )
    candidates = size_aware_join(
        members,
        initial_leaders,
        "shingle",
        "inner",
        salts=2,
        salt_by=["node"],
        bounded_by=sets,
    )
    candidates = store(candidates.where("node != leader.node"), "members")
    components = find_connected_components(
        _verify_candidates(candidates, eligible_sets, similarity)
    )

    members = candidates.where("size > 2").drop("leader", "size")
    num_leaders = LEADERS
    while True:
        members, metrics = materialize_with_metrics(
            _filter_active_postings(members, components, num_leaders),
            "members",
            members="count(*)",
        )
        if not metrics["members"]:
            return components
        leaders = members.where("leads").selectExpr(
            "shingle", "struct(node, n, rest, root) AS leader"
        )
        candidates = members.join(leaders.hint("merge"), "shingle").where(
            "root != leader.root AND (NOT leads OR node < leader.node)"
        )
        components = find_connected_components(
            components.union(_verify_candidates(candidates, eligible_sets, similarity))
        )
        members = members.where("NOT leads").drop("leads", "root")
        num_leaders = num_leaders * LEADERS


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _materialize_texts_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize the distinct texts and their ordered shingle sets, both keyed by ``node``."""
    distinct_texts = (
        docs.select(key_columns()[0], doc_id(), text_or_empty())
        .groupBy("text")
        .agg(*aliased_columns(id="min(id)", doc_id="min(doc_id)"))
        .select("*", _text_digest(), monotonically_increasing_id().alias("node"))
    )
    texts, metrics = materialize_with_metrics(
        distinct_texts, "texts", bytes="sum(octet_length(text))"
    )
    return texts, store(
        _build_ordered_sets(texts, metrics["bytes"] or 0, similarity), "sets"
    )


def _compute_text_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``n_shingles`` and the component's ``first`` document per distinct text."""
    with temporary_scratch(docs.sparkSession) as scratch:
        texts, sets = _materialize_texts_and_sets(docs, similarity)
        nodes = (
            texts.selectExpr("node", "digest", "struct(id, digest, doc_id) AS own")
            .join(sets.selectExpr("node", "n AS n_shingles"), "node")
            .join(_find_connected_components(sets, similarity), "node", "left")
            .withColumns(exprs(root="coalesce(root, node)"))
        )
        canonical_docs = nodes.groupBy("root").agg(
            *aliased_columns(first="min(own)", size="count(*)")
        )
        nodes = size_aware_join(
            nodes,
            canonical_docs.where("size > 1"),
            "root",
            salts=4,
            salt_by=["node"],
            bounded_by=texts,
        )
        components = nodes.select(
            "digest", "n_shingles", *aliased_columns(first="coalesce(first, own)")
        )
        components = store(components, "components")
        scratch.keep_latest()
    return components


def _with_components(
    docs: DataFrame, similarity: SimilarityConfig, *columns: Column
) -> DataFrame:
    keyed_docs = docs.select(key_columns()[0], _text_digest(), *columns)
    return size_aware_join(
        keyed_docs,
        _compute_text_components(docs, similarity),
        "digest",
        salts=4,
        salt_by=["id"],
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id) per row.

    Each document is a set of distinct ASCII-lowercased shingles, compared by 64-bit hash. A text
    shorter than a shingle counts as one shingle. Null or blank texts have no shingles and match
    nothing, not even exact duplicates. ``component_id`` is null only if all of a group's ids are.
    """
    return _with_components(docs, similarity, doc_id()).select(
        "doc_id",
        "n_shingles",
        *aliased_columns(component_id="IF(n_shingles = 0, doc_id, first.doc_id)"),
    )


class NearDuplicateLinks(NamedTuple):
    """Matching ``pairs`` of distinct texts, and ``copies`` mapping documents to those texts."""

    pairs: DataFrame
    copies: DataFrame


def near_duplicate_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> NearDuplicateLinks:
    """Return every edge of the :func:`near_duplicate_groups` graph, with texts keyed by SHA-256.

    ``pairs`` has one row per matching pair of distinct texts, with ``digest < other_digest``.
    ``copies`` has ``doc_id`` and ``digest`` for every non-blank row; rows with the same digest all
    match each other. The number of pairs is quadratic in the size of a near-duplicate group.
    """
    with temporary_scratch(docs.sparkSession) as scratch:
        texts, sets = _materialize_texts_and_sets(docs, similarity)
        eligible_sets = sets.where("prefix_size > 0")
        members = _build_prefix_postings(eligible_sets, similarity)
        index = members.where("indexed").selectExpr(
            "shingle", "struct(node, n, rest) AS leader"
        )
        candidates = members.join(index.hint("merge"), "shingle").where(
            "leader.n < n OR (leader.n = n AND leader.node < node)"
        )
        digests = texts.select("node", "digest").hint("merge")
        pairs = (
            _verify_candidates(candidates, eligible_sets, similarity)
            .join(digests.toDF("node", "ours"), "node")
            .join(digests.toDF("other_node", "theirs"), "other_node")
            .select(
                *aliased_columns(
                    digest="least(ours, theirs)", other_digest="greatest(ours, theirs)"
                )
            )
        )
        pairs = store(pairs, "links")
        scratch.keep_latest()
    non_blank_docs = docs.where(text_or_empty().rlike(r"[^\x20\x09-\x0D]"))
    return NearDuplicateLinks(pairs, non_blank_docs.select(doc_id(), _text_digest()))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest id, then the smallest text digest, is kept; remaining ties are broken
    arbitrarily. Documents without words form their own groups.
    """
    return (
        _with_components(docs, similarity, row_struct())
        .where("n_shingles = 0 OR (id = first.id AND digest = first.digest)")
        .dropDuplicates(["id", "digest"])
        .select("row.*")
    )
