"""Score texts with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(word's class | previous word's class) * P(word | its class).

Every training word is counted and has its own emission probability. The vocabulary grows with
the corpus, so it stays on the executors, in shards that hold each word's count and class. Every
word with at least :data:`MIN_UNIT_COUNT` occurrences is its own clustering unit, regardless of
corpus size. Words too rare to cluster individually are bucketed by a hash of their two-byte
suffix, with one unit per bucket. Suffix buckets also assign classes to out-of-vocabulary words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aliased_columns
from airtally.llm.arrays import (
    find_sorted,
    mix64,
    lengths_to_offsets,
    sum_by_key,
    unpack_binary,
)
from airtally.llm.documents import select_texts
from airtally.llm.shards import (
    LOOKUP_RESPONSE_SCHEMA,
    SHARD_BYTES,
    COUNTS_SCHEMA,
    Blocks,
    merge_partial_counts,
    partition_by_shard,
    count_keys,
    estimate_partition_count,
    build_lookup_response,
    total_text_bytes,
)
from airtally.llm.steps import store
from airtally.llm.word_classes import cluster_units, count_unit_bigrams
from airtally.llm.words import Words
from airtally.sources.storage import temporary_scratch

SMOOTHING = 0.5
MIN_UNIT_COUNT = 20

# A token's key is its hash, with its suffix bucket in the low bits. Key 0 is the end-of-text token.
_HASH_BUCKETS = 1024
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


def token_keys(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the lowercased words and end-of-text tokens, and per-text offsets."""
    words = Words(texts, lower_ascii=True)
    suffix_buckets = (
        1 + (mix64(words.tails(2)) >> 32) * np.uint64(_HASH_BUCKETS - 1) // 2**32
    )
    keys = words.hashes() & ~np.uint64(_HASH_BUCKETS - 1) | suffix_buckets
    return np.insert(keys, words.offsets[1:], 0), words.offsets + np.arange(
        len(words.offsets)
    )


def _hash_bucket_ids(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (_HASH_BUCKETS - 1)


def _unpack_word_counts(
    shard: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_binary(shard["keys"], np.uint64)[0],
        unpack_binary(shard["counts"], np.int64)[0],
    )


def _has_own_unit(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts >= MIN_UNIT_COUNT) & (keys != 0)


def _assign_unit_ids(
    shard: pa.Table | pa.RecordBatch, first_units: np.ndarray
) -> np.ndarray:
    """Assign unit ids in a shard: suffix buckets for rare words, sequential ids for the rest."""
    keys, counts = _unpack_word_counts(shard)
    has_own_unit = _has_own_unit(keys, counts)
    offset = first_units[shard["shard"][0].as_py()]
    return np.where(
        has_own_unit, offset + np.cumsum(has_own_unit) - 1, _hash_bucket_ids(keys)
    )


def _map_shards(
    vocabulary: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[row : row + 1]) for batch in batches for row in range(len(batch))
        )

    return vocabulary.mapInArrow(map_batches, schema)


def _lookup_tokens(
    blocks: Blocks,
    vocabulary: DataFrame,
    shards: int,
    lookup: Callable[[np.ndarray, pa.Table], np.ndarray],
) -> DataFrame:
    """Look up each block's distinct tokens in the sharded vocabulary."""

    def build_requests(block: pa.Table) -> pa.RecordBatch:
        keys, _ = np.unique(token_keys(block["text"])[0], return_counts=True)
        return partition_by_shard(keys, shards, keys=keys)

    def handle_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(requests["keys"], np.uint64)
        return build_lookup_response(requests, offsets, lookup(keys, shard))

    requests = blocks.ask(build_requests, "keys").groupBy("shard")
    return requests.cogroup(vocabulary.groupBy("shard")).applyInArrow(
        handle_requests, LOOKUP_RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class WordClasses:
    """Model state sent to every task. Its size is bounded by the hyperparameters."""

    class_of_ending: np.ndarray
    bigrams: np.ndarray
    distinct_words: np.ndarray

    def of(self, keys: np.ndarray, shard: pa.Table) -> np.ndarray:
        """Look up each token's class in its vocabulary shard, falling back to its suffix class."""
        indices = find_sorted(_unpack_word_counts(shard)[0], keys)
        classes = self.class_of_ending[_hash_bucket_ids(keys)]
        classes[indices >= 0] = unpack_binary(shard["classes"], classes.dtype)[0][
            indices[indices >= 0]
        ]
        return classes.astype(np.int64)

    def entries(self, keys: np.ndarray, shard: pa.Table) -> np.ndarray:
        """Return each token's training count and class, packed into one integer."""
        vocab_keys, counts = _unpack_word_counts(shard)
        counts = np.append(counts, 0)[find_sorted(vocab_keys, keys)]
        return counts * len(self.bigrams) + self.of(keys, shard)

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), smoothed toward the class priors."""
        class_counts = self.bigrams.sum(axis=1)
        num_classes = len(self.bigrams)
        priors = (class_counts + SMOOTHING) / (class_counts + SMOOTHING).sum()
        return (self.bigrams + num_classes * priors) / (
            class_counts[:, None] + num_classes
        )

    def score_block(self, block: pa.Table, entries: np.ndarray) -> pa.Table:
        """Score texts, given the :meth:`entries` of their distinct tokens in key order."""
        keys, offsets = token_keys(block["text"])
        _, token_ids = np.unique(keys, return_inverse=True)
        counts, classes = divmod(entries, len(self.bigrams))
        classes = classes[token_ids]
        class_counts = self.bigrams.sum(axis=1)
        lengths = np.diff(offsets)
        transition_scores = np.log10(
            self.transitions() / (class_counts + SMOOTHING * (self.distinct_words + 1))
        )
        log_normalizer = np.log10(
            class_counts.sum() + SMOOTHING * (self.distinct_words.sum() + 1)
        )
        log_count_sums = np.add.reduceat(
            np.log10(counts + SMOOTHING)[token_ids], offsets[:-1]
        )
        score = log_count_sums + np.add.reduceat(
            transition_scores[np.roll(classes, 1), classes], offsets[:-1]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[token_ids], offsets[:-1], dtype=np.int64
                ),
                "train_tokens": np.full(len(block), int(class_counts.sum())),
                "base_score": log_count_sums - lengths * log_normalizer,
                "score": score,
                "perplexity": 10 ** (-score / lengths),
            }
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model; see :func:`fit_language_model`."""

    classes: WordClasses
    vocabulary: DataFrame
    shards: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text as ASCII-lowercased words followed by an end-of-text token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the
        log10 probabilities ``base_score`` (smoothed unigram baseline) and ``score`` (this model),
        and the model's ``perplexity``. Out-of-vocabulary words use the single unknown-word entry
        reserved in their class. A null or blank text is scored as just the end-of-text token.
        Duplicate rows and null ids are preserved.
        """
        texts = select_texts(docs)
        blocks = Blocks.deal(texts, total_text_bytes(texts))
        responses = _lookup_tokens(
            blocks, self.vocabulary, self.shards, self.classes.entries
        )
        return blocks.hear(
            responses, np.int64, self.classes.score_block, _SCORES_SCHEMA
        )


def _compute_unit_offsets(vocabulary: DataFrame, shards: int) -> np.ndarray:
    """Return the first unit id for each shard's frequent words, then the total unit count."""

    def count_units(shard: pa.RecordBatch) -> pa.RecordBatch:
        has_own_unit = _has_own_unit(*_unpack_word_counts(shard))
        return pa.record_batch(
            {"shard": shard["shard"], "n": [int(has_own_unit.sum())]}
        )

    shard_stats = _map_shards(vocabulary, count_units, "shard int, n long").toArrow()
    unit_counts = np.zeros(shards, np.int64)
    unit_counts[shard_stats["shard"].to_numpy()] = shard_stats["n"].to_numpy()
    first_units = _HASH_BUCKETS + lengths_to_offsets(unit_counts)
    if first_units[-1] > 2**32:
        raise OverflowError("a pair of units no longer fits into a 64-bit key")
    return first_units


def _compute_unit_stats(vocabulary: DataFrame, first_units: np.ndarray) -> np.ndarray:
    """Return the token count and distinct word count of each unit."""

    def compute_shard_stats(shard: pa.RecordBatch) -> pa.RecordBatch:
        units = _assign_unit_ids(shard, first_units)
        distinct_units, token_counts = sum_by_key(units, _unpack_word_counts(shard)[1])
        _, word_counts = np.unique(units, return_counts=True)
        return pa.record_batch(
            {"unit": distinct_units, "tokens": token_counts, "words": word_counts}
        )

    totals = (
        _map_shards(
            vocabulary, compute_shard_stats, "unit long, tokens long, words long"
        )
        .groupBy("unit")
        .agg(*aliased_columns(tokens="sum(tokens)", words="sum(words)"))
        .toArrow()
    )
    stats = np.zeros((2, first_units[-1]), np.int64)
    stats[:, totals["unit"].to_numpy()] = (
        totals["tokens"].to_numpy(),
        totals["words"].to_numpy(),
    )
    return stats


def _count_bigrams(
    blocks: Blocks, vocabulary: DataFrame, first_units: np.ndarray
) -> DataFrame:
    shards = len(first_units) - 1

    def lookup_units(keys: np.ndarray, shard: pa.Table) -> np.ndarray:
        return _assign_unit_ids(shard, first_units)[
            find_sorted(_unpack_word_counts(shard)[0], keys)
        ].astype(np.uint32)

    def count_block_bigrams(block: pa.Table, units: np.ndarray) -> pa.Table:
        _, token_ids = np.unique(token_keys(block["text"])[0], return_inverse=True)
        return pa.table(count_unit_bigrams(units[token_ids], shards))

    responses = _lookup_tokens(blocks, vocabulary, shards, lookup_units)
    return merge_partial_counts(
        blocks.hear(responses, np.uint32, count_block_bigrams, COUNTS_SCHEMA)
    )


def _with_classes(
    shard: pa.RecordBatch, first_units: np.ndarray, class_of_unit: np.ndarray
) -> pa.RecordBatch:
    classes = class_of_unit[_assign_unit_ids(shard, first_units)]
    return shard.append_column("classes", pa.array([classes.tobytes()]))


def fit_language_model(
    docs: DataFrame, *, classes: int = 48, passes: int = 10
) -> ClassBigramModel:
    """Learn word classes, class transitions and word emissions from each row's full text.

    Words with at least :data:`MIN_UNIT_COUNT` occurrences are clustered by their own bigram
    contexts. Duplicate rows are counted each time they occur. A model fitted on empty input has an
    empty vocabulary but still produces finite scores.
    """
    if classes < 2:
        raise ValueError("needs two classes")
    texts = select_texts(docs)
    total_bytes = total_text_bytes(texts)
    shards = estimate_partition_count(docs.sparkSession, total_bytes, SHARD_BYTES)
    with temporary_scratch(docs.sparkSession) as scratch:
        word_counts = store(
            count_keys(texts, lambda chunk: token_keys(chunk)[0], shards), "words"
        )
        first_units = _compute_unit_offsets(word_counts, shards)
        tokens_per_unit, words_per_unit = _compute_unit_stats(word_counts, first_units)
        unit_bigrams = store(
            _count_bigrams(Blocks.deal(texts, total_bytes), word_counts, first_units),
            "bigrams",
        )
        class_of_unit, class_bigrams = cluster_units(
            unit_bigrams, shards, tokens_per_unit, classes, passes
        )
        assign_classes = partial(
            _with_classes, first_units=first_units, class_of_unit=class_of_unit
        )
        vocabulary = _map_shards(
            word_counts, assign_classes, f"{COUNTS_SCHEMA}, classes binary"
        )
        vocabulary = store(vocabulary, "vocabulary")
        scratch.keep_latest()
    distinct_words = np.bincount(class_of_unit, words_per_unit, classes)
    return ClassBigramModel(
        WordClasses(
            class_of_unit[:_HASH_BUCKETS].copy(), class_bigrams, distinct_words
        ),
        vocabulary,
        shards,
    )
