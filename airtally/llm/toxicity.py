"""Classify text as toxic or non-toxic by which zstandard dictionary compresses it better.

Each text is split into short windows, and each window is compressed once with a dictionary trained
on toxic text and once with one trained on non-toxic text. A window's *margin* is the number of
bytes that the toxic dictionary saves over the other. A document's score is based on how many of
its windows reach each margin threshold, weighted by logistic calibration on the labelled sample.

Abuse is typically a few words in hundreds, so two techniques limit noise from spurious matches.
Words are encoded as fixed-width codes, so that only whole words and stems can match. Each
dictionary also contains only codes significantly more frequent in its class than in the other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, xxhash64

from airtally.functions.sql import aliased_columns
from airtally.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from airtally.llm.documents import doc_id, select_texts, text_or_empty
from airtally.llm.steps import store, materialize_with_metrics
from airtally.llm.words import Words, chunk_batches, text_slices

WINDOW_WORDS = 10
MARGINS = np.array([3, 11, 17, 26])

_FEATURES = 4 * len(MARGINS)
_STEM_BYTES = 5
_WORD_BYTES = 24
# Minimum between-class frequency ratio and G-test statistic for a dictionary entry.
_MIN_RATIO, _MIN_EVIDENCE = 4, 12
_RIDGE_PENALTY = 0.05
# Makes every window compressible; zstandard would otherwise store it raw and hide small savings.
_FILLER = bytes(32)
# zstandard does not index the last bytes of a dictionary.
_PADDING = b"\xff" * 16
_WITHOUT_PUNCTUATION = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (stem code, word code) row for each word, and the word count of each text."""
    data, offsets = unpack_binary(pc.utf8_lower(texts), np.uint8)
    words = Words(pack_binary(_WITHOUT_PUNCTUATION[data], offsets))
    return (
        np.stack([mix64(~words.heads(_STEM_BYTES)), words.hashes()], axis=1),
        words.counts,
    )


def _serialize_codes(codes: np.ndarray) -> bytes:
    """Serialize code rows, widening the last code so a word match saves more bytes than a stem."""
    return np.hstack([codes, mix64(codes[:, -1:])]).astype("<u8").tobytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=4,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        _PADDING + dictionary + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute per-text features from the windows reaching each margin, in either direction.

        Uses both the fraction and the count of windows, so a long text cannot dilute a passage.
        """
        compressors = _build_compressor(self.ordinary), _build_compressor(self.toxic)
        features = np.zeros((len(texts), _FEATURES))
        for row_slice in text_slices(texts):
            codes, word_counts = _encode_words(texts[row_slice])
            window_counts, offsets = -(
                -word_counts // WINDOW_WORDS
            ), lengths_to_offsets(word_counts)
            doc_indices = lengths_to_segment_ids(window_counts)
            starts = (
                offsets[doc_indices]
                + concat_ranges(np.zeros_like(window_counts), window_counts)
                * WINDOW_WORDS
            )
            bounds = (np.append(starts, len(codes)) * _WORD_BYTES).tolist()
            serialized = _serialize_codes(codes)
            windows = [
                serialized[start:end] + _FILLER
                for start, end in zip(bounds, bounds[1:])
            ]
            non_toxic_sizes, toxic_sizes = (
                np.fromiter(
                    map(len, map(compressor.compress, windows)), int, len(windows)
                )
                for compressor in compressors
            )
            margin = (non_toxic_sizes - toxic_sizes)[:, None]
            meets_threshold = np.hstack([margin >= MARGINS, -margin >= MARGINS])
            hit_counts = np.array(
                [
                    np.bincount(doc_indices, column, len(window_counts))
                    for column in meets_threshold.T
                ]
            )
            features[row_slice] = np.vstack(
                [np.sqrt(hit_counts / (window_counts + 2)), np.log1p(hit_counts)]
            ).T
        return features


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and logistic calibration weights; see :func:`fit_toxicity`."""

    dictionaries: CompressionDictionaries
    intercept: float
    weights: np.ndarray

    def _score(self) -> Column:
        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.features(texts)
            return pa.array(
                _logistic(self.intercept + (features * self.weights).sum(axis=1))
            )

        return predict_toxicity(text_or_empty())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        The score depends only on the text. Null or empty text scores the same as any text in
        which no window reaches a margin threshold. No shuffle is required.
        """
        return docs.select(doc_id(), self._score().alias("score"))

    def reject(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep only the rows that score below the threshold, preserving all columns."""
        return docs.where(self._score() < threshold)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, list[int]]:
    """Return a stratified sample selected by id hash, and the full sizes of classes 0 and 1."""
    non_null_labels = labels.select(
        doc_id(), col("toxic").cast("int").alias("toxic")
    ).dropna()
    doc_labels = (
        non_null_labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(toxic)"))
    )
    doc_labels, class_sizes = materialize_with_metrics(
        doc_labels.join(docs.select(doc_id()), "doc_id", "semi"),
        "labels",
        ordinary="count_if(toxic = 0)",
        toxic="count_if(toxic = 1)",
    )
    non_toxic_sample, toxic_sample = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = (
        select_texts(docs)
        .join(broadcast(non_toxic_sample.union(toxic_sample)), "doc_id")
        .distinct()
    )
    return store(texts, "labelled"), [class_sizes["ordinary"], class_sizes["toxic"]]


def _extract_first_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield both codes of each distinct word per text, with a hash of its first context."""
    for chunk in chunk_batches(batches):
        codes, word_counts = _encode_words(chunk["text"])
        doc_indices = lengths_to_segment_ids(word_counts)
        word_hashes = codes[:, 1]
        context_hashes = np.zeros_like(word_hashes)
        same_doc = doc_indices[1:] == doc_indices[:-1]
        context_hashes[1:] += word_hashes[:-1] * same_doc * GOLDEN_GAMMA
        context_hashes[:-1] += word_hashes[1:] * same_doc
        _, first_indices = np.unique(
            word_hashes + mix64(doc_indices.view(np.uint64)), return_index=True
        )
        yield pa.record_batch(
            {
                "code": codes[first_indices].ravel().view(np.int64),
                "context": context_hashes[first_indices].repeat(2).astype(np.int32),
                "toxic": chunk["toxic"].take(doc_indices[first_indices].repeat(2)),
            }
        )


def _train_dictionaries(sample: DataFrame, max_entries: int) -> CompressionDictionaries:
    """Train both dictionaries, counting codes by distinct context so copied passages count once."""
    code_contexts = sample.mapInArrow(
        _extract_first_contexts, "code long, context int, toxic int"
    ).distinct()
    code_counts, totals = materialize_with_metrics(
        code_contexts.groupBy("code").agg(
            *aliased_columns(toxic="sum(toxic)", ordinary="sum(1 - toxic)")
        ),
        "codes",
        toxic="coalesce(sum(toxic), 0) + 1",
        ordinary="coalesce(sum(ordinary), 0) + 1",
    )

    def build_dictionary(target_class: str, other_class: str) -> bytes:
        target_share = totals[target_class] / (
            totals[target_class] + totals[other_class]
        )
        g_statistic = " + ".join(
            f"coalesce(2 * {class_name} * ln({class_name} / (toxic + ordinary) / {expected_share}D), 0)"
            for class_name, expected_share in (
                (target_class, target_share),
                (other_class, 1 - target_share),
            )
        )
        significant_codes = (
            code_counts.where(
                col(target_class) * (1 - target_share)
                > col(other_class) * target_share * _MIN_RATIO
            )
            .select("code", *aliased_columns(evidence=g_statistic))
            .where(col("evidence") >= _MIN_EVIDENCE)
        )
        top_codes = significant_codes.orderBy(desc("evidence"), "code").take(
            max_entries
        )
        return _serialize_codes(
            np.array([row.code for row in top_codes[::-1]], np.int64).view(np.uint64)[
                :, None
            ]
        )

    return CompressionDictionaries(
        build_dictionary("toxic", "ordinary"), build_dictionary("ordinary", "toxic")
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, class_sizes: list[int]
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method; adjust the intercept to the true prior."""
    design = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = _logistic(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max() / 2)
    sampling_rates = np.bincount(labels) / class_sizes
    weights[0] += np.log(sampling_rates[0] / sampling_rates[1])
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 3000,
    dictionary_entries: int = 8000,
) -> ToxicityModel:
    """Train a model on the full text of at most ``sample_per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls or other label values are
    ignored, and a document with both labels is treated as toxic. If either class is missing, the
    model scores every text 0.
    """
    sample, class_sizes = _sample_per_class(docs, labels, sample_per_class)
    if not all(class_sizes):
        return ToxicityModel(
            CompressionDictionaries(b"", b""), -np.inf, np.zeros(_FEATURES)
        )
    dictionaries = _train_dictionaries(sample, dictionary_entries)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = dictionaries.features(texts)
        return pack_binary(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    training_data = sample.select(
        "toxic", extract_features("text").alias("features")
    ).toArrow()
    training_data = training_data.sort_by(
        [("toxic", "ascending"), ("features", "ascending")]
    )
    features = unpack_binary(training_data["features"], np.float64)[0].reshape(
        len(training_data), -1
    )
    weights = _calibrate(features, training_data["toxic"].to_numpy(), class_sizes)
    return ToxicityModel(dictionaries, weights[0], weights[1:])
