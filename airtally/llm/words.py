"""Vectorized whitespace tokenization that represents words as UTF-8 byte offsets.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airtally.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    slice_by_budget,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

CHUNK_BYTES = 1 << 20

_LANE_BYTES = 8
_LANES = 4
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, about ``chunk_bytes`` each, to bound a task's memory use."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`text_slices` to its ``text`` column.

    Workers are reused across tasks, so unused Arrow memory is released at the end for the next stage.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive words with single spaces, using ``counts[i]`` words for text ``i``."""
    return pc.binary_join(to_list_array(lengths_to_offsets(counts), words), " ")


class Words:
    """The words of a text column, indexed consecutively across all texts.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, *, lower_ascii: bool = False):
        data, self.byte_offsets = unpack_binary(texts, np.uint8)
        if lower_ascii:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        self.data = data
        self.in_word = (data != ord(" ")) & (data - ord("\t") > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return pack_binary(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def _lanes(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return each word's prefix of up to ``num_bytes`` bytes (at most eight) as a uint64."""
        return (
            self._lanes()[self.starts]
            & _LANE_MASKS[np.minimum(self.ends - self.starts, num_bytes)]
        )

    def tails(self, num_bytes: int) -> np.ndarray:
        """Return each word's suffix of up to ``num_bytes`` bytes (at most eight) as a uint64."""
        starts = np.maximum(self.starts, self.ends - num_bytes)
        return self._lanes()[starts] & _LANE_MASKS[self.ends - starts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        lanes = self._lanes()
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(_LANE_BYTES)) + lengths.view(np.uint64) * GOLDEN_GAMMA
        for offset in range(_LANE_BYTES, _LANES * _LANE_BYTES, _LANE_BYTES):
            long_words = np.flatnonzero(lengths > offset)
            mask = _LANE_MASKS[np.minimum(lengths[long_words] - offset, _LANE_BYTES)]
            hashes[long_words] = mix64(
                hashes[long_words] ^ (lanes[self.starts[long_words] + offset] & mask)
            )
        for index in np.flatnonzero(lengths > _LANES * _LANE_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words. Some cross text boundaries; see :meth:`windows`."""
        return gram_hashes(self.hashes(), width)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_offsets))


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes
