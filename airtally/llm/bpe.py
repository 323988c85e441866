"""BPE encoding and decoding of a corpus, using a compiled tokenization automaton."""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from airtally.llm.arrays import to_list_array, unpack_binary
from airtally.llm.automaton import Merge, TokenAutomaton
from airtally.llm.documents import doc_id, select_texts
from airtally.llm.words import Words, chunk_batches

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 6 << 20
# Plain Latin: precomposed letters and symbols that all Unicode libraries handle identically.
_NOT_PLAIN_LATIN = r"[^\x00-\x7f\xa1-\x{12f}\x{131}-\x{17f}]"


def _byte_level_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary. Visible bytes map to themselves."""
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    fallback_codepoints = iter(range(256, 512))
    return [
        chr(byte if is_visible[byte] else next(fallback_codepoints))
        for byte in range(256)
    ]


def _get_split_pattern(config: dict) -> str:
    """Return the pre-tokenization regex, or raise ``ValueError`` if the config is unsupported."""
    match config:
        case {
            "model": {"type": "BPE", "end_of_word_suffix": str(suffix)},
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "decoder": None,
        } if suffix:
            return pattern
    raise ValueError("expected a lower-casing, byte-level BPE tokenizer with word ends")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)


@dataclass(frozen=True)
class WordBpe:
    """A byte-level BPE tokenizer with end-of-word markers, whose ids match ``tokenizers``."""

    automaton: TokenAutomaton
    labels: pa.Array
    special_ids: dict[str, int]
    pattern: str

    def _piece_splitter(self) -> Callable[[str], str]:
        """Build an exact pre-tokenizer for any script, using the ``tokenizers`` Unicode tables."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_token_regex = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        def pre_tokenize(part: str) -> list[str]:
            if part in self.special_ids:
                return [part]
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(part)
                )
            ]

        return lambda word: " ".join(
            piece
            for part in special_token_regex.split(word)
            for piece in pre_tokenize(part)
        )

    def _pre_split(self, words: pa.Array) -> Words:
        """Split each word into normalized pieces, keeping each special token as its own piece."""
        fast_splits = pc.replace_substring_regex(
            pc.utf8_lower(words), self.pattern, r"\0 "
        )
        needs_fallback = pc.match_substring_regex(words, _NOT_PLAIN_LATIN)
        for special_token in self.special_ids:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        fallback_splits = map(
            self._piece_splitter(), words.filter(needs_fallback).to_pylist()
        )
        return Words(
            pc.replace_with_mask(
                fast_splits, needs_fallback, pa.array(fallback_splits, pa.string())
            )
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        dict_array = pieces.dictionary_encode()
        ids, offsets = self.automaton.encode(
            *unpack_binary(dict_array.dictionary, np.uint8)
        )
        special_ids = pa.array(
            [[id_] for id_ in self.special_ids.values()], pa.list_(pa.int32())
        )
        row_indices = pc.coalesce(
            pc.index_in(
                dict_array.dictionary, pa.array(list(self.special_ids), pa.string())
            ),
            np.arange(len(dict_array.dictionary)) + len(special_ids),
        )
        return pa.concat_arrays([special_ids, to_list_array(offsets, ids)]).take(
            row_indices.take(dict_array.indices)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. Special tokens are recognised but never added."""
        words = Words(texts)
        dict_array = words.strings().dictionary_encode()
        pieces = self._pre_split(dict_array.dictionary)
        word_ids = _concat_lists(self._encode_pieces(pieces.strings()), pieces.offsets)
        return _concat_lists(word_ids.take(dict_array.indices), words.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into a space-separated string of token labels."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(self.labels)))
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        offsets = np.searchsorted(valid_indices, np.append(0, ends))
        return pc.binary_join(
            to_list_array(offsets, self.labels.take(flat_ids[valid_indices])), " "
        )


@cache
def load_tokenizer(path: str) -> WordBpe:
    """Load and compile a ``tokenizers`` JSON file. Executors do not need access to the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pattern = _get_split_pattern(config)
    model = config["model"]
    vocab = model["vocab"]
    word_suffix = model["end_of_word_suffix"]
    base_ids = [
        vocab[char + suffix]
        for char in _byte_level_alphabet()
        for suffix in ("", word_suffix)
    ]
    merges = [
        Merge(vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_label = {id_: label for label, id_ in (vocab | special_ids).items()}
    labels = pa.array([id_to_label[id_] for id_ in range(len(id_to_label))])
    return WordBpe(
        TokenAutomaton.compile(base_ids, merges), labels, special_ids, pattern
    )


def encode(docs: DataFrame, tokenizer: WordBpe, *, decoded: bool = False) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and token ``ids``.

    If ``decoded`` is true, add a ``decoded`` column with the output of :func:`decode`. Null or
    blank text yields an empty id list. Duplicate rows and null document ids are preserved.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": tokenizer.encode(chunk["text"]),
            }
            if decoded:
                columns["decoded"] = tokenizer.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Null and out-of-vocabulary ids are skipped; a null list yields an empty string.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = tokenizer.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return encoded.select(doc_id(), "ids").mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )
