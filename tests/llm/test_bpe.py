import hashlib
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airtally.llm import bpe, queries
from airtally.llm.arrays import unpack_binary
from airtally.llm.automaton import SYMBOLS, Merge, TokenAutomaton
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents, read_rows

EDGE_CASE_TEXTS = [
    *("", " \t\n", "It's DON'T we'll ''s ?'t", "x1y22 ½ ٣", "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ"),
    *(
        "e\u0301 \u0301a A\u030a 각",
        "a\x1cb\x85c\xa0d\u2003e\u200bf\x00g",
        "😀👩‍👩‍👧 漢字",
    ),
    *(
        "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>\u0338",
        "a" * 3001,
        "!" * 700,
    ),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def apply_merges_sequentially(symbols: list[int], merges: list[Merge]) -> list[int]:
    for left, right, merged in merges:
        pos = 0
        while pos < len(symbols):
            if symbols[pos : pos + 2] == [left, right]:
                symbols[pos : pos + 2] = [merged]
            pos += 1
    return symbols


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    inner_ids = [0, 2]
    final_ids = [1, 3]
    merges = []
    expansions = {symbol: (symbol,) for symbol in range(4)}
    while len(merges) < 25:
        left = rng.choice(inner_ids[:8])
        right = rng.choice(inner_ids + final_ids)
        if expansions[left] + expansions[right] not in expansions.values():
            merges.append(Merge(left, right, SYMBOLS + len(merges)))
            expansions[merges[-1].merged] = expansions[left] + expansions[right]
            (inner_ids if right in inner_ids else final_ids).append(merges[-1].merged)
    words = [
        bytes(word)
        for length in range(1, 10)
        for word in product((0, 1), repeat=length)
    ]
    automaton = TokenAutomaton.compile(range(SYMBOLS), merges)
    ids, offsets = automaton.encode(*unpack_binary(pa.array(words), np.uint8))
    for word, actual_ids in zip(words, np.split(ids, offsets[1:-1])):
        symbols = [2 * byte for byte in word[:-1]] + [2 * word[-1] + 1]
        assert actual_ids.tolist() == apply_merges_sequentially(symbols, merges)


def test_rejects_out_of_order_merges_and_unsupported_tokenizers(path):
    with pytest.raises(ValueError, match="too early"):
        TokenAutomaton.compile(range(SYMBOLS), [Merge(513, 0, 512), Merge(0, 0, 513)])
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_tokenizer(path.replace(queries.TOKENIZER_FILE, "byte_bpe_50k.json"))


def test_encoding_matches_library_across_unicode_and_vocabulary(path, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000, 3)]
    texts = [f"a{chr(code)}1{chr(code)}.{chr(code)}'s" for code in code_points]
    tokens = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    texts += tokens + list(
        map("".join, zip(tokens, random.Random(0).sample(tokens, len(tokens))))
    )
    ids = bpe.load_tokenizer(path).encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)


def test_edge_case_round_trip_matches_library(spark, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, None),
        (51, "long text " * 200_000),
        *[(None, "x")] * 2,
    ]
    tokenizer = bpe.load_tokenizer(path)
    encoded_df = bpe.encode(make_documents(spark, rows), tokenizer)
    expected_ids = encode_with_library(library, [text or "" for _, text in rows])
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected_ids)
    ]
    decoded_texts = [
        text for _, text in collect_sorted_rows(bpe.decode(encoded_df, tokenizer))
    ]
    assert decoded_texts == library.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_handles_empty_input_nulls_and_invalid_token_ids(spark, path):
    tokenizer = bpe.load_tokenizer(path)
    assert bpe.encode(make_documents(spark, []), tokenizer).isEmpty()
    null_text_df = bpe.encode(
        make_documents(spark, [(1, None)]), tokenizer, decoded=True
    )
    assert collect_sorted_rows(null_text_df) == [(1, [], "")]
    rows = [(1, None), (2, [0, None, -5, 10**6])]
    invalid_ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert collect_sorted_rows(bpe.decode(invalid_ids_df, tokenizer)) == [
        (1, ""),
        (2, "!"),
    ]


def test_query_digests_match_library(spark, sample_dir, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(
            rows, encode_with_library(library, [text or "" for _, text in rows])
        )
    ]
