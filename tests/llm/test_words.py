import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.arrays import slice_by_budget, pack_binary, unpack_binary
from airtally.llm.words import Words
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\r\x00\x1c\x85\xa0aZé😀", max_size=60), max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_tokenizer(texts, lower):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower_ascii=lower)
    expected = [split_words(lower_ascii(text) if lower else text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte():
    originals = ["a" * size for size in (8, 9, 32, 33, 70)]
    mutated = [
        word[:i] + "b" + word[i + 1 :] for word in originals for i in range(len(word))
    ]
    assert len(set(Words(pa.array(originals + mutated)).hashes())) == len(
        originals + mutated
    )


def test_ngram_hashes_depend_on_word_order():
    words = Words(pa.array(["a b c d e", "a b d c e", "a  b\nc d e", "a b"]))
    text_indices, starts = words.windows(5)
    original_hash, swapped_hash, respaced_hash = words.gram_hashes(5)[starts]
    assert (
        text_indices.tolist() == [0, 1, 2]
        and original_hash == respaced_hash != swapped_hash
    )


def test_slice_by_budget_covers_all_rows_without_splitting_any():
    assert list(slice_by_budget(np.array([3, 3, 50, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_budget(np.array([], int), 5)) == []


def test_pack_binary_round_trip():
    values, offsets = unpack_binary(
        pack_binary(np.arange(5), np.array([0, 2, 2, 5]))[1:], np.int64
    )
    assert values.tolist() == [2, 3, 4] and offsets.tolist() == [0, 0, 3]
