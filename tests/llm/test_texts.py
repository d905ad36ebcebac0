"""Test batch tokenization and slicing against pure Python references."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from tillhouse.llm.texts import slice_batches, split_terms, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB9_ ,\t\n\x0b\x1c\x00éÉß漢’\u00a0😀", max_size=40),
    max_size=6,
)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace(texts):
    words, counts = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_term_hashes_are_equal_iff_terms_are_equal(texts):
    texts = [*texts, "abcdefgh abcdefghi abcdefghj abcdefghiabcdefghi ABCDEFGHI"]
    expected = [regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()) for text in texts]
    terms = split_terms(pa.array(texts, pa.string()))
    assert terms.counts.tolist() == list(map(len, expected))
    flat_terms = [term for text_terms in expected for term in text_terms]
    assert (
        len(set(zip(flat_terms, terms.hashes)))
        == len(set(flat_terms))
        == len(set(terms.hashes))
    )


def test_terms_are_split_on_all_characters_except_letters_marks_and_digits():
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = pa.array([f"a{chr(code_point)}b" for code_point in code_points])
    is_single_term = pc.match_substring_regex(
        pc.utf8_lower(texts), r"^[\p{L}\p{M}\p{N}]+$"
    )
    assert (
        split_terms(texts).counts == 2 - is_single_term.to_numpy(zero_copy_only=False)
    ).all()


@given(TEXTS_STRATEGY)
def test_batch_slicing_keeps_texts_intact(texts):
    batches = slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], limit=16
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
