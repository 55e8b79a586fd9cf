from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.arrays import slice_batches
from strongroom.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpus import tokenize_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé \n\t\x00\x1c\u00a0.", max_size=40), max_size=6
)


def decode_words(words) -> list[list[str]]:
    flat_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    expected = [tokenize_words(text) for text in texts]
    flat_words = [word for row in expected for word in row]
    assert decode_words(words) == expected
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_alphanumeric_tokenizer_normalizes_case_punctuation_and_unicode():
    texts = pa.array(["“Straße”—ﬁne, ÉTÉ!", None, "STRASSE fine e\u0301té"])
    normalized = ["strasse", "fine", "été"]
    assert decode_words(tokenize_alphanumeric(texts)) == [normalized, [], normalized]


def test_slice_batches_preserves_rows():
    texts = ["a" * 500, None, "", "b" * 90, "c"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch, batch.slice(0, 0)], 200)
    ]
    assert sum(chunks, []) == texts
    assert len(chunks) > 1 and all(chunks)
