from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopweave.llm.words import SpanHasher, TokenizedTexts, chunk_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aaab é🌿\n\t\x00\x1c\xa0", max_size=40), min_size=1
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_are_tokenized_and_hashed_by_content(texts):
    tokenized = TokenizedTexts(pa.array(["not in the slice", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in tokenized.spellings().to_pylist()] == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_block_order():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    hashes = TokenizedTexts(
        pa.array([f"{first}{second}{third} {first}{third}{second}"])
    ).hashes()
    assert hashes[0] != hashes[1]


def test_span_hash_is_independent_of_position():
    hashes = SpanHasher(TokenizedTexts(pa.array(["a b c b a b c"])).hashes()).hashes(
        np.arange(5), 3
    )
    assert hashes[0] == hashes[4]
    assert len(set(hashes.tolist())) == 4


def test_chunks_cover_every_row_exactly_once():
    texts = pa.array(["x" * 5000, None, "", "y" * 300, "z"] * 4)
    chunks = chunk_slices(texts, 1000)
    assert len(chunks) > 4
    assert [row for chunk in chunks for row in range(len(texts))[chunk]] == list(
        range(len(texts))
    )
