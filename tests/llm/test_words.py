"""Test the vectorized array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.chunks import slice_by_weight
from starmart.llm.words import TokenizedTexts, hash_ngrams
from tests.llm.support import split_words

TEXT_LISTS = st.lists(st.text("ab\0é😀\xa0 \t\r\n", max_size=40), max_size=6)


@given(TEXT_LISTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes.tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


@given(st.lists(st.sampled_from("abc"), min_size=3, max_size=50))
def test_ngram_hash_is_independent_of_position(letters):
    starts = np.arange(len(letters) - 2)
    hashes = hash_ngrams(
        TokenizedTexts(pa.array([" ".join(letters)])).hashes, starts, 3
    ).tolist()
    ngrams = [tuple(letters[start : start + 3]) for start in starts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 30), max_size=30))
def test_slices_cover_all_items_within_weight_limit(weights):
    chunks = list(slice_by_weight(np.array(weights, int), 10))
    assert [weight for chunk in chunks for weight in weights[chunk]] == weights
    assert all(sum(weights[chunk][:-1]) < 10 for chunk in chunks)
