"""Test the vectorised word functions against per-text reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import split_words
from triplake.llm.words import TokenizedTexts, iter_chunk_slices, hash_kgrams, winnow

TEXTS = st.lists(st.text("aAb1 .\nÉ\U0001f600", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_tokenization_matches_regex_reference(texts, string_type):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts], string_type)[1:])
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]
    assert tokenized.counts().tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3), st.integers(1, 5))
def test_winnowing_selects_rightmost_minimum_per_window(texts, k, window_size):
    tokenized = TokenizedTexts.of(pa.array(texts))
    kgram_hashes = hash_kgrams(tokenized.hashes(), k)
    expected = {
        min(
            range(window_start, window_start + window_size),
            key=lambda i: (kgram_hashes[i], -i),
        )
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:], strict=False)
        for window_start in range(start, end - k - window_size + 2)
    }
    assert winnow(kgram_hashes, tokenized.owners(), k, window_size).tolist() == sorted(
        expected
    )


def test_kgram_hash_is_position_independent():
    kgram_hashes = hash_kgrams(TokenizedTexts.of(pa.array(["a b c b a b"])).hashes(), 2)
    assert kgram_hashes[0] == kgram_hashes[4] and len(np.unique(kgram_hashes)) == 4


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 30, 4, 4, 4, 0, 9)])
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, 10)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts
