"""Two disjoint feature views of a page for co-training: content and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    size,
    split,
    sqrt,
    transform,
)

from triplake.llm import corpus
from triplake.llm.expressions import let
from triplake.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    hash_kgrams,
    to_list_array,
    to_utf8_buffer,
)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    ":;-'\"()",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
_WORD_BINS = 32
# Hash each category into two sets of bins to make full collisions rare.
_CATEGORY_BINS = (("source", 31), ("source", 37), ("lang", 7), ("lang", 11))
# Hashed features are numerous and weak, so scale them down to regularize them more strongly.
_CATEGORY_SCALE = 0.1


def content_view() -> Column:
    """Extract character-class, repetition and hashed word features from the full ``text``."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.concatenate(
            [_content_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return to_list_array(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    return extract_features(corpus.text())


def metadata_view() -> Column:
    """Extract features from the page's ``source``, ``lang``, ``n_chars`` and line lengths.

    A null source or language is its own category. A null ``n_chars`` falls back to the text length.
    """
    n_chars = greatest(coalesce("n_chars", length(corpus.text())), lit(0))
    line_lengths = transform(
        split(corpus.text(), "\n"), lambda line: octet_length(line)
    )

    def build_layout_features(lengths: Column) -> Column:
        max_length = array_max(lengths)
        n_lines = size(lengths)
        stats = (n_chars, n_lines, n_chars / n_lines, max_length, array_min(lengths))
        distinct_ratio = size(array_distinct(lengths)) / n_lines
        scaled = (log1p(stat) / 4 for stat in stats)
        return array(*scaled, distinct_ratio, 1 / n_lines, 1 / sqrt(n_chars + 1))

    categories = (_one_hot(column, n_bins) for column, n_bins in _CATEGORY_BINS)
    return concat(let(line_lengths, build_layout_features), *categories).cast(
        "array<float>"
    )


def _one_hot(column: str, n_bins: int) -> Column:
    bin_index = pmod(F.hash(column), lit(n_bins))
    zeros = [
        array_repeat(lit(0.0), count) for count in (bin_index, n_bins - 1 - bin_index)
    ]
    return concat(zeros[0], array(lit(_CATEGORY_SCALE)), zeros[1])


def _content_features(texts: pa.Array) -> np.ndarray:
    other_class = len(_CHARACTER_CLASSES)
    class_by_byte = {
        ord(char): i for i, chars in enumerate(_CHARACTER_CLASSES) for char in chars
    }
    data, offsets = to_utf8_buffer(texts)
    class_ids = np.frombuffer(
        data.translate(bytes(class_by_byte.get(b, other_class) for b in range(256))),
        "u1",
    )
    class_counts = [
        np.bincount(ids, minlength=other_class + 1)
        for ids in np.split(class_ids, offsets[1:-1])
    ]

    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    text_ids = words.owners()
    n_texts = len(texts)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    bins = text_ids * _WORD_BINS + (hashes % np.uint64(_WORD_BINS)).view(np.int64)
    repeats = {k: _count_repeated_kgrams(hashes, text_ids, k, n_texts) for k in (1, 3)}
    adjacent_repeats = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    text_ids_by_feature = (
        adjacent_repeats,
        text_ids[lengths <= 3],
        text_ids[lengths >= 15],
    )
    counts = np.column_stack(
        [
            *repeats.values(),
            *(np.bincount(ids, minlength=n_texts) for ids in text_ids_by_feature),
        ]
    )

    inv_word_counts = 1 / np.maximum(words.counts(), 1)[:, None]
    word_freqs = (
        np.bincount(bins, minlength=n_texts * _WORD_BINS).reshape(n_texts, -1)
        * inv_word_counts
    )
    class_freqs = np.stack(class_counts) / np.maximum(np.diff(offsets), 1)[:, None]
    features = [
        np.sqrt(class_freqs),
        counts * inv_word_counts,
        _CATEGORY_SCALE * np.sqrt(word_freqs),
    ]
    return np.hstack(features).astype(np.float32)


def _count_repeated_kgrams(
    hashes: np.ndarray, text_ids: np.ndarray, k: int, n_texts: int
) -> np.ndarray:
    """Count the k-grams in each text that duplicate an earlier k-gram in the same text."""
    kgrams = hash_kgrams(hashes, k)
    start_ids = text_ids[: len(kgrams)]
    end_ids = text_ids[k - 1 :]
    keys = np.sort(
        (start_ids << 40 | (kgrams >> np.uint64(24)).view(np.int64))[
            start_ids == end_ids
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
