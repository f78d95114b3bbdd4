"""Vectorized word tokenization, k-gram hashing and winnowing for Arrow batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text processed per chunk. Working memory is about twenty times this size.
CHUNK_BYTES = 4 * 2**20

_WORD_CHAR_BYTES = bytes(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)
_SEPARATORS = bytes(sorted(set(range(256)) - set(_WORD_CHAR_BYTES)))
_IS_WORD_BYTE = bytes(byte in _WORD_CHAR_BYTES for byte in range(256))
_LOWERCASE_TABLE = bytes(byte * _IS_WORD_BYTE[byte] for byte in range(256)).lower()
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""
    starts: np.ndarray
    """Each word's byte offset from the start of the first text."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        data, offsets = to_utf8_buffer(texts)
        in_word = np.frombuffer(b"\0" + data.translate(_IS_WORD_BYTE) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_word[1:][boundaries])
        starts = boundaries[start_indices]
        word_bytes = data.translate(None, _SEPARATORS).lower()
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(boundaries[start_indices + 1] - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_values(self.vocabulary)[self.codes]


def find_word_starts(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute only the ``starts`` and ``bounds`` of :class:`TokenizedTexts`.

    Takes the output of :func:`to_utf8_buffer`.
    """
    in_word = np.frombuffer(b"\0" + data.translate(_IS_WORD_BYTE) + b"\0", bool)
    is_start = in_word[1:] > in_word[:-1]
    is_start[offsets] = in_word[1:][offsets]
    starts = np.flatnonzero(is_start)
    return starts, np.searchsorted(starts, offsets)


def hash_words_32(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit word hashes and :class:`TokenizedTexts` ``bounds``, without a vocabulary."""
    data, offsets = to_utf8_buffer(texts)
    padded = b" ".join(
        [b"", *(data[start:end] for start, end in pairwise(offsets)), b" " * 8]
    )
    normalized = padded.translate(_LOWERCASE_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) > 0
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    lengths = ends - starts

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        values = (
            blocks[positions] & _PREFIX_MASKS.take(remaining_bytes, mode="clip")
        ) * np.uint64(_HASH_BASE)
        values += remaining_bytes.view(np.uint64)
        for _ in range(2):
            values ^= values >> 32
            values *= np.uint64(_HASH_BASE)
        return values

    # A word's hash is the sum over its 8-byte blocks, each mixed with the remaining byte count.
    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_block_counts)
    block_offsets = expand_ranges(np.ones_like(long_words), extra_block_counts) * 8
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return (hashes >> 32).astype(np.uint32), bounds


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and each text's offsets into them."""
    offsets = _get_offsets(texts)
    data = texts.buffers()[2]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each binary value."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings), np.uint64, len(values)
    )


def hash_kgrams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the polynomial rolling hash of each k-gram of word hashes, by start position."""
    size = len(hashes)
    if size < k:
        return hashes[:0]
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(
        hashes * np.full(size, _HASH_BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(
        size - k + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    return (prefix_sums[k:] - prefix_sums[:-k]) * inverse_powers


def winnow(
    kgram_hashes: np.ndarray, text_indices: np.ndarray, k: int, window: int
) -> np.ndarray:
    """Return the sorted positions of the minimum hash in every ``window`` k-grams of a text.

    Ties go to the rightmost k-gram. The selection thus depends only on the words in the window, so
    texts that share ``k + window - 1`` consecutive words select the same k-gram from them.
    """
    num_windows = len(kgram_hashes) - window + 1
    if num_windows <= 0:
        return np.zeros(0, np.int64)
    minima = (kgram_hashes | _LOW_32_BITS_MASK) - np.arange(
        len(kgram_hashes), dtype=np.uint64
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (
        ~minima[text_indices[:num_windows] == text_indices[-num_windows:]]
        & _LOW_32_BITS_MASK
    ).view(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` bytes each, without splitting a text."""
    if len(texts):
        chunk_starts = np.flatnonzero(
            np.diff(_get_offsets(texts)[:-1] // chunk_bytes, prepend=-1)
        ).tolist()
        yield from map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to chunks of ``df`` bounded by the size of their ``text`` column.

    ``batch_fn`` must return the columns of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                yield pa.record_batch(list(batch_fn(batch[chunk])), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _get_offsets(texts: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)
    return offsets[texts.offset :].astype(np.int64)
